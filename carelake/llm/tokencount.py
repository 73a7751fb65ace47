"""Token counts of whole texts for byte-pair vocabularies, without building tokens.

Pairs of neighbouring symbols wait in a heap by rank; symbols form a linked list. The
lowest-rank pair is merged again and again. A text has as many tokens as it had symbols,
less one for each merge; characters the vocabulary lacks count once per byte.
No piece of the vocabulary spans from a letter to a following space, so texts are counted
word by word and repeated words are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text import read_table, texts_of, tokenizer_path

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CACHED_WORDS = 400_000
# Leading spaces belong to the word after them. Line breaks are never part of a longer piece.
UNITS = re.compile(r" *[^ \n]+| +|\n")


class PairMerger(dict):
    """Token counts by word; a missing word is counted and, unless very long, kept."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, word: str) -> int:
        ranks, n = self.ranks, len(word)
        total = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in word)
        heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
        if not heap:
            return total
        heapify(heap)
        # A symbol is known by its first character; end[i] is 0 once it is merged away.
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            total -= 1
            if stop < n:
                before[stop] = i
                piece = word[i : end[stop]]
                if piece in ranks:
                    heappush(heap, (ranks[piece], i, end[stop]))
            if (left := before[i]) >= 0:
                piece = word[left:stop]
                if piece in ranks:
                    heappush(heap, (ranks[piece], left, stop))
        return total

    def count_text(self, text: str) -> int:
        """Tokens of a whole text, which the vocabulary reads with one space before it."""
        return sum(map(self.__getitem__, UNITS.findall(" " + text.replace("▁", " ")))) if text else 0


@lru_cache(maxsize=2)
def load_merger(path: str) -> PairMerger:
    """Ranks of a sentencepiece BPE vocabulary; merges with the same score go left to right."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return PairMerger({model.id_to_piece(i).replace("▁", " "): -model.get_score(i) for i in pieces})


def _counter(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load_merger(path)
        for batch in batches:
            counts = [merger.count_text(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``n_bytes`` and ``n_tokens`` of each document for the vocabulary at ``path``.

    Null texts count as empty and have no tokens; repeated rows are counted alike.
    """
    rows = texts_of(docs).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return rows.mapInArrow(_counter(path), "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of all documents and mark those over the context length."""
    counts = token_counts(read_table(spark, root, "documents"), tokenizer_path(MODEL, tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
