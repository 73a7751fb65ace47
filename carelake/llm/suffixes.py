"""Remove text that already stood earlier, with a logarithmic family of suffix arrays.

Every bucket of the corpus keeps an index of the suffixes seen so far, as sorted arrays of
growing size. Documents arrive in batches in the order of their ids. A batch gets its own
sorted array, is scanned against the existing levels for long matches, and joins them;
levels of similar size are merged, so each suffix is sorted only a logarithmic number of
times. Only suffixes at window heads are indexed (see ``repeats``), ordered by
fingerprints instead of letters: matches shorter than a window never count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.repeats import Batches, Windows, compare, covered, emit_marks, repeated_spans
from carelake.llm.text import mix, read_table, texts_of

MATCH_BYTES = 100
HEAD_BYTES = 32
BATCH_ROWS = 50_000


class SuffixLevels:
    """Sorted arrays of suffix fingerprints; equal-sized levels merge."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def seen(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the suffixes any level holds. Both sides are sorted, so this is a merge."""
        hit = np.zeros(len(suffixes), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            hit |= level[at] == suffixes
        return hit

    def add(self, suffixes: np.ndarray) -> None:
        """Add a sorted array of new suffixes, merging levels until each is twice the next."""
        if len(suffixes):
            self.levels.append(suffixes)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            pair = np.concatenate([self.levels.pop(), self.levels.pop()])
            pair.sort(kind="stable")
            self.levels.append(pair)


def index_batches(w: Windows) -> Callable[[Batches], Batches]:
    """Scan the suffixes of one bucket batch by batch; open heads are found at the end."""

    def run(batches: Batches) -> Batches:
        index, kept, waiting, size = SuffixLevels(), [], [], 0

        def take() -> pa.RecordBatch:
            key, context, doc, position = (np.concatenate(c) for c in zip(*waiting))
            suffix = mix(key ^ mix(context))
            order = np.argsort(suffix, kind="stable")
            array = suffix[order]
            # Rows come in document order, so within a batch the first of equals is the earliest.
            new = np.ones(len(array), bool)
            new[1:] = array[1:] != array[:-1]
            old = index.seen(array)
            first = np.maximum.accumulate(np.where(new, np.arange(len(array)), 0))
            same = (doc[order][first] == doc[order]) & (position[order][first] == position[order])
            full = np.empty(len(array), bool)
            full[order] = old | ~(new | same)
            index.add(array[new & ~old])
            kept.append([x[~full] for x in (key, context, doc, position)])
            return emit_marks(doc[full], position[full], np.ones(int(full.sum()), bool), w)

        for batch in batches:
            known = batch.column("marks").is_valid().to_numpy(zero_copy_only=False)
            if known.any():
                yield batch.filter(pa.array(known)).select(["doc_id", "marks"])
            fresh = ~known
            numbers = [batch.column(i).to_numpy(zero_copy_only=False)[fresh] for i in range(4)]
            waiting.append([numbers[0].view(np.uint64), numbers[1].view(np.uint64), numbers[2], numbers[3]])
            size += int(fresh.sum())
            if size >= BATCH_ROWS:
                yield take()
                waiting, size = [], 0
        if size:
            yield take()
        if kept:
            key, context, doc, position = (np.concatenate(c) for c in zip(*kept))
            _, open_, _ = compare(key, context, doc, position, w)
            yield emit_marks(doc[open_], position[open_], np.zeros(int(open_.sum()), bool), w)

    return run


def _strip(batches: Batches) -> Batches:
    for batch in batches:
        texts, sizes, removed, spans, hashes = [], [], [], [], []
        for text, marks in zip(batch.column("text"), batch.column("marks")):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            gone = covered(marks.as_py(), len(data)) if marks.is_valid else np.zeros(0, bool)
            left = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(gone) else data
            texts.append(left)
            sizes.append(len(data))
            removed.append(len(data) - len(left))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            hashes.append(hashlib.sha256(left).hexdigest())
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(hashes), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame, match: int = MATCH_BYTES, head: int = HEAD_BYTES) -> DataFrame:
    """Each document without the bytes that lie in a string of ``match`` bytes seen earlier.

    Earlier means a smaller ``doc_id`` or a smaller position in the same text; matches never
    span documents. Returns the remaining bytes as ``kept`` (a cut may fall inside a
    character) with counts and a checksum. A null text is empty; rows without a
    ``doc_id`` come back whole; a row that is repeated exactly is treated like one.
    """
    docs = texts_of(docs)
    w = Windows("bytes", match, head, across=False)
    spans = repeated_spans(docs, w, index_batches(w), (match,))
    return docs.join(spans, "doc_id", "left").mapInArrow(_strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents once every 100-byte string stands only where it came first."""
    return remove_repeated_bytes(read_table(spark, root, "documents")).drop("kept")
