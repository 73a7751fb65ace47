"""Remove passages that documents share, by level-wise doubling.

The search starts with short runs of words. Only runs that stand in several documents
are extended to twice their length, and again, until they reach the window that counts as
a shared passage or no candidate survives. The first level looks at window heads only
(see ``repeats``); any shared window has one in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.repeats import Batches, Windows, compare, covered, emit_marks, repeated_spans
from carelake.llm.text import read_table, texts_of

WINDOW = 13
FIRST_LEVEL = 4


def doubling(first: int, last: int) -> tuple[int, ...]:
    """Lengths after the first level: doubled each time, up to the full window."""
    lengths = []
    while first < last:
        first = min(2 * first, last)
        lengths.append(first)
    return tuple(lengths)


def first_level(w: Windows) -> Callable[[Batches], Batches]:
    """Keep the short runs of one bucket that several documents hold."""

    def run(batches: Batches) -> Batches:
        parts = []
        for batch in batches:
            known = batch.column("marks").is_valid().to_numpy(zero_copy_only=False)
            if known.any():
                yield batch.filter(pa.array(known)).select(["doc_id", "marks"])
            parts.append([batch.column(i).to_numpy(zero_copy_only=False)[~known] for i in range(4)])
        if parts:
            key, context, doc, position = (np.concatenate(c) for c in zip(*parts))
            full, open_, _ = compare(key.view(np.uint64), context.view(np.uint64), doc, position, w)
            both = full | open_
            yield emit_marks(doc[both], position[both], full[both], w)

    return run


def _strip(batches: Batches) -> Batches:
    for batch in batches:
        texts, sizes, removed, hashes = [], [], [], []
        for text, marks in zip(batch.column("text"), batch.column("marks")):
            # bytes.split() divides at exactly the six ASCII white-space characters.
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            left = list(compress(words, (~covered(marks.as_py(), len(words))).tolist())) if marks.is_valid else words
            texts.append(b" ".join(left))
            sizes.append(len(words))
            removed.append(len(words) - len(left))
            hashes.append(hashlib.sha256(texts[-1]).hexdigest())
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(hashes), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def remove_shared_passages(docs: DataFrame, window: int = WINDOW, first: int = FIRST_LEVEL) -> DataFrame:
    """Each document without the words of windows that an earlier document holds.

    Earlier means a smaller ``doc_id``; repeats within one document stay. Returns the
    remaining words as ``kept``, joined by single spaces. A null text has no words; rows
    without a ``doc_id`` come back whole; a row that is repeated exactly is treated like one.
    """
    docs = texts_of(docs)
    w = Windows("words", window, first, across=True)
    spans = repeated_spans(docs, w, first_level(w), doubling(first, window))
    return docs.join(spans, "doc_id", "left").mapInArrow(_strip, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents once 13 words in a row stand only in the first that has them."""
    return remove_shared_passages(read_table(spark, root, "documents")).drop("kept")
