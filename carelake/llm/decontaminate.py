"""Find benchmark passages in documents by a prefix-filtered set join.

Every item is cut into windows of ten words. A document that holds a window holds all
its shingles, so it is enough to look for one necessary shingle per window: its rarest
over all documents. Where that shingle stands, the window must fit into the document
around it, and all its words must match.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text import read_table, rolled_hash, row_of, run_starts, text_slices, texts_of, without_ids, word_hashes

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 16_000_000
NOT_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_FILTER = 1 << 22


@dataclass(frozen=True)
class Windows:
    """A block of benchmark windows: word fingerprints, and per window where it stands."""

    items: list[str]
    words: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def shingles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Place by place: the windows that have a shingle there, and its fingerprint in each.

        Neighbouring windows share most of their shingles, so all of them at once would take
        many times the memory of the words.
        """
        size = np.minimum(self.length, SHINGLE)
        hashes = {s: rolled_hash(self.words, s) for s in np.unique(size).tolist()}
        for place in range(int((self.length - size).max()) + 1):
            window = np.flatnonzero(self.length - size >= place)
            keys = np.zeros(len(window), np.uint64)
            for s, found in hashes.items():
                own = size[window] == s
                keys[own] = found[self.start[window[own]] + place]
            yield place, window, keys


def benchmark_windows(ids: list[str], texts: pa.Array, window: int = WINDOW) -> Windows:
    """All windows of the items; an item of fewer words is one window, an empty one none."""
    words, item, start, length, shift, row = [np.zeros(0, np.uint64)], [], [], [], 0, 0
    for first, _, data, offsets in text_slices(texts):
        hashes, rows = word_hashes(data, offsets, NOT_WORDS, lower=True)
        counts = np.diff(rows)
        whole = run_starts(rows, window)
        short = np.flatnonzero((counts > 0) & (counts < window))
        item += [row_of(rows, whole) + first, short + first]
        start += [whole + shift, rows[short] + shift]
        length += [np.full(len(whole), window), counts[short]]
        words.append(hashes)
        shift += len(hashes)
    join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return Windows(ids, np.concatenate(words), join(item), join(start), join(length))


def _doc_shingles(hashes: np.ndarray, rows: np.ndarray, keys: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in the documents and, for each, the index of the sorted key found there."""
    maybe = np.zeros(_FILTER, bool)
    maybe[(keys & np.uint64(_FILTER - 1)).astype(np.int64)] = True
    for size in sizes:
        at = run_starts(rows, size)
        if not len(at):
            continue
        found = rolled_hash(hashes, size)[at]
        near = maybe[(found & np.uint64(_FILTER - 1)).astype(np.int64)]
        at, found = at[near], found[near]
        index = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        same = keys[index] == found
        yield at[same], index[same]


def _shingle_counter(keys: np.ndarray, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                hashes, rows = word_hashes(data, offsets, NOT_WORDS, lower=True)
                for _, index in _doc_shingles(hashes, rows, keys, sizes):
                    total += np.bincount(index, minlength=len(keys))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["key", "n"])

    return run


def _window_finder(windows: Windows, keys: np.ndarray, window: np.ndarray, place: np.ndarray, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys are sorted; several windows may share one."""

    def hits(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        unique, first, count = np.unique(keys, return_index=True, return_counts=True)
        for at, index in _doc_shingles(hashes, rows, unique, sizes):
            n = count[index]
            entry = np.repeat(first[index] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            at = np.repeat(at, n)
            w, begin = window[entry], at - place[entry]
            row = row_of(rows, at)
            fits = (begin >= rows[row]) & (begin + windows.length[w] <= rows[row + 1])
            w, begin = w[fits], begin[fits]
            for k in range(int(windows.length.max())):
                long = windows.length[w] > k
                same = ~long
                same[long] = hashes[begin[long] + k] == windows.words[windows.start[w[long]] + k]
                w, begin = w[same], begin[same]
            starts.append(begin)
            found.append(w)
        return np.concatenate(starts), np.concatenate(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for _, _, data, offsets in text_slices(batch.column("text")):
                hashes, rows = word_hashes(data, offsets, NOT_WORDS, lower=True)
                begin, w = hits(hashes, rows)
                counts += np.diff(rows).tolist()
                own_spans, own_items = [[] for _ in rows[1:]], [set() for _ in rows[1:]]
                order = np.argsort(begin, kind="stable")
                row = row_of(rows, begin)
                for i in order.tolist():
                    r = row[i]
                    a = int(begin[i] - rows[r])
                    b = a + int(windows.length[w[i]])
                    if own_spans[r] and a <= own_spans[r][-1][1]:
                        own_spans[r][-1][1] = max(b, own_spans[r][-1][1])
                    else:
                        own_spans[r].append([a, b])
                    own_items[r].add(windows.items[windows.item[w[i]]])
                spans += own_spans
                items += [sorted(x) for x in own_items]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"],
            )

    return run


def _find_block(docs: DataFrame, windows: Windows) -> DataFrame:
    sizes = np.unique(np.minimum(windows.length, SHINGLE)).tolist()
    unique = np.zeros(0, np.uint64)
    for _, _, keys in windows.shingles():
        unique = np.union1d(unique, keys)
    counts = docs.select("text").mapInArrow(_shingle_counter(unique, sizes), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(len(unique), np.int64)
    often[counts["key"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    # One necessary shingle per window: the rarest, ties by fingerprint.
    count = len(windows.start)
    rarest, where, least = np.zeros(count, np.uint64), np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    for place, window, keys in windows.shingles():
        n = often[np.searchsorted(unique, keys)]
        better = (n < least[window]) | ((n == least[window]) & (keys < rarest[window]))
        window = window[better]
        rarest[window], where[window], least[window] = keys[better], place, n[better]
    order = np.argsort(rarest, kind="stable")
    find = _window_finder(windows, rarest[order], order, where[order], sizes)
    return docs.mapInArrow(find, "doc_id long, n_words long, spans array<array<long>>, items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``spans`` of words inside benchmark windows, and ``items``.

    ``benchmark`` needs ``item_id`` and ``text``. It is held against all documents in
    blocks of a bounded size, so it may itself be large. Nulls and texts without words
    match nothing; a null ``item_id`` takes no part; repeated rows give the same result.
    """
    docs = texts_of(docs)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    # With several blocks, a row's results meet again by a fingerprint of the row, however often it is repeated.
    rows = docs
    if blocks > 1:
        docs = rows.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        windows = benchmark_windows(block.column("item_id").to_pylist(), block.column("text"), window)
        if len(windows.start):
            found.append(_find_block(docs, windows))
    if not found:
        none = benchmark_windows(["-"], pa.array(["-a-"]), window)
        empty = rows.mapInArrow(_window_finder(none, np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64), []), "doc_id long, n_words long, spans array<array<long>>, items array<string>")
        return empty
    if blocks == 1:
        return found[0]
    every = functools.reduce(DataFrame.unionByName, found).groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row")).join(every, "row").drop("row")


def covered_words(spans: str = "spans") -> F.Column:
    """How many words sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda a, s: F.struct(F.greatest(a["end"], s[1]).alias("end"), (a["n"] + F.greatest(s[1] - F.greatest(a["end"], s[0]), F.lit(0))).alias("n"))
    return F.aggregate(F.col(spans), start, add, lambda a: a["n"])


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    return without_ids(docs, find_passages(docs, benchmark, window).where(F.size("spans") > 0).select("doc_id").distinct())


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten words of a benchmark item, and how much of them does."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words", covered_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated")
    )
