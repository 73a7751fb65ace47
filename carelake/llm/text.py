"""Words and fingerprints of whole Arrow text columns, computed with numpy.

The functions work on the UTF-8 bytes of many documents at once. Separators are
ASCII, so byte positions of words never fall inside a character. A fingerprint is
a 64-bit polynomial hash: equal content always has equal fingerprints.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import work_dir

SPACE_CHARS = " \t\n\x0b\f\r"
SLICE_BYTES = 2_000_000
ID_CELLS = 1 << 26
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table of that name in a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (as long) and ``text``, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting of the session while a block runs, and restore it after."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table several steps need into the shared work folder, and read it from there.

    Shuffle files of the steps before it are no longer needed then, so Spark may drop them.
    """
    return saved_at(df, work_dir(df.sparkSession, name))


def saved_at(df: DataFrame, path: str) -> DataFrame:
    """``saved`` for a new folder that ``discard`` can remove when no step needs it any more."""
    spark = df.sparkSession
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote with ``saved_at``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def maybe_among(docs: DataFrame, ids: DataFrame, out: str) -> DataFrame:
    """Add ``out``: false where the ``doc_id`` surely isn't among ``ids``, true where it may be.

    Ids are hashed to single bits of a table that every task gets. It takes 8 MB at most,
    however many ids there are, so a join with them needs to move only the texts that may match.
    """
    cell = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_CELLS))
    part, bits = unused(docs, "_part"), unused(docs, "_bits")
    # A bitmap of Spark's holds 2^15 bits.
    place = cell.bitwiseAND(F.lit((1 << 15) - 1)).cast("int")
    table = ids.where("doc_id is not null").groupBy(F.shiftright(cell, 15).alias(part)).agg(F.bitmap_construct_agg(place).alias(bits))
    byte = F.conv(F.hex(F.substring(F.col(bits), F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False)) & F.col("doc_id").isNotNull()
    marked = docs.withColumn(part, F.shiftright(cell, 15)).join(F.broadcast(table), part, "left")
    return marked.select(*docs.columns, found.alias(out))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among ``ids``, with their columns as they are."""
    ids, maybe = saved(ids.select("doc_id").distinct(), "ids"), unused(docs, "_maybe")
    marked = maybe_among(docs, ids, maybe)
    # A merge join, as few texts are left and the list of ids may be long.
    kept = marked.where(F.col(maybe)).join(ids.hint("merge"), "doc_id", "left_anti")
    return marked.where(~F.col(maybe)).select(*docs.columns).union(kept.select(*docs.columns))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE & ((1 << 64) - 1), inverse):
        p = np.full(size, base, _U64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=_U64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(21, int(n).bit_length()))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=_U64) * _U64(0xD6E8FEB86659FD93))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for many spans at once."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U64))


def rolled_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every run of ``width`` values, by start."""
    n = max(0, len(values) - width + 1)
    starts = np.arange(n)
    return spans_hash(values, starts, starts + width)


@lru_cache(maxsize=8)
def byte_table(separators: str, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and each byte's value after lower-casing A-Z."""
    inside = np.ones(256, bool)
    inside[[ord(c) for c in separators]] = False
    values = byte_values().copy()
    if lower:
        values[65:91] = values[97:123]
    return inside, values


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes (one row at least).

    Yields first row, row after the last, their bytes and the rows' offsets in these.
    A null text counts as empty. No text is ever split.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the rows' offsets in these lists."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    word = inside[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty_like(word)
    before[1:], before[0] = word[:-1], False
    before[edges] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[:-1], after[-1] = word[1:], False
    after[edges[1:] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: str = SPACE_CHARS, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for each word, and the rows' offsets in that list."""
    inside, values = byte_table(separators, lower)
    starts, ends, rows = find_words(data, offsets, inside)
    return spans_hash(values[data], starts, ends), rows


def run_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """All positions from which ``width`` values of the same row follow."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    total = int(counts.sum())
    shift = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(total) + shift


def row_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row each position falls in."""
    return np.searchsorted(offsets, positions, "right") - 1


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit fingerprints as Spark's long."""
    return x.view(np.int64)
