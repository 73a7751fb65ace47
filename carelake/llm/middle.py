"""Cut documents into prefix, middle and suffix, for models that learn to fill a gap.

A document is a sequence of lines, and its cuts fall between lines. Where each line ends
is kept as a learned index: straight segments predict a line's end from its number, and a
residual of one byte puts the prediction right.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text import read_table, row_of, text_slices, texts_of

ERROR = 127
NEWLINE = 10
MARKS = ("<P>", "<S>", "<M>")
PARTS = "n long, form string, prefix_chars long, middle_chars long, output string"


class Index(NamedTuple):
    """Positions by rank: segments (first rank, its position, slope) and a residual for each rank."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def position(self, rank: np.ndarray) -> np.ndarray:
        return self._predicted(rank) + self.residual[rank]

    def _predicted(self, rank: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, rank, "right") - 1
        return self.base[at] + np.rint(self.slope[at] * (rank - self.first[at])).astype(np.int64)


def fitted(positions: np.ndarray, groups: np.ndarray) -> Index:
    """Fit the index to ascending positions, with a segment for each group at least.

    ``groups`` holds each group's first rank and the number of positions. A segment that is
    off by more than ``ERROR`` anywhere is cut in half until all are close; a segment
    of two positions is exact.
    """
    first, settled = groups[:-1], []
    last = groups[1:] - 1
    while len(first):
        slope = (positions[last] - positions[first]) / np.maximum(last - first, 1)
        size = last - first + 1
        offset = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(offset, size)
        rank = np.repeat(first, size) + step
        off = np.abs(np.repeat(positions[first], size) + np.rint(np.repeat(slope, size) * step) - positions[rank])
        close = np.maximum.reduceat(off, offset) <= ERROR
        settled.append((first[close], slope[close]))
        first, last = first[~close], last[~close]
        middle = (first + last) // 2
        first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
    start = np.concatenate([np.zeros(0, np.int64), *(s for s, _ in settled)])
    order = np.argsort(start)
    start, slope = start[order], np.concatenate([np.zeros(0), *(s for _, s in settled)])[order]
    index = Index(start, positions[start], slope, np.zeros(len(positions), np.int8))
    residual = positions - index.position(np.arange(len(positions)))
    return index._replace(residual=residual.astype(np.int8))


def line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's start and the ends of its lines, with the rows' offsets in that list."""
    ends = np.flatnonzero(data == NEWLINE) + 1
    row = row_of(offsets, ends - 1)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    open_rows = filled[data[offsets[filled + 1] - 1] != NEWLINE]
    rows = np.concatenate([np.arange(len(offsets) - 1), row, open_rows])
    places = np.concatenate([offsets[:-1], ends, offsets[open_rows + 1]])
    order = np.lexsort((places, rows))
    return places[order], np.searchsorted(rows[order], np.arange(len(offsets)))


def fill_in_middle(text: str | Column, key: str | Column, seed: int = 7, share: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> Column:
    """A text with its middle moved to the end, as a struct of ``PARTS``.

    The SHA-256 of the seed and ``key`` (a null key counts as empty) draws two cuts among the line
    ends, and the form. Of a hundred texts, ``share`` are transformed (the others are ``plain``), and
    of a hundred transformed ones ``suffix_first`` begin with the suffix (``spm``), the others with the
    prefix (``psm``). ``marks`` announce prefix, suffix and middle. Empty and null texts stay plain and
    empty, and so do texts that hold a mark, since they couldn't be told apart afterwards.
    """
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    @F.arrow_udf(PARTS)
    def transform(texts: pa.Array, draws: pa.Array) -> pa.Array:
        marked = pc.fill_null(pc.match_substring_regex(texts, "|".join(map(_literal, marks))), False).to_numpy(zero_copy_only=False)
        draw = np.array([[int(d[i : i + 8], 16) for i in range(0, 32, 8)] for d in draws.to_pylist()], np.int64).reshape(-1, 4)
        done = []
        for start, end, data, offsets in text_slices(texts):
            places, groups = line_ends(data, offsets)
            index = fitted(places, groups)
            n = np.diff(groups) - 1
            h = draw[start:end]
            cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
            low, high = index.position(groups[:-1] + cuts[:, 0]), index.position(groups[:-1] + cuts[:, 1])
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            plain = (n == 0) | marked[start:end] | (h[:, 2] % 100 >= share)
            form = np.where(plain, "plain", np.where(h[:, 3] % 100 < suffix_first, "spm", "psm"))
            raw, out = data.tobytes(), []
            for kind, a, b, c, d in zip(form, offsets[:-1].tolist(), low.tolist(), high.tolist(), offsets[1:].tolist()):
                if kind == "plain":
                    out.append(raw[a:d])
                elif kind == "psm":
                    out.append(b"".join((prefix_mark, raw[a:b], suffix_mark, raw[c:d], middle_mark, raw[b:c])))
                else:
                    out.append(b"".join((suffix_mark, raw[c:d], prefix_mark, raw[a:b], middle_mark, raw[b:c])))
            columns = [
                pa.array(n),
                pa.array(form.tolist(), pa.string()),
                pa.array(chars[low] - chars[offsets[:-1]], mask=plain),
                pa.array(chars[high] - chars[low], mask=plain),
                pa.array(out, pa.binary()).cast(pa.string()),
            ]
            done.append(pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"]))
        return pa.concat_arrays(done)

    key = F.col(key) if isinstance(key, str) else key
    return transform(text, F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256))


def _literal(mark: str) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in mark)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    prefix_mark, suffix_mark, middle_mark = marks
    front, middle = F.substring_index(output, middle_mark, 1), F.substring_index(output, middle_mark, -1)
    prefix_first = F.concat(F.substring_index(F.substring_index(front, suffix_mark, 1), prefix_mark, -1), middle, F.substring_index(front, suffix_mark, -1))
    suffix_first = F.concat(F.substring_index(front, prefix_mark, -1), middle, F.substring_index(F.substring_index(front, prefix_mark, 1), suffix_mark, -1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Transform all documents and rebuild their texts, with checksums of both."""
    docs = texts_of(read_table(spark, root, "documents")).select("doc_id", fill_in_middle("text", "doc_id").alias("cut"))
    back = restored(F.col("cut.output"), F.col("cut.form"))
    sums = F.sha2("cut.output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    return docs.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars", *sums)
