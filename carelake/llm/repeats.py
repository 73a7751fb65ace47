"""Find every repeated window of a corpus by looking closely at few places only.

A window is a fixed number of symbols (bytes or words). Its *head* is the run of ``head``
symbols in it with the smallest fingerprint, so equal windows have equal heads at equal
places. Neighbouring windows share heads, which leaves one head per many windows:

1. Heads meet in buckets, with a fingerprint of everything any window around them can
   hold. Where that context came up earlier, all windows around the head repeat.
2. Heads that came up in different contexts stay open. Their contexts are fetched and
   compared window by window.

Each task compares its own documents first and sends on one row per head, so a passage
in a third of all documents costs one row per slice of text, not one per document.
Positions travel as binary lists of (start, end) pairs per document; an end of -1 marks
an open head.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import byte_values, mix, powers, rolled_hash, row_of, run_starts, saved, signed, spans_hash, text_slices, word_hashes

Batches = Iterator[pa.RecordBatch]
HEADS = "key long, context long, doc_id long, position long, marks binary"
MARKS = "doc_id long, marks binary"
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``size`` symbols equal, with heads of ``head`` symbols.

    ``across`` asks for an earlier document; otherwise an earlier place in the same
    document counts too.
    """

    unit: str
    size: int
    head: int
    across: bool

    @property
    def reach(self) -> int:
        return self.size - self.head

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol values of a slice of texts, and the rows' offsets in them."""
        return (byte_values()[data], offsets) if self.unit == "bytes" else word_hashes(data, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_heads(values: np.ndarray, rows: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions and fingerprints of the heads of all windows that lie within one row."""
    inside = run_starts(rows, w.size)
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prints = rolled_hash(values, w.head)
    ordered = (prints & _HIGH) | np.arange(len(prints), dtype=np.uint64)
    at = (sliding_min(ordered, w.reach + 1)[inside] & _LOW).astype(np.int64)
    at = at[np.diff(at, prepend=-1) != 0]
    return at, prints[at]


def first_of(*keys: np.ndarray) -> np.ndarray:
    """In sorted arrays, the index of the first row of each row's group."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def compare(key: np.ndarray, context: np.ndarray, doc: np.ndarray, position: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which heads repeat with their whole context, which stay open, and one row per open head.

    Open are heads seen in several contexts (for ``across``, of several documents).
    """
    order = np.lexsort((position, doc, context, key))
    k, c, d, p = key[order], context[order], doc[order], position[order]
    first = first_of(k, c)
    full = d[first] < d if w.across else (d[first] < d) | (p[first] < p)
    group = first_of(k)
    many = np.bincount(group, first == np.arange(len(k)), len(k))[group] > 1 if len(k) else np.zeros(0, bool)
    if w.across and len(k):
        low, high = d.copy(), d.copy()
        starts = np.flatnonzero(group == np.arange(len(k)))
        low[starts], high[starts] = np.minimum.reduceat(d, starts), np.maximum.reduceat(d, starts)
        many &= low[group] < high[group]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return full[back], (many & ~full)[back], (many & (group == np.arange(len(k))))[back]


def pack_marks(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """One list of pairs per document; touching spans become one."""
    order = np.lexsort((end, start, end < 0, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (end[1:] < 0) | (start[1:] > end[:-1])
        begins = np.flatnonzero(new)
        doc, start, end = doc[begins], start[begins], np.maximum.reduceat(end, begins)
    begins = np.flatnonzero(np.diff(doc, prepend=np.int64(-(1 << 63)))) if len(doc) else np.zeros(0, np.int64)
    pairs = np.stack([start, end], axis=1).astype(np.int64).tobytes()
    bounds = np.append(begins, len(doc)) * 16
    return doc[begins], pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(pairs)]).cast(pa.binary())


def unpack_marks(lists: list[bytes] | None) -> np.ndarray:
    """All pairs of one document."""
    return np.frombuffer(b"".join(lists or []), np.int64).reshape(-1, 2)


def head_rows(w: Windows) -> Callable[[Batches], Batches]:
    """Heads of documents, compared within each slice of text."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, data, offsets in text_slices(batch.column("text")):
                values, rows = w.symbols(data, offsets)
                at, key = find_heads(values, rows, w)
                if not len(at):
                    continue
                row = row_of(rows, at)
                doc, position = ids[first:last][row], at - rows[row]
                left, right = np.maximum(rows[row], at - w.reach), np.minimum(rows[row + 1], at + w.size)
                context = mix(spans_hash(values, left, right) + (at - left).astype(np.uint64))
                full, open_, marker = compare(key, context, doc, position, w)
                known = full | open_
                # A marker tells other tasks that this head has several contexts here.
                context = np.where(marker, mix(context ^ mix(doc.astype(np.uint64)) + position.astype(np.uint64)), context)
                send = ~known | marker
                owner, marks = pack_marks(doc[known], position[known] - np.where(full[known], w.reach, 0), np.where(full[known], position[known] + w.size, -1))
                n, m = int(send.sum()), len(owner)
                columns = [(signed(key[send]), signed(mix(owner.astype(np.uint64)))), (signed(context[send]), np.zeros(m, np.int64)), (doc[send], owner), (position[send], np.zeros(m, np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(np.concatenate(c)) for c in columns], pa.concat_arrays([pa.nulls(n, pa.binary()), marks])], ["key", "context", "doc_id", "position", "marks"]
                )

    return run


def emit_marks(doc: np.ndarray, position: np.ndarray, full: np.ndarray, w: Windows) -> pa.RecordBatch:
    owner, marks = pack_marks(doc, position - np.where(full, w.reach, 0), np.where(full, position + w.size, -1))
    return pa.RecordBatch.from_arrays([pa.array(owner), marks], ["doc_id", "marks"])


def context_rows(w: Windows) -> Callable[[Batches], Batches]:
    """The symbols around each open head, with how many exist to its left and right."""
    size = 1 if w.unit == "bytes" else 4

    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            marks = batch.column("marks").to_pylist()
            for first, last, data, offsets in text_slices(batch.column("text")):
                values, rows = w.symbols(data, offsets)
                found = [np.zeros(0, np.int64)]
                for i in range(first, last):
                    pairs = unpack_marks(marks[i])
                    found.append(np.unique(pairs[pairs[:, 1] < 0, 0]) + rows[i - first])
                at = np.concatenate(found)
                # A repeated id may stand for different texts; a head must fit into its row.
                row = np.repeat(np.arange(last - first), [len(x) for x in found[1:]])
                at, row = (x[at + w.head <= rows[row + 1]] for x in (at, row))
                if not len(at):
                    continue
                key = spans_hash(values, at, at + w.head)
                small = data if size == 1 else (values >> np.uint64(32)).astype(np.uint32)
                around = at[:, None] + np.arange(-w.reach, w.size)
                payload = small[np.clip(around, 0, len(small) - 1)]
                left, right = np.minimum(at - rows[row], w.reach), np.minimum(rows[row + 1] - at, w.size)
                width = payload.shape[1] * size
                text = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(at), [None, pa.py_buffer(np.ascontiguousarray(payload))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(key)), pa.array(ids[first:last][row]), pa.array(at - rows[row]), pa.array(left * 65536 + right), text.cast(pa.binary())], ["key", "doc_id", "position", "room", "payload"]
                )

    return run


def repeated(prints: np.ndarray, doc: np.ndarray, position: np.ndarray, across: bool, later: bool = True) -> np.ndarray:
    """Of equal fingerprints, all but the earliest; with ``later`` off, all that have a partner."""
    order = np.lexsort((position, doc, prints))
    p, d, q = prints[order], doc[order], position[order]
    first = first_of(p)
    hit = d[first] < d if across else (d[first] < d) | (q[first] < q)
    if not later:
        any_ = np.zeros(len(p), bool)
        np.logical_or.at(any_, first, hit)
        hit = any_[first]
    out = np.empty(len(p), bool)
    out[order] = hit
    return out


def settle_contexts(w: Windows, lengths: tuple[int, ...]) -> Callable[[Batches], Batches]:
    """Compare the windows around open heads that met in one bucket.

    Windows grow through ``lengths`` up to the full size; only those with a partner at
    one length are looked at in the next.
    """

    def run(batches: Batches) -> Batches:
        full = [b for b in batches if b.num_rows]
        if not full:
            return
        table = pa.Table.from_batches(full).combine_chunks()
        key = table.column("key").to_numpy().view(np.uint64)
        doc, position, room = (table.column(c).to_numpy() for c in ("doc_id", "position", "room"))
        left, right = room // 65536, room % 65536
        raw = b"".join(table.column("payload").to_pylist())
        symbols = np.frombuffer(raw, np.uint8 if w.unit == "bytes" else np.uint32).reshape(len(key), -1)
        up, _ = powers(symbols.shape[1] + 1)
        live = np.ones((len(key), w.reach + 1), bool)
        for length in lengths:
            # Starts of this length that hold the head, as columns of the context.
            starts = range(w.reach - (length - w.head), w.reach + 1)
            hit = np.zeros((len(key), len(starts)), bool)
            for j, start in enumerate(starts):
                fits = (start >= w.reach - left) & (start + length <= w.reach + right)
                if length == w.size:
                    fits &= live[:, j]
                rows = np.flatnonzero(fits)
                if not len(rows):
                    continue
                prints = key[rows] + np.uint64(start)
                for i in range(length):
                    value = symbols[rows, start + i]
                    prints += (byte_values()[value] if w.unit == "bytes" else mix(value.astype(np.uint64) + np.uint64(1))) * up[i + 1]
                hit[rows, j] = repeated(mix(prints), doc[rows], position[rows], w.across, later=length == w.size)
            if length == w.size:
                live = hit
            else:
                # A full window goes on if the shorter one it holds next to the head does.
                inner = np.maximum(np.arange(w.reach + 1), w.reach - (length - w.head)) - (w.reach - (length - w.head))
                live &= hit[:, inner]
        edge = np.diff(live.astype(np.int8), axis=1, prepend=0, append=0)
        row, begin = np.nonzero(edge == 1)
        _, stop = np.nonzero(edge == -1)
        owner, marks = pack_marks(doc[row], position[row] - w.reach + begin, position[row] - w.reach + stop - 1 + w.size)
        yield pa.RecordBatch.from_arrays([pa.array(owner), marks], ["doc_id", "marks"])

    return run


def repeated_spans(docs: DataFrame, w: Windows, meet: Callable[[Batches], Batches], lengths: tuple[int, ...]) -> DataFrame:
    """Per document with repeats: ``marks``, lists of (start, end) of what repeats, in symbols.

    ``meet`` compares the heads of one bucket, which arrive in document order.
    """
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    heads = docs.mapInArrow(head_rows(w), HEADS).repartition("key").sortWithinPartitions("doc_id", "position")
    marks = saved(heads.mapInArrow(meet, MARKS).groupBy("doc_id").agg(F.collect_list("marks").alias("marks")), "repeats")
    around = docs.join(marks, "doc_id").mapInArrow(context_rows(w), "key long, doc_id long, position long, room long, payload binary")
    more = around.repartition("key").mapInArrow(settle_contexts(w, lengths), MARKS)
    more = more.groupBy("doc_id").agg(F.collect_list("marks").alias("marks"))
    every = marks.unionByName(more).groupBy("doc_id").agg(F.flatten(F.collect_list("marks")).alias("marks"))
    return every


def covered(lists: list[bytes] | None, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a repeated span."""
    pairs = unpack_marks(lists)
    pairs = np.clip(pairs[pairs[:, 1] >= 0], 0, n)
    change = np.bincount(pairs[:, 0], minlength=n + 1) - np.bincount(pairs[:, 1], minlength=n + 1)
    return np.cumsum(change[:n]) > 0
