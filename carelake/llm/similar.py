"""Join documents by the Jaccard similarity of their word shingles.

A document's shingles are hashed into groups; the number of shingles per group is a point.
Two documents share at most the sum of the smaller counts of every group, which an R-tree
over the points uses to leave out whole boxes of documents. What remains is verified on
the shingles themselves.

To run on many machines, documents first meet in buckets, one for each of their rarest
shingles. Two similar documents differ in so few shingles that their rarest ones, a fifth of
all at 80%, cannot be disjoint, so no pair over the threshold is missed. Passages that many
documents share come last in this order and rarely bring unlike documents together.
Those that met in several buckets with the same others are compared once. The tree sees only
their points, so texts are sent for the pairs that it leaves, not for all that met.
Points of long documents are all alike, so the tree is given a finer sketch too: a bit for each
of about as many groups as a set has shingles, which tells whether their number there is odd.
Two sets differ in at least one shingle wherever their bits do.
Documents with the same shingles are one node throughout, so copies cost one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.repeats import first_of
from carelake.llm.text import maybe_among, mix, read_table, rolled_hash, row_of, run_starts, saved, setting, signed, spans_hash, text_slices, texts_of, without_ids, word_hashes

SHINGLE = 5
PERCENT = 80
GROUPS = 128
BOX = 32
BLOCK = 1000
BATCH_ROWS = 1000
CELLS = 1 << 20
CELL_ROW = 256
GROUP_BITS = np.uint64(64 - GROUPS.bit_length() + 1)
LOW_BITS = np.uint64(44)
SET_BITS = np.uint64(42)

Batches = Iterator[pa.RecordBatch]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints per row, and the rows' offsets in them.

    Texts of fewer words have their whole word sequence as only shingle.
    """
    words, rows = word_hashes(data, offsets, lower=True)
    starts = run_starts(rows, width)
    counts = np.diff(rows)
    short = np.flatnonzero((counts > 0) & (counts < width))
    prints = np.concatenate([rolled_hash(words, width)[starts], spans_hash(words, rows[short], rows[short + 1])])
    row = np.concatenate([row_of(rows, starts), short])
    order = np.lexsort((prints, row))
    prints, row = prints[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (prints[1:] != prints[:-1])
    prints, row = prints[new], row[new]
    return prints, np.searchsorted(row, np.arange(len(offsets)))


def set_prints(prints: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One fingerprint per set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(prints ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[rows[1:]] - sums[rows[:-1]] + np.diff(rows).astype(np.uint64))


def shingle_counts(prints: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its shingles fall into each group."""
    return np.bincount((prints >> GROUP_BITS).astype(np.int64), minlength=GROUPS).astype(np.int32)


def packed(point: np.ndarray) -> bytes:
    """A point in one byte a group, or in four where a count needs them."""
    return point.astype(np.uint8 if point.max() < 256 else np.int32).tobytes()


def unpacked(point: bytes) -> np.ndarray:
    """The point that ``packed`` wrote."""
    return np.frombuffer(point, np.uint8 if len(point) == GROUPS else np.int32).astype(np.int32)


def odd_groups(prints: np.ndarray) -> bytes:
    """A bit for each group of shingles, set where the set holds an odd number of them.

    There are as many groups as shingles, rounded up to a power of two, and 64 at least.
    """
    groups = 1 << max(6, int(len(prints) - 1).bit_length())
    counts = np.bincount((prints & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits(counts & 1, bitorder="little").tobytes()


class OddGroups:
    """The ``odd_groups`` of many sets, to bound from below in how many shingles two of them differ."""

    def __init__(self, bits: list[bytes]):
        self.bits = [np.frombuffer(b, np.uint64) for b in bits]
        self.widths = np.array([len(b) for b in self.bits])
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def table(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """All sets with at least this many words of bits, folded to that width, and each set's row."""
        if width not in self.tables:
            wide = np.flatnonzero(self.widths >= width)
            rows = np.empty(len(self.bits), np.int64)
            rows[wide] = np.arange(len(wide))
            self.tables[width] = np.stack([np.bitwise_xor.reduce(self.bits[i].reshape(-1, width), axis=0) for i in wide]), rows
        return self.tables[width]

    def differ(self, i: int, others: np.ndarray) -> np.ndarray:
        """In how many shingles set ``i`` and each of the others, none of them smaller, differ at least."""
        bits, rows = self.table(int(self.widths[i]))
        return np.bitwise_count(bits[rows[others]] ^ bits[rows[i]]).sum(axis=1, dtype=np.int64)


def _count(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                words, rows = word_hashes(data, offsets, lower=True)
                prints = rolled_hash(words, width)[run_starts(rows, width)]
                counts += np.bincount((prints >> LOW_BITS).astype(np.int64), minlength=CELLS)
        parts = [part.tobytes() for part in counts.reshape(-1, CELL_ROW)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    return run


def _add_counts(batches: Batches) -> Batches:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "counts"))):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["part", "counts"])


def cell_ranks(docs: DataFrame, width: int) -> np.ndarray:
    """The place of each cell of shingles, from the rarest to the most frequent.

    Fingerprints fall into a fixed number of cells by their upper bits, and all documents are
    counted, so this takes 8 MB whatever the input. The order decides only how many documents
    meet for nothing, never which are found.
    """
    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(_count(width), schema).repartition("part").mapInArrow(_add_counts, schema).collect()
    counts = np.zeros((CELLS // CELL_ROW, CELL_ROW), np.int64)
    for row in rows:
        counts[row.part] = np.frombuffer(row.counts, np.int64)
    ranks = np.empty(CELLS, np.uint64)
    ranks[np.argsort(counts.ravel(), kind="stable")] = np.arange(CELLS, dtype=np.uint64)
    return ranks


def bucket_keys(prints: np.ndarray, rows: np.ndarray, percent: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which similar sets meet, and the row of each.

    A linked pair shares at least ``percent`` of the larger set. With all sets in one order,
    both then have a common shingle among those that come before their last ``percent``, less one.
    """
    # The cell's rank takes the place of the cell in the fingerprint, which stays unique.
    keys = (ranks[(prints >> LOW_BITS).astype(np.int64)] << LOW_BITS) | (prints & ((np.uint64(1) << LOW_BITS) - np.uint64(1)))
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    keys = keys[np.lexsort((keys, row))]
    sizes = np.diff(rows)
    needed = -(-percent * sizes // 100)
    keep = np.arange(len(keys)) - rows[row] <= (sizes - needed)[row]
    return keys[keep], row[keep]


def _describe(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes, nodes, points = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            odd = []
            for _, _, data, offsets in text_slices(batch.column("text")):
                prints, rows = shingle_sets(data, offsets, width)
                sizes.append(np.diff(rows))
                nodes.append(signed(set_prints(prints, rows)))
                points += [packed(shingle_counts(prints[start:end])) for start, end in zip(rows[:-1], rows[1:])]
                odd += [odd_groups(prints[start:end]) for start, end in zip(rows[:-1], rows[1:])]
            columns = [batch.column("doc_id"), *map(pa.array, (np.concatenate(sizes), np.concatenate(nodes))), pa.array(points, pa.binary()), pa.array(odd, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "point", "odd"])

    return run


def _bucket_rows(width: int, percent: int, ranks: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                prints, rows = shingle_sets(data, offsets, width)
                nodes = set_prints(prints, rows)
                keys, owner = bucket_keys(prints, rows, percent, ranks)
                # Copies within the slice are sent once.
                _, first = np.unique(nodes, return_index=True)
                once = np.zeros(len(nodes), bool)
                once[first] = True
                keep = once[owner]
                keys, owner = keys[keep], owner[keep]
                yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(signed(nodes[owner])), pa.array(np.diff(rows)[owner])], ["key", "node", "size"])

    return run


def size_runs(key: np.ndarray, node: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of each bucket by size, and where runs begin among them.

    A run ends where the next set is too large to be similar to the one before it.
    """
    order = np.lexsort((node, size, key))
    key, node, size = key[order], node[order], size[order]
    once = np.ones(len(key), bool)
    once[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node, size = key[once], node[once], size[once]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:])
    return node, new


def meetings(key: np.ndarray, node: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of nodes that met and may be similar by size, as rows of group and node.

    A group is named by its members, so nodes that meet in many buckets form it once.
    """
    node, new = size_runs(key, node, size, percent)
    rows = np.append(np.flatnonzero(new), len(node))
    group = np.repeat(signed(set_prints(node.view(np.uint64), rows)), np.diff(rows))
    several = np.repeat(np.diff(rows) > 1, np.diff(rows))
    pairs = np.unique(np.stack([group[several], node[several]], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _meet(percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        parts = [tuple(b.column(c).to_numpy() for c in ("key", "node", "size")) for b in batches if b.num_rows]
        if parts:
            group, node = meetings(*(np.concatenate(p) for p in zip(*parts)), percent)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(node)], ["met", "node"])

    return run


class CountTree:
    """An R-tree of count vectors: boxes of 32 points, and boxes of 32 boxes.

    Only the upper corner of a box matters, as it bounds the overlap from above.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.corners = [counts]
        while len(self.corners[-1]) > BOX:
            below = self.corners[-1]
            self.corners.append(np.maximum.reduceat(below, np.arange(0, len(below), BOX), axis=0))

    def search(self, point: np.ndarray, least: float) -> np.ndarray:
        """Points whose overlap with this one may reach ``least``."""
        at = np.arange(len(self.corners[-1]))
        for depth in range(len(self.corners) - 1, -1, -1):
            at = at[np.minimum(self.corners[depth][at], point).sum(axis=1) >= least]
            if depth:
                at = (at[:, None] * BOX + np.arange(BOX)).ravel()
                at = at[at < len(self.corners[depth - 1])]
        return at


def join_points(counts: np.ndarray, percent: int, alike: Callable[[int, int], bool], odd: OddGroups | None = None) -> list[tuple[int, int]]:
    """Pairs of points that overlap enough and are ``alike``; pairs already connected are left out.

    With ``odd``, pairs that differ in too many groups are left out as well.
    """
    sizes = counts.sum(axis=1)
    order = np.argsort(sizes, kind="stable")
    counts, sizes = counts[order], sizes[order]
    tree, label, links = CountTree(counts), np.arange(len(counts)), []
    for i in range(len(counts) - 1):
        # Two sets overlap enough from percent * (a + b) / (100 + percent) on; b is at least a here.
        near = tree.search(counts[i], percent * 2 * sizes[i] / (100 + percent))
        near = near[(near > i) & (label[near] != label[i]) & (percent * sizes[near] <= 100 * sizes[i])]
        if odd and len(near):
            near = near[(100 + percent) * odd.differ(order[i], order[near]) <= (100 - percent) * (sizes[i] + sizes[near])]
        for j in near:
            if label[i] != label[j] and alike(order[i], order[j]):
                links.append((int(order[i]), int(order[j])))
                label[label == label[j]] = label[i]
    return links


def _sift(percent: int) -> Callable[[Batches], Batches]:
    """Rows arrive block by block; only the points and bits of one block are held at a time."""

    def run(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("block", "node", "point", "odd"))))
        found = []
        for _, block in groupby(rows, key=itemgetter(0)):
            _, nodes, points, odd = zip(*block)
            pairs = join_points(np.stack([unpacked(p) for p in points]), percent, lambda i, j: True, OddGroups(odd))
            found += [(nodes[i], nodes[j]) for i, j in pairs]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def split_sets(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Positions of the sets in groups, so that similar sets share a group.

    Sets meet by their rarest shingles again, but now shingles are counted among these sets
    alone. Passages that brought unlike documents here are common among them.
    """
    counts = np.zeros(1 << int(np.uint64(64) - SET_BITS), np.int32)
    for prints in sets:
        counts[prints >> SET_BITS] += 1
    keys = []
    for prints in sets:
        ordered = np.sort((counts[prints >> SET_BITS].astype(np.uint64) << SET_BITS) | (prints & ((np.uint64(1) << SET_BITS) - np.uint64(1))))
        keys.append(ordered[: len(prints) + percent * -len(prints) // 100 + 1].copy())
    sizes, owner = np.array([len(s) for s in sets]), np.repeat(np.arange(len(sets)), [len(k) for k in keys])
    node, new = size_runs(np.concatenate(keys), owner, sizes[owner], percent)
    pairs = np.stack([node, node[first_of(np.cumsum(new))]], axis=1)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = label[pairs].min(axis=1)
        np.minimum.at(label, before[pairs[:, 0]], least)
        np.minimum.at(label, before[pairs[:, 1]], least)
        label = label[label]
    order = np.argsort(label, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(label[order])) + 1)
    return [group for group in groups if len(group) > 1]


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that are linked, directly or through others."""
    return [(int(group[i]), int(group[j])) for group in split_sets(sets, percent) for i, j in link_group([sets[k] for k in group], percent)]


def link_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """The pairs of ``link_sets`` for sets that may all be similar, found with a tree of their counts."""

    def alike(i: int, j: int) -> bool:
        own, other = sets[i], sets[j]
        at = np.minimum(np.searchsorted(other, own), len(other) - 1)
        both = int(np.count_nonzero(other[at] == own))
        return 100 * both >= percent * (len(own) + len(other) - both)

    return join_points(np.stack([shingle_counts(s) for s in sets]), percent, alike)


def _verify(width: int, percent: int) -> Callable[[Batches], Batches]:
    """Rows arrive block by block; only the shingles of one block are held at a time."""

    def link(sets: dict[int, np.ndarray]) -> np.ndarray:
        nodes = list(sets)
        links = link_sets(list(sets.values()), percent) if len(nodes) > 1 else []
        return np.array([(nodes[i], nodes[j]) for i, j in links], np.int64).reshape(-1, 2)

    def run(batches: Batches) -> Batches:
        block, sets, found = None, {}, []
        for batch in batches:
            places = zip(batch.column("block").to_pylist(), batch.column("node").to_pylist())
            for _, _, data, offsets in text_slices(batch.column("text")):
                prints, rows = shingle_sets(data, offsets, width)
                for start, end in zip(rows[:-1], rows[1:]):
                    b, node = next(places)
                    if b != block:
                        found.append(link(sets))
                        block, sets = b, {}
                    sets[node] = prints[start:end].copy()
        pairs = np.concatenate([*found, link(sets)])
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def in_blocks(nodes: DataFrame, key: str) -> DataFrame:
    """Deal the nodes of each ``key`` into blocks of a bounded size; any two of them share one."""
    sizes = nodes.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    placed = nodes.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    return placed.withColumn("other", F.explode(others)).select(F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")).alias("block"), "node")


def similar_documents(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each document with ``n_shingles`` and ``component_id``, the least id it is linked with.

    Documents link when they share at least ``percent`` of their joint shingles; links
    reach on through other documents. Texts that are null or have no words stay alone, as do
    rows without a ``doc_id``. Repeated rows are alike and fall together.
    """
    docs = texts_of(docs)
    # Whole texts go to Python; small batches keep a worker's memory low.
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        own = saved(docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, node long, point binary, odd binary"), "sets")
        one_each = own.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        keyed = docs.select("text").mapInArrow(_bucket_rows(width, percent, cell_ranks(docs, width)), "key long, node long, size long")
        met = saved(keyed.repartition("key").mapInArrow(_meet(percent), "met long, node long").distinct(), "met")
        points = own.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("point").alias("point"), F.first("odd").alias("odd"))
        blocks = in_blocks(met, "met").join(points, "node")
        near = components(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_sift(percent), "a long, b long"))
        members = saved(in_blocks(near, "component").join(one_each, "node"), "near")
        likely = maybe_among(docs, members, "likely").where("likely")
        texts = likely.join(members.hint("merge"), "doc_id").select("block", "node", "text")
        links = texts.repartition("block").sortWithinPartitions("block").mapInArrow(_verify(width, percent), "a long, b long")
        linked = components(links)
    named = linked.join(one_each, "node").groupBy("component").agg(F.min("doc_id").alias("least"))
    names = linked.join(named, "component").select("node", "least")
    names = one_each.join(names, "node", "left").select("node", F.coalesce("least", "doc_id").alias("component_id"))
    nodes = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node"))
    return own.withColumn("node", nodes).join(names, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each component the one with the least id stays.

    Of several rows with one id, one stays. Rows without an id are never taken for copies. All columns are kept.
    """
    kept = without_ids(docs, similar_documents(docs, width, percent).where("component_id <> doc_id"))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return without_ids(kept, repeated).unionByName(once)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share 85% of their four-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), width=4, percent=85)
