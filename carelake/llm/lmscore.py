"""Score documents with a language model of two factors.

The probability of a word is that of its class after all words before it, times that of the
word within its class. A gated recurrent network (see ``gru``) gives the first factor, word
counts the second; both learn from all words of all training documents. Documents are dealt
into blocks of some thousand. Each block is told the counts of the words it holds, so the
vocabulary is never in one place, and trains the network on its own documents; after each
round the blocks' weights are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.gru import score, train
from carelake.llm.text import SPACE_CHARS, byte_table, find_words, read_table, saved, signed, spans_hash, text_slices, texts_of

START_DOCS = 512
START_WORDS = 2000
ROUNDS = 4
GROUP_DOCS = 512
RATE = 0.003
FIXED_POINT = float(1 << 32)
FREQUENT = 40
ENDINGS = 22
CLASSES = 2 + FREQUENT + ENDINGS
BLOCK_DOCS = 4000
END = np.uint64(0x656E64)


@dataclass(frozen=True)
class WordClasses:
    """Class 0 is the end of a text; frequent words have their own, others go by their ending."""

    words: np.ndarray
    endings: np.ndarray

    def of(self, prints: np.ndarray, endings: np.ndarray) -> np.ndarray:
        found = self.endings[endings]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, prints), len(self.words) - 1)
            found = np.where(self.words[at] == prints, at + 1, found)
        return np.where(prints == END, 0, found)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all lower-cased words and one end per row, their last two bytes, and offsets."""
    inside, values = byte_table(SPACE_CHARS, True)
    starts, ends, rows = find_words(data, offsets, inside)
    last, before = data[ends - 1].astype(np.int64), np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64)
    lower = lambda c: np.where((c >= 65) & (c <= 90), c + 32, c)
    last = lower(last) + 256 * lower(before)
    prints = np.insert(spans_hash(values[data], starts, ends), rows[1:], END)
    return prints, np.insert(last, rows[1:], 0), rows + np.arange(len(rows))


def learn_classes(words: DataFrame) -> tuple[WordClasses, int, int, np.ndarray]:
    """Word classes by what is frequent, from one row per word with its ``ending`` and ``total``.

    Also all words' total, how many distinct ones there are, and total and distinct words of
    each class together, which is at least one.
    """
    sums = words.groupBy((F.col("word") == int(END)).alias("end"), "ending").agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("distinct")).collect()
    common = words.where(F.col("word") != int(END)).orderBy(F.desc("total"), "word").limit(FREQUENT).collect()
    rest = Counter({r["ending"]: r["total"] for r in sums if not r["end"]})
    for r in common:
        rest[r["ending"]] -= r["total"]
    table = np.full(65536, CLASSES - 1, np.int64)
    for i, e in enumerate(sorted((e for e in rest if rest[e] > 0), key=lambda e: (-rest[e], e))[:ENDINGS]):
        table[e] = FREQUENT + 1 + i
    prints = np.array([r["word"] for r in common], np.int64).view(np.uint64)
    classes = WordClasses(np.sort(prints), table)
    room = np.ones(CLASSES)
    for r in sums:
        room[0 if r["end"] else table[r["ending"]]] += r["total"] + r["distinct"]
    for r, own in zip(common, classes.of(prints, np.zeros(len(prints), np.int64))):
        room[table[r["ending"]]] -= r["total"] + 1
        room[own] += r["total"] + 1
    return classes, sum(r["total"] for r in sums), sum(r["distinct"] for r in sums), room


def _class_rows(classes: WordClasses) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's words as a string of bytes, one class each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                prints, endings, rows = tokens(data, offsets)
                kinds = classes.of(prints, endings).astype(np.uint8)
                found = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(rows.astype(np.int32)), pa.py_buffer(kinds)])
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("block"), found], ["doc_id", "block", "classes"])

    return run


def _learner(net: dict[str, np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """The weights after learning from one block's documents, as whole numbers, so that sums are exact."""

    def run(docs: pa.Table) -> pa.Table:
        found, own = docs.sort_by([("doc_id", "ascending"), ("classes", "ascending")]).column("classes"), net
        for a in range(0, len(found), GROUP_DOCS):
            own = train(sequences_of(found.slice(a, GROUP_DOCS)), CLASSES, epochs=1, rate=RATE, start=own)
        flat = np.concatenate([own[k].ravel() for k in sorted(own)]).astype(np.float64)
        return pa.table({"at": np.arange(len(flat)), "weight": np.rint(flat * FIXED_POINT).astype(np.int64)})

    return run


def sequences_of(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Class sequences from their strings of bytes."""
    return [np.frombuffer(s.as_buffer(), np.uint8) for s in column]


def learn_network(sequences: DataFrame) -> dict[str, np.ndarray]:
    """Train on all documents, given as ``doc_id``, ``block`` and ``classes``.

    The beginnings of a few hundred documents give the first weights. Then every document is
    learned from whole in one of the rounds: all blocks go on from the same weights, and the
    mean of theirs is where the next round starts.
    """
    order = F.xxhash64(F.lit(3), "doc_id")
    begin = sequences.select("doc_id", F.substring("classes", 1, START_WORDS).alias("classes")).orderBy(order, "doc_id", "classes").limit(START_DOCS)
    net = train(sequences_of(begin.toArrow().column("classes")), CLASSES)
    for n in range(ROUNDS):
        now = sequences.where(F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(ROUNDS)) == n)
        learned = now.groupBy("block").applyInArrow(_learner(net), "at long, weight long")
        rows = learned.groupBy("at").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
        if rows:
            flat, at = np.array([r["weight"] / r["n"] / FIXED_POINT for r in rows], np.float32), 0
            for k in sorted(net):
                net[k], at = flat[at : at + net[k].size].reshape(net[k].shape), at + net[k].size
    return net


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block with their ending and how often training documents have them."""

    def count(blocks: np.ndarray, prints: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((prints, blocks))
        blocks, prints = blocks[order], prints[order]
        new = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (prints[1:] != prints[:-1])))
        return blocks[new], prints[new], endings[order][new], np.add.reduceat(counts[order], new)

    for batch in batches:
        block = batch.column("block").to_numpy()
        learn = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        parts = []
        for first, last, data, offsets in text_slices(batch.column("text")):
            prints, endings, rows = tokens(data, offsets)
            row = np.repeat(np.arange(first, last), np.diff(rows))
            parts.append(count(block[row], prints, endings, learn[row].astype(np.int64)))
        if not parts:
            continue
        blocks, prints, endings, counts = count(*(np.concatenate(p) for p in zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (blocks, signed(prints), endings, counts)], ["block", "word", "ending", "n"])


def _scorer(classes: WordClasses, net: dict[str, np.ndarray], total: int, distinct: int, class_room: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        known = words.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, counts = known[order], words.column("total").to_numpy()[order]
        docs = docs.combine_chunks()
        sizes, found, base, model, every = [], [], [], [], []
        for _, _, data, offsets in text_slices(docs.column("text")):
            prints, endings, rows = tokens(data, offsets)
            count = counts[np.searchsorted(known, prints)]
            kinds = classes.of(prints, endings)
            every.append(kinds.astype(np.uint8))
            sums = lambda x: np.add.reduceat(x, rows[:-1])
            sizes.append(np.diff(rows))
            found.append(sums((count > 0).astype(np.int64)))
            own = np.log10(count + 1.0)
            base.append(sums(own - np.log10(total + distinct + 1.0)))
            model.append(sums(own - np.log10(class_room[kinds])))
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        sizes = np.concatenate(sizes)
        likely = np.concatenate(model) + score(net, np.concatenate(every), np.append(0, np.cumsum(sizes)))
        columns = [pa.array(np.concatenate(found)), pa.array(np.full(len(sizes), total)), pa.array(np.concatenate(base)), pa.array(likely)]
        return pa.Table.from_arrays([docs.column("doc_id"), docs.column("held_out"), pa.array(sizes), *columns], names)

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text, learning from documents that aren't held out.

    ``base_score`` is that of a model of single words with one added to each count.
    Text is lower-cased (A-Z) and divided by white space; each text ends with a token of
    its own, so a null or empty text has one. Repeated rows are scored alike and counted each.
    """
    docs = texts_of(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    blocks = max(1, -(-docs.count() // BLOCK_DOCS))
    dealt = docs.withColumn("block", F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(blocks)))
    rows = dealt.drop("doc_id").repartition("block").mapInArrow(_word_rows, "block long, word long, ending long, n long")
    # A block has a row for a word from each of its batches; one of them stays.
    by_block = Window.partitionBy("word").orderBy("block")
    total = F.sum("n").over(by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.select("block", "word", "ending", total.alias("total"), F.lag("block").over(by_block).alias("before"))
    rows = saved(rows.where("before is null or before <> block"), "words")
    classes, total, distinct, room = learn_classes(rows.where("before is null and total > 0"))
    sequences = dealt.where("not held_out").mapInArrow(_class_rows(classes), "doc_id long, block long, classes binary")
    net = learn_network(saved(sequences, "classes"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(rows.select("block", "word", "total").groupBy("block")).applyInArrow(
        _scorer(classes, net, total, distinct, room), schema
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a seventh of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, root, "documents"), held_out)
