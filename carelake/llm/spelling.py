"""Group spelling variants: words one edit apart, and the frequent word a rare one stands for.

The vocabulary becomes a minimal automaton. Composed with a transducer that makes one
edit and with the automaton again, it accepts exactly the pairs of words that are one edit
apart, and walking the composition level by level lists them. An edit leaves either the
first or the last half of a word alone. So the composition falls into parts that start in the
state behind one such half, and every part is small and complete by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import mix, saved

LETTERS = r"a-zÀ-ÿ"
CHUNK = 200_000
CODES = 1 << 21
NEAR = "word string, n long, n_near long, near struct<less: long, word: string>"


class Level(NamedTuple):
    """The arcs that leave one level of an automaton, by state and letter.

    ``skipped`` counts the words that sort before those an arc leads to, so that the sum along a
    path is the place of its word.
    """

    first: np.ndarray
    key: np.ndarray
    to: np.ndarray
    skipped: np.ndarray

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of the given states, with the places of these states."""
        count = self.first[states + 1] - self.first[states]
        source = np.repeat(np.arange(len(states)), count)
        return source, np.arange(len(source)) - np.repeat(np.cumsum(count) - count - self.first[states], count)

    def letter(self, arc: np.ndarray) -> np.ndarray:
        return self.key[arc] % CODES


def acceptor(words: np.ndarray) -> list[Level]:
    """The minimal automaton of distinct, sorted words of equal length (a row of code points each)."""
    count, length = words.shape
    changed = np.full(count, -1)
    if length:
        changed[1:] = (words[1:] != words[:-1]).argmax(axis=1)
    levels, begins, state = [], np.arange(count), np.zeros(count, np.int64)
    for t in range(length - 1, -1, -1):
        above = np.flatnonzero(changed < t)
        parent = np.searchsorted(above, begins, "right") - 1
        arcs = words[begins, t].astype(np.int64)
        mark = mix((state * CODES + arcs).astype(np.uint64) + np.uint64(1))
        first = np.searchsorted(parent, np.arange(len(above) + 1))
        # States with the same arcs are one.
        _, chosen, merged = np.unique(np.add.reduceat(mark, first[:-1]), return_index=True, return_inverse=True)
        degree = first[chosen + 1] - first[chosen]
        kept = np.arange(degree.sum()) + np.repeat(first[chosen] - np.cumsum(degree) + degree, degree)
        key = np.repeat(np.arange(len(chosen)), degree) * CODES + arcs[kept]
        levels.append(Level(np.concatenate([[0], np.cumsum(degree)]), key, state[kept], (begins - above[parent])[kept]))
        begins, state = above, merged
    return levels[::-1]


def _together(left: Level, right: Level, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Let both states of each pair read the same letter; also returns the letters."""
    source, arc = left.leaving(pairs[0])
    letter = left.letter(arc)
    wanted = pairs[1][source] * CODES + letter
    other = np.minimum(np.searchsorted(right.key, wanted), len(right.key) - 1)
    found = right.key[other] == wanted
    source, arc, other = source[found], arc[found], other[found]
    return np.stack([left.to[arc], right.to[other], pairs[2][source] + left.skipped[arc], pairs[3][source] + right.skipped[other]]), letter[found]


def replaced(words: list[Level], start: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that differ in one letter, at ``start`` or later, each pair once."""
    same, edited = np.zeros((2, 1), np.int64), np.zeros((4, 0), np.int64)
    for t, level in enumerate(words):
        edited, _ = _together(level, level, edited)
        source, arc = level.leaving(same[0])
        if t >= start:
            one, other = level.leaving(same[0][source])
            later = other > arc[one]
            one, other = one[later], other[later]
            place = same[1][source[one]]
            new = np.stack([level.to[arc[one]], level.to[other], place + level.skipped[arc[one]], place + level.skipped[other]])
            edited = np.concatenate([edited, new], axis=1)
        same = np.stack([level.to[arc], same[1][source] + level.skipped[arc]])
    return edited[2], edited[3]


def deleted(longer: list[Level], words: list[Level], start: int, inside_run: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all longer words and the words they become without one letter, at ``start`` or later.

    Of a run of equal letters only the first can go, or, ``inside_run``, the one at ``start``.
    """
    same, edited, before = np.zeros((4, 1), np.int64), np.zeros((4, 0), np.int64), np.full(1, -1)
    for t, level in enumerate(longer):
        if t:
            edited, _ = _together(level, words[t - 1], edited)
        if t >= start:
            source, arc = level.leaving(same[0])
            if t > start or not inside_run:
                new_letter = level.letter(arc) != before[source]
                source, arc = source[new_letter], arc[new_letter]
            new = np.stack([level.to[arc], same[1][source], same[2][source] + level.skipped[arc], same[3][source]])
            edited = np.concatenate([edited, new], axis=1)
        if t < len(words):
            same, before = _together(level, words[t], same)
    return edited[2], edited[3]


def near_pairs(paths: list[str], size: int, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of ``size`` and ``size + 1`` letters that are one edit apart and share their first half.

    ``paths`` are sorted. Read backwards, they yield the pairs that differ in what is their first half when
    read forwards, so that both readings together yield each pair once. Pairs of two longer words belong to the next size.
    """
    lengths = np.fromiter(map(len, paths), np.int64, len(paths))
    short, long = np.flatnonzero(lengths == size), np.flatnonzero(lengths == size + 1)
    half = size - size // 2 if backwards else size // 2
    if not len(short) or len(paths) < 2:
        return short[:0], short[:0]

    def automaton(at: np.ndarray, length: int) -> list[Level]:
        codes = "".join(paths[i] for i in at).encode("utf-32-le")
        return acceptor(np.frombuffer(codes, np.uint32).reshape(len(at), length))

    words = automaton(short, size)
    a, b = replaced(words, half)
    one, other = short[a], short[b]
    if len(long):
        a, b = deleted(automaton(long, size + 1), words, half + backwards, not backwards)
        one, other = np.concatenate([one, long[a]]), np.concatenate([other, short[b]])
    return one, other


def _nearest(part: pa.Table) -> pa.RecordBatch:
    """For each word with near ones in its part: how many, and the most frequent of them."""
    backwards, sizes = part["backwards"].to_numpy(), part["size"].to_numpy()
    cuts = np.flatnonzero((np.diff(sizes) != 0) | (np.diff(backwards) != 0)) + 1
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        one, other = near_pairs(part["path"][start:end].to_pylist(), int(sizes[start]), bool(backwards[start]))
        pairs += [(one + start, other + start), (other + start, one + start)]
    word, near = (np.concatenate(side) for side in zip(*pairs))
    n, order = part["n"].to_numpy(), pc.rank(part["word"].combine_chunks(), tiebreaker="dense").to_numpy()
    by_word = np.lexsort((order[near], -n[near], word))
    word, near = word[by_word], near[by_word]
    word, first, count = np.unique(word, return_index=True, return_counts=True)
    best, words = near[first], part["word"].combine_chunks()
    nearest = pa.StructArray.from_arrays([pa.array(-n[best]), words.take(pa.array(best))], ["less", "word"])
    return pa.RecordBatch.from_arrays([words.take(pa.array(word)), pa.array(n[word]), pa.array(count), nearest], ["word", "n", "n_near", "near"])


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work on whole parts, about ``CHUNK`` words at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CHUNK:
            table = pa.Table.from_batches(waiting)
            part = table["part"].to_numpy()
            done = int(np.flatnonzero(part != part[-1])[-1]) + 1 if (part != part[-1]).any() else 0
            if done:
                yield _nearest(table[:done])
                waiting = table[done:].to_batches()
    if waiting and sum(b.num_rows for b in waiting):
        yield _nearest(pa.Table.from_batches(waiting))


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """Every run of at least ``shortest`` Latin letters of the texts, as ``doc_id`` and ``word``, with A-Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{shortest},}})"))).alias("word"))


def vocabulary(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Distinct values of ``word`` with at least ``shortest`` letters and ``least`` occurrences, as ``word`` and ``n``."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def near_words(counted: DataFrame) -> DataFrame:
    """Add ``n_near`` and ``near`` to distinct words: how many are one edit away, and the most frequent of these.

    Of equally frequent ones, the first in code-point order is taken.
    """
    size = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    rows = counted.select("word", "n", size).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("backwards"))
    rows = rows.withColumn("path", F.when(F.col("backwards") == 1, F.reverse("word")).otherwise(F.col("word")))
    half = F.when(F.col("backwards") == 1, F.ceil(F.col("size") / 2)).otherwise(F.floor(F.col("size") / 2))
    rows = rows.withColumn("part", F.xxhash64("backwards", "size", F.substring("path", F.lit(1), half.cast("int"))))
    found = rows.repartition("part").sortWithinPartitions("backwards", "size", "path").mapInArrow(_compose, NEAR)
    alone = counted.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less: long, word: string>").alias("near"))
    return alone.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of the vocabulary with the ``form`` and the ``root`` it is a variant of.

    ``words`` holds an occurrence of a ``word`` per row; null and shorter ones are ignored, like other columns.
    The form is the most frequent word one edit away, if it is at least ``ratio`` times as
    frequent as the word itself, else null. The root is where following the forms ends; a word
    without a form is its own root. Returns word, form, root, n, n_near and form_n.
    """
    near = near_words(saved(vocabulary(words, shortest, least), "words"))
    form = -F.col("near.less") >= F.col("n") * ratio
    near = near.select("word", F.when(form, F.col("near.word")).alias("form"), "n", "n_near", F.when(form, -F.col("near.less")).alias("form_n"))
    near = saved(near, "near-words")
    most = near.agg(F.max("n")).first()[0] or 1
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every form, which bounds the way to a root; each round doubles the steps.
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
