"""Spelling variants: near words, their forms and roots."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.llm import spelling
from carelake.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(words: list[str], shortest: int, least: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= least}
    near = {w: sorted((v for v in counts if one_edit(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= ratio * counts[w] else None for w in counts}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("seed, alphabet, chunk", [(1, "ab", 200_000), (2, "abé", 20), (3, "aùÿ", 1)])
def test_variants_match_brute_force(spark, monkeypatch, seed, alphabet, chunk):
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    rng = random.Random(seed)
    kinds = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    words = [w for w in kinds for _ in range(int(rng.paretovariate(0.5)) % 300)]
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1), ("", 1)], "word string, near int").repartition(3)
    got = spelling_variants(table, shortest=4, least=2, ratio=3)
    assert {tuple(r) for r in got.collect()} == by_hand(words, 4, 2, 3)


def test_roots_lie_at_the_end_of_long_chains(spark):
    # Each word is ten times as frequent as the one before, which differs in one letter.
    chain = ["aaaaaaa"[: 7 - i] + "b" * i for i in range(6)]
    words = spark.createDataFrame(list(enumerate(chain)), "i int, word string").select("word", F.explode(F.sequence(F.lit(1), (2 * F.pow(10, "i")).cast("int"))))
    got = {r.word: (r.form, r.root) for r in spelling_variants(words).collect()}
    assert got == {w: (onward, chain[-1]) for w, onward in zip(chain, [*chain[1:], None])}


def test_no_words_and_very_long_ones(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    long = "ab" * 1000
    counted = spark.createDataFrame([(long, 5), (long + "b", 9), (long[1:], 9), ("c" + long[1:], 2)], "word string, n long")
    got = {r.word: (r.n_near, r.near and r.near.word) for r in near_words(counted).collect()}
    assert got == {long: (3, long + "b"), long + "b": (1, long), long[1:]: (2, long), "c" + long[1:]: (2, long[1:])}


def test_runs_of_letters(documents):
    docs = documents([(1, "Abcdefg-ABCDEFGÉ xabcdef1 short"), (None, "ÀÀÀÀÀÀÀ"), (3, None), (4, "")])
    assert sorted(r.word for r in letter_runs(docs).collect()) == ["abcdefg", "abcdefgÉ", "xabcdef", "ÀÀÀÀÀÀÀ"]
