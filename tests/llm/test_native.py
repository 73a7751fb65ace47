"""Sharding, mixing and quality rules on small, made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from carelake.llm.mixing import fill_knapsack, mix, mixed, plan_lengths, source_targets
from carelake.llm.quality import judged, text_measures
from carelake.llm.sharding import shard_plan, sharded


def rows_of(sources: dict[str | None, int], seed: int = 1) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for source, n in sources.items():
        for _ in range(n):
            rows.append((len(rows), " ".join(["word"] * rng.randint(1, 30)), "en", source))
    return rows


def test_shards_are_even_and_hold_the_mixture(documents):
    docs = documents(rows_of({"a": 300, "b": 100, None: 57, "c": 3}))
    got = shard_plan(docs.select("doc_id", "source"), shards=7).collect()
    assert len(got) == 460 and len({r.doc_id for r in got}) == 460
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
        assert abs(sum(r.source == "a" for r in got if r.shard == shard) - 300 / 7) <= 2
        assert abs(sum(r.source is None for r in got if r.shard == shard) - 57 / 7) <= 2


def test_copies_get_places_of_their_own(documents):
    docs = documents([(1, "a"), (1, "a"), (None, None), (2, "b")]).withColumn("shard", F.lit("old"))
    got = sharded(docs, shards=2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert sharded(docs.where("false")).count() == 0


def shared_by_hand(sizes, weights, budget, most):
    """Give shares by weight, stop full sources, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = budget * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        unit = (left - sum(full.values())) / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: unit * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, None: 90, "c": 70, "é": 40}, {"x": 5}, {"a": 100, "b": 100, "c": 100}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_by_hand(sizes, (5, 2, 1), 1.5, 2))


def test_knapsack_matches_all_choices():
    rng = random.Random(4)
    for _ in range(40):
        lengths, counts = rng.sample(range(1, 15), 4), [rng.randint(0, 3) for _ in range(4)]
        room = rng.randint(1, 60)
        best = max(s for t in product(*[range(c + 1) for c in counts]) if (s := sum(a * b for a, b in zip(lengths, t))) <= room)
        taken = fill_knapsack(lengths, counts, room)
        assert sum(a * b for a, b in zip(lengths, taken)) == best and all(t <= c for t, c in zip(taken, counts))
    assert plan_lengths([0], [5], 0.0) == (0, [0])


@pytest.mark.parametrize(
    "lengths, count, target, total",
    [(range(25_000, 35_000, 1000), 1, 150_000, 150_000), ((28_000, 30_000), 1, 29_000, 28_000), (range(25_000, 35_000, 1000), 40, 5_003_000, 5_003_000)],
)
def test_long_documents_hit_targets_too(lengths, count, target, total):
    passes, taken = plan_lengths(list(lengths), [count] * len(lengths), target)
    assert passes == 0 and all(0 <= n <= count for n in taken)
    assert sum(n * length for n, length in zip(taken, lengths)) == total


def test_mix_hits_its_targets(documents):
    docs = documents(rows_of({"a": 200, "b": 150, "c": 400, None: 20}) + [(9000, None, "en", "a"), (9001, " ", "en", "zero")])
    got = mix(docs).collect()
    assert len(got) == 772 and all(0 <= r.repeats <= 2 for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= 1
    assert sum(r.repeats for r in got) == mixed(docs).count()
    assert mix(docs.where("false")).count() == 0


def measures_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def test_measures_match_plain_code(documents):
    rng = random.Random(2)
    texts = [None, "", " \n\n ", "a b c d e a b c d e", "x " * 50, "é|ü <b> \x0b𝒳 z\r\n\n x\ny\n x"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "a b c d e f ", "\n", "#", "ß\t"]) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    got = text_measures(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: measures_by_hand(t) for i, t in enumerate(texts)}


def test_odd_documents_are_dropped_and_usual_ones_kept(documents):
    rng = random.Random(3)
    line = lambda end="": " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + end for _ in range(80))
    # Made-up prose in two sources; one of them always marks a tenth of its words.
    rows = [(i, line(), "en", "plain") for i in range(120)]
    rows += [(200 + i, line() + " |" * 8, None, None) for i in range(120)]
    rows += [(900, line("***"), "en", "plain"), (901, line("$$$"), None, None), (902, line().upper(), "en", "plain"), (903, None, "en", "rare")]
    got = {r.doc_id: r.kept for r in judged(documents(rows)).collect()}
    assert all(kept for i, kept in got.items() if i < 900)
    assert not any(got[i] for i in (900, 901, 902, 903))
    assert judged(documents(rows).where("false")).count() == 0
