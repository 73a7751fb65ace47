"""The similarity join against brute force on small, made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carelake.llm.components import components
from carelake.llm.similar import CELLS, OddGroups, bucket_keys, join_points, link_sets, odd_groups, one_of_each, shingle_counts, similar_documents, split_sets


def shingles(text, width):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w.decode() for w in low.encode().split()]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def by_hand(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def edited_copies(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Stone", "river", "été", "lamp", "moss"]) + str(rng.randrange(300))
    rows = [(500, None), (501, ""), (502, " \n "), (503, "one two"), (504, "One two"), (505, "one")]
    for group in range(12):
        base = [word() for _ in range(rng.choice([6, 9, 15, 30, 80, 300]))]
        for copy in range(rng.randint(1, 7)):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                text[rng.randrange(len(text))] = word()
            rows.append((group * 20 + copy, " ".join(text)))
            base = text if rng.random() < 0.5 else base
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, width, percent", [(1, 4, 85), (2, 5, 80), (3, 4, 85)])
def test_components_match_brute_force(documents, seed, width, percent):
    rows = edited_copies(seed)
    got = similar_documents(documents(rows), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows, width, percent)


def test_similar_sets_always_share_a_bucket():
    rng = np.random.default_rng(5)
    ranks = rng.permutation(CELLS).astype(np.uint64)
    for percent in (80, 85):
        for size in [*range(5, 40), 90, 250, 700]:
            for _ in range(6):
                common = size * percent // 100 + 1
                rest = rng.integers(0, size - common + 1)
                a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
                b = np.concatenate([a[: size - rest], rng.integers(0, 1 << 63, rng.integers(0, rest + 1), dtype=np.uint64)])
                both = size - rest
                if 100 * both < percent * (len(a) + len(b) - both) or rest == 0:
                    continue
                keys, owner = bucket_keys(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)]), percent, ranks)
                assert set(keys[owner == 0]) & set(keys[owner == 1]), (percent, len(a), len(b))


def test_tree_finds_what_all_pairs_would():
    rng = np.random.default_rng(6)
    base = [np.unique(rng.integers(0, 1 << 63, 200, dtype=np.uint64)) for _ in range(30)]
    sets = [np.unique(np.concatenate([base[i % 30][i // 30 :], rng.integers(0, 1 << 63, i // 30, dtype=np.uint64)])) for i in range(120)]
    label = list(range(120))
    for i, j in link_sets(sets, 85):
        label = [label[i] if x == label[j] else x for x in label]
    assert len(set(label)) == 30 and all(label[i] == label[i % 30] for i in range(120))


def test_a_shared_passage_does_not_group_unlike_sets():
    rng = np.random.default_rng(7)
    passage = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.integers(0, 1 << 63, 100, dtype=np.uint64), passage])) for _ in range(50)]
    sets.append(sets[8][5:])
    assert [sorted(group.tolist()) for group in split_sets(sets, 80)] == [[8, 50]]


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_missing_ids_repeats_and_no_rows(documents):
    text = " ".join(f"word{i}" for i in range(40))
    got = similar_documents(documents([(3, text), (3, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (3, 2), (3, 2)]
    assert similar_documents(documents([(1, "a")]).where("false")).count() == 0


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(4, text), (2, text + " more"), (2, text + " more"), (7, "something else"), (7, "something else"), (8, None), (8, None), (None, text), (None, text)]
    got = one_of_each(documents(rows))
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 0, 2, 7, 8] and got.columns == ["doc_id", "text", "lang", "source"]


def test_sketches_part_long_unlike_sets_and_no_others():
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (5000, 5100, 4090, 4100, 70, 60)]
    sets += [np.sort(np.concatenate([s[: len(s) * 9 // 10], rng.integers(0, 1 << 63, len(s) // 12, dtype=np.uint64)])) for s in sets]
    counts, odd = np.stack([shingle_counts(s) for s in sets]), OddGroups([odd_groups(s) for s in sets])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if len(b) >= len(a):
                assert odd.differ(i, np.array([j]))[0] <= len(np.setxor1d(a, b))
    assert len(join_points(counts[:4], 80, lambda i, j: True)) == 3 and not join_points(counts[:4], 80, lambda i, j: True, odd)
    assert sorted(tuple(sorted(p)) for p in join_points(counts, 80, lambda i, j: True, odd)) == [(i, i + 6) for i in range(6)]
