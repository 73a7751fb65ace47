"""Removal of repeated text against brute force on small, made-up corpora."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from carelake.llm.passages import doubling, remove_shared_passages
from carelake.llm.suffixes import SuffixLevels, remove_repeated_bytes

WORDS = ["the", "of", "and", "stone", "river", "été", "über", "lamp", "x", "moss"]


def corpus(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    line = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(n))
    shared = [line(rng.randint(8, 60)) for _ in range(4)]
    rows: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, "   \n"), (1003, "ab" * 400), (1004, "the " * 90)]
    for i in range(60):
        parts = [line(rng.randint(1, 40)) for _ in range(rng.randint(1, 3))]
        parts.insert(rng.randrange(len(parts) + 1), rng.choice(shared))
        rows.append((i * 7 % 61, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(200 + i, rows[10 + i][1]) for i in range(6)]
    edited = rows[12][1].split(" ")
    edited[len(edited) // 2] = "changed"
    return rows + [(300, " ".join(edited))]


def bytes_by_hand(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            piece = data[i : i + size]
            if piece in seen:
                gone[i : i + size] = True
            seen.add(piece)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    return out


def words_by_hand(rows, size):
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), doc_id) < doc_id:
                gone[i : i + size] = [True] * size
        left = [w for w, g in zip(words, gone) if not g]
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(b" ".join(left)).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(documents, seed):
    rows = corpus(seed)
    got = remove_repeated_bytes(documents(rows), match=50, head=16).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == bytes_by_hand(rows, 50)


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_passages_match_brute_force(documents, seed):
    rows = corpus(seed)
    got = remove_shared_passages(documents(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == words_by_hand(rows, 13)


def test_repeated_rows_and_missing_ids(documents):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (None, text), (None, None)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(documents(rows)).collect()) == [(0, 0), (0, 0), (1, 0), (1, 0)]
    assert all(r.n_removed == 0 for r in remove_shared_passages(documents(rows)).collect())


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([(1, "a")]).where("false")).count() == 0
    assert remove_shared_passages(documents([(1, "a")]).where("false")).count() == 0


def test_levels_stay_few_and_know_all():
    levels, rng = SuffixLevels(), np.random.default_rng(3)
    every = []
    for _ in range(40):
        batch = np.unique(rng.integers(0, 1 << 60, 50, dtype=np.uint64))
        every.append(batch)
        levels.add(batch)
    assert len(levels.levels) <= 7
    assert levels.seen(np.sort(np.concatenate(every))).all()
    assert not levels.seen(np.array([1 << 61], np.uint64)).any()


def test_doubling_ends_at_the_window():
    assert doubling(4, 13) == (8, 13)
    assert doubling(13, 13) == ()
