"""Fill-in-middle transformation and the index of line ends behind it."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from carelake.llm.middle import fill_in_middle, fitted, line_ends, restored
from carelake.llm.text import setting


def by_hand(key: object, text: str | None, share: int = 100) -> tuple:
    text, key = text or "", "" if key is None else key
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_plain_code_and_give_the_texts_back(spark, documents):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["word ", "\n", "é𝒳", "<", "P>", "\r", "long line " * 40]) for _ in range(rng.randrange(60))) for _ in range(150)]
    # Made-up odd texts: none, only line ends, marks, one above the size of a slice.
    texts += [None, "", "\n", "\n\n", "no end", "a\n<S>b", "<<S\nS>>\nx", "line \n" * 500_000, "same\ntext\n", "same\ntext\n"]
    rows = [*enumerate(texts), (None, "a\nb\nc\n"), (5, "an id\nused twice")]
    docs = documents(rows).withColumn("form", F.lit("own")).withColumn("output", F.lit(1))
    for share in (100, 40):
        cut = fill_in_middle("text", "doc_id", share=share)
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
            got = docs.withColumn("cut", cut).select("doc_id", "text", "cut.*", restored(F.col("cut.output"), F.col("cut.form")).alias("back")).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, r.text, share)
            assert r.back == (r.text or "")
    assert docs.limit(0).select(cut).count() == 0


def test_index_finds_every_position():
    rng = np.random.default_rng(4)
    sizes = np.concatenate([rng.integers(1, 30, 5000), rng.integers(1, 5000, 800), np.full(3000, 80)])
    places = np.concatenate([np.cumsum(sizes), [7], np.cumsum(sizes[::-1])])
    groups = np.array([0, len(sizes), len(sizes) + 1, len(places)])
    index = fitted(places, groups)
    assert (index.position(np.arange(len(places))) == places).all()
    assert index.residual.dtype == np.int8 and len(index.first) < len(places) / 8


def test_line_ends_of_neighbouring_texts():
    data = np.frombuffer(b"a\nbc\n\nd", np.uint8)
    ends, rows = line_ends(data, np.array([0, 4, 4, 6, 7]))
    assert [ends[a:b].tolist() for a, b in zip(rows, rows[1:])] == [[0, 2, 4], [4], [4, 5, 6], [6, 7]]
