"""Steps that take or place whole texts should move them no more than they must."""

from __future__ import annotations

from carelake.llm.sharding import sharded
from carelake.llm.text import maybe_among, without_ids


def test_removing_ids_moves_no_other_texts(documents):
    rows = [(i, f"text {i}") for i in range(3000)] + [(None, "no id"), (7, "again")]
    docs = documents(rows)
    ids = docs.where("doc_id % 3 = 1").select("doc_id")
    assert sorted(r.text for r in without_ids(docs, ids).collect()) == sorted(t for i, t in rows if i is None or i % 3 != 1)
    marked = maybe_among(docs, ids, "maybe").groupBy("maybe").count().collect()
    assert {r.maybe: r["count"] for r in marked}[False] >= 1990


def test_shards_shuffle_the_texts_once(documents):
    # Made-up rows, some with the same id or none.
    rows = [(i % 90, f"text {i}", "en", "ab"[i % 2]) for i in range(120)] + [(None, "no id", "en", None)] * 3
    docs = sharded(documents(rows), shards=7)
    got = docs.collect()
    assert sorted(r.text for r in got) == sorted(r[1] for r in rows)
    assert len({(r.shard, r.slot) for r in got}) == len(rows)
    plan = docs._jdf.queryExecution().optimizedPlan().toString()
    # Two windows rank the ids; only one more numbers rows with their texts, by the key they are joined by.
    assert plan.count("Window") == 3
