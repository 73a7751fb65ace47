from __future__ import annotations

from corpus_pipeline import STAGES, known_language, run
from pyspark.sql import functions as F

from carelake.llm.text import read_table


def test_stages_keep_the_columns_and_end_in_shards(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert kept.limit(1).count() == 1
    got = run(spark, sf001)
    assert got.columns == [*docs.columns, "shard", "slot"]
    assert got.groupBy("shard", "slot").count().where("count > 1").count() == 0


def test_languages_are_named_by_the_text(spark, documents):
    # Made-up sentences stand in for documents; number 9 has a wrong label.
    rows = [(i, "the stone and the river ran by " * 20, "en", "a") for i in range(5)]
    rows += [(i, "der Stein und der Fluss liefen vorbei " * 20, "de", "a") for i in [*range(5, 9), *range(100, 400)]]
    rows += [(9, "the river and the stone " * 9, "de", "a"), (10, "der Fluss", None, "a"), (11, "12 !", "en", "a"), (12, None, "en", "a")]
    docs = documents(rows)
    got = {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()}
    assert got == {i: "en" if i < 5 or i == 9 else "de" for i in [*range(11), *range(100, 400)]}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in known_language(spark, unlabelled, "").collect()} == {*range(11), *range(100, 400)}


def test_stages_leave_columns_of_any_name_alone(spark, documents, sf001):
    # Made-up texts in columns named like those the operators use themselves.
    rows = [(i, f"the river {i} and stone number {i} ran by the old mill {i * 7} " * 5, "en", "ab"[i % 2]) for i in range(40)]
    extra = {name: F.concat(F.lit(name), "doc_id") for name in ("_id", "_ID_", "_repeats", "_copy", "_copy_of", "score", "lang_pred", "others", "n", "row", "node")}
    docs = documents(rows).withColumns(extra)
    for name, stage in STAGES:
        kept = stage(spark, docs, sf001)
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        found = kept.collect()
        assert found and all(r[c] == f"{c}{r.doc_id}" for r in found for c in extra), name
