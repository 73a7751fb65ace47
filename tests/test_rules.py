"""The effect of corrected classification rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.functions import classify as C
from carelake.plans import quality
from carelake.plans.rules import classification_rule_impact, corrected_triage, label_changes


def test_corrections_touch_only_their_faults(spark):
    texts = ["1", "3.0", " 2 ", "Red", " red", "CRITICAL", "non-urgent", "6", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(corrected_triage(F.col("t"))).collect()] == ["RED", "UNKNOWN", "UNKNOWN", "RED", "UNKNOWN", "RED", "GREEN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    wards = spark.createDataFrame([("ER-2",), ("Er2",), ("Éer Ward",), ("General Ward",)], "t string")
    assert [r[0] for r in wards.select(C.ward_type(F.col("t"), whole_word_er=True)).collect()] == ["EMERGENCY", "GENERAL", "GENERAL", "GENERAL"]


def test_pairs_are_counted_with_null_labels(spark):
    rows = spark.createDataFrame([("a", "a"), ("a", "b"), (None, None), (None, None)], "x string, y string")
    got = {tuple(r) for r in label_changes("c", rows, F.col("x"), F.col("y")).collect()}
    assert got == {("c", "a", "a", 1), ("c", "a", "b", 1), ("c", None, None, 2)}


def test_default_labels_are_those_of_gold(spark, sf001):
    tables = quality.gold_tables(spark, sf001)
    of = {"triage_level": "fact_admissions", "ward_type": "dim_ward", "test_type": "fact_lab_turnaround", "age_group": "dim_patient", "stock_level_category": "fact_pharmacy_stock"}
    impact = classification_rule_impact(spark, sf001).collect()
    for column, table in of.items():
        counts: dict = {}
        for r in impact:
            if r.column_name == column:
                counts[r.default_label] = counts.get(r.default_label, 0) + r.row_count
        assert counts == {r[0]: r["count"] for r in tables[table].groupBy(column).count().collect()}
