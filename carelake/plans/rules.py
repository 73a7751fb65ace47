"""What would change if known faults of the classification rules were corrected."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.plans import gold as G
from carelake.sources.raw import latest_snapshot, read_raw


def corrected_triage(text: Column) -> Column:
    """Colour and urgency words count in any letter case; all else keeps its colour."""
    return F.coalesce(C.lookup(F.lower(text), C.TRIAGE_WORDS, None), C.triage_colour(text))


def label_changes(name: str, rows: DataFrame, default: Column, corrected: Column) -> DataFrame:
    """How many rows have each pair of default and corrected label."""
    pairs = rows.select(default.alias("default_label"), corrected.alias("corrected_label"))
    return pairs.groupBy("default_label", "corrected_label").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("column_name"), "*")


def classification_rule_impact(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per gold label and the label that the corrected rule gives, unchanged ones included."""
    triage = F.col("triage_level")
    level = F.col("stock_level_category")
    changes = [
        # Gold keeps only the colour, so both rules read the extract that gold is built from, row for row.
        label_changes("triage_level", latest_snapshot(read_raw(spark, root, "admissions"), as_of), C.triage_colour(triage), corrected_triage(triage)),
        label_changes("ward_type", G.gold_dim_ward(spark, root, as_of), F.col("ward_type"), C.ward_type(F.col("ward_name"), whole_word_er=True)),
        label_changes("test_type", G.gold_fact_lab_turnaround(spark, root, as_of), F.col("test_type"), C.test_type(F.col("test_name"), whole_word_ct=True)),
        label_changes("age_group", G.gold_dim_patient(spark, root, as_of), F.col("age_group"), C.age_group(F.col("age"), match_labels=True)),
        label_changes("stock_level_category", G.gold_fact_pharmacy_stock(spark, root, as_of), level, F.when(F.col("stock_percentage").isNotNull(), level)),
    ]
    return functools.reduce(DataFrame.unionByName, changes)
