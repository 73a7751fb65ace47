"""Times recovered by a caller's formats, and gold tables from extracts that lack columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.functions.times import first_format
from carelake.plans import gold, lake, quality, repair
from carelake.plans.reduced import DERIVED, gold_from_extracts, lost_columns
from carelake.sources.raw import read_raw

TABLES = ("patients", "wards", "admissions", "pharmacy_stock", "lab_results_a", "lab_results_b")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_the_first_format_that_fits_decides(spark, zone):
    # Made-up texts; the last but one is an hour that London's clocks skip.
    texts = ["31/05/2025 12:51", "31/02/2025 10:00", "1/05/2025 12:51", "31/05/2025 12:51 ", "05/31/2025 12:51", "", None, "30/03/2025 01:30", "03/04/2025 01:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(first_format(F.col("t"), ["dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm"]).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-05-31 12:51:00", None, None, None, "2025-05-31 12:51:00", None, None, "2025-03-30 01:30:00", "2025-04-03 01:00:00"]


def test_repaired_facts_differ_only_where_a_time_was_recovered(spark, sf01, scratch):
    listed = repair.time_text_repair(spark, sf01, lake_root=scratch).collect()
    assert any(r.repaired_time for r in listed) and any(r.repaired_time is None for r in listed)
    assert all(r.raw_value is not None and r.occurrences > 0 for r in listed)
    repaired = {r.raw_value: r.repaired_time for r in listed if r.column_name == "admission_time"}
    raw = read_raw(spark, sf01, "admissions").where("snapshot_date = '2025-12-31'").select("admission_id", "line_no", F.col("admission_time").alias("text"))
    key = ["admission_id"]
    before = gold.gold_fact_admissions(spark, sf01).select(*key, F.col("admission_time").alias("was")).distinct()
    after = lake.read_gold(spark, scratch, "gold_fact_admissions").select(*key, F.col("admission_time").alias("now")).distinct()
    both = raw.drop("line_no").distinct().join(before, key).join(after, key).collect()
    assert {r.now for r in both if r.was is None} > {None}
    assert all(r.now == (r.was or repaired.get(r.text)) for r in both)


def test_columns_are_lost_with_what_they_feed():
    assert lost_columns({"dob"}, DERIVED["patients"]) == {"dob", "date_of_birth", "age", "age_group"}
    assert lost_columns(set(), DERIVED["patients"]) == set()


def test_reduced_gold_loses_only_derived_columns(spark, sf001, scratch):
    full = quality.gold_tables(spark, sf001)
    absent = {"patients": "dob", "wards": "capacity", "admissions": "discharge_time", "pharmacy_stock": "threshold", "lab_results_a": "result", "lab_results_b": "unit"}
    reduced = {t: read_raw(spark, sf001, t).drop(absent[t]) for t in TABLES}
    report = {r.table_name: r for r in gold_from_extracts(reduced, lake_root=scratch).collect()}
    assert report["dim_ward"].missing_columns == ["capacity", "capacity_category"]
    assert report["dim_drug"].missing_columns == ["reorder_level"]
    assert report["fact_lab_turnaround"].missing_columns == ["result", "result_category"]
    for name, r in report.items():
        stored = lake.read_gold(spark, scratch, f"gold_{name}")
        assert set(full[name].columns) - set(stored.columns) == set(r.missing_columns)
        assert rows(stored) == rows(full[name].select(*stored.columns)) and r.row_count == stored.count()


@pytest.mark.parametrize("table, column", [("admissions", "admission_time"), ("pharmacy_stock", "last_updated"), ("pharmacy_stock", "expiry_date"), ("lab_results_a", "test_name"), ("wards", "ward_name")])
def test_no_column_that_stays_depends_on_an_absent_one(spark, sf001, scratch, table, column):
    tables = {t: read_raw(spark, sf001, t) for t in TABLES}
    tables[table] = tables[table].drop(column)
    for r in gold_from_extracts(tables, lake_root=scratch).collect():
        stored = lake.read_gold(spark, scratch, f"gold_{r.table_name}")
        assert rows(stored) == rows(quality.gold_tables(spark, sf001)[r.table_name].select(*stored.columns))


def test_key_columns_are_required(spark, sf001):
    tables = {t: read_raw(spark, sf001, t) for t in TABLES}
    tables["patients"] = tables["patients"].drop("patient_id")
    with pytest.raises(ValueError, match="patient_id"):
        gold_from_extracts(tables)
