"""Stored tables that grow input by input: resuming, repeats, late arrivals and untouched buckets."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import labs, patients, pharmacy
from carelake.sources.raw import read_raw
from carelake.sources.stored import StoredTable, published


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_files_in_any_order_equal_the_batch(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "lab_results_a")
    batch = rows(labs.current_tests_from(raw))
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    table = labs.tests_table(spark, scratch + "/tests")
    # A late file comes last; the second delivery repeats all of the first.
    late, half = names[3], len(names) // 2
    first = labs.apply_lab_files(table, raw.where(F.col("source_file").isin(names[:half]) & (F.col("source_file") != late)))
    assert first.count() == half - 1
    second = labs.apply_lab_files(table, raw.where(F.col("source_file") != late))
    assert second.count() == len(names) - half
    report = labs.apply_lab_files(table, raw).first()
    assert report["version_file"] == late and report["keys"] == report["rows_inserted"] + report["rows_replaced"] + report["rows_outdated"]
    stored = table.read().select(*labs.UPSERT_COLUMNS, "version_file", "versions")
    assert rows(stored) == batch and report["table_rows"] == len(batch)
    version = table.state().version
    assert labs.apply_lab_files(table, raw).count() == 0 and table.state().version == version


def test_report_counts_as_if_files_came_one_by_one(spark, sf001):
    raw = read_raw(spark, sf001, "lab_results_a")
    lines = raw.select("source_file", "test_id", F.regexp_extract("source_file", r"\d{4}-\d\d-\d\d", 0).alias("day")).distinct().collect()
    held, expected = set(), []
    for day, name in sorted({(r.day, r.source_file) for r in lines}):
        tests = {r.test_id for r in lines if r.source_file == name}
        expected.append((name, len(tests), len(tests - held), len(tests & held), len(held | tests)))
        held |= tests
    assert rows(labs.lab_results_upsert_incremental(spark, sf001)) == sorted(expected, key=repr)


def test_only_touched_buckets_are_rewritten(spark, scratch):
    table = StoredTable(spark, scratch + "/stock", key="drug_id", buckets=8)
    day = dt.date(2025, 12, 1)
    snaps = spark.createDataFrame([(i, "a", "b", 5, 1, None, None, day) for i in range(100)], "drug_id long, drug_name string, category string, current_stock long, threshold long, expiry_date string, last_updated string, snapshot_date date")
    pharmacy.apply_snapshots(table, snaps)
    before = table.state()
    one = snaps.where("drug_id = 7").withColumns({"snapshot_date": F.lit(dt.date(2025, 12, 2)), "current_stock": F.lit(9).cast("long")})
    pharmacy.apply_snapshots(table, one)
    after = table.state()
    assert sum(before.buckets[b] != after.buckets[b] for b in before.buckets) == 1
    assert table.read().count() == 100 and table.read().where("current_stock = 9").first()["versions"] == 2


def test_a_stop_while_writing_leaves_the_table_readable(spark, scratch):
    path = scratch + "/published"
    published(spark.range(5), path)
    fails = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("disk full")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="disk full"):
        published(fails, path)
    assert StoredTable(spark, path).read().count() == 5
    assert published(spark.range(0), path).count() == 0
    with pytest.raises(ValueError, match="never been written"):
        StoredTable(spark, scratch + "/nothing").read()


def test_two_writers_cannot_both_win(spark, scratch):
    table = StoredTable(spark, scratch + "/contested")
    table.replace(spark.range(1))
    with pytest.raises(RuntimeError, match="another job"):
        table._record(table.state())


def extract(spark, day, people):
    made_up = [(i, name, "Roe", "F", "1980-01-02", phone, day, "p.csv", n) for n, (i, name, phone) in enumerate(people)]
    return spark.createDataFrame(made_up, "patient_id long, first_name string, last_name string, gender string, dob string, contact_number string, snapshot_date date, source_file string, line_no int")


def test_history_merges_equal_the_batch_and_closed_versions_keep_their_files(spark, scratch):
    days = [dt.date(2025, 12, d) for d in (1, 2, 3, 4)]
    all_extracts = [
        extract(spark, days[0], [(1, "ann", "1"), (2, "bea", None), (None, "nobody", "0")]),
        extract(spark, days[1], [(1, "ann", "2"), (3, "cleo", "3"), (3, "late line", "9")]),
        extract(spark, days[2], [(2, "bea", None), (1, "ANN ", "2")]),
        extract(spark, days[3], [(1, "ann", "1"), (2, "bea", "5")]),
    ]
    table, raw = patients.history_table(spark, scratch + "/history"), all_extracts[0]
    for more in all_extracts[1:]:
        closed = table.state().added
        patients.merge_new_extracts(table, raw)
        assert table.state().added[: len(closed)] == closed
        raw = raw.union(more)
    assert patients.merge_new_extracts(table, raw) == days[3:]
    assert patients.merge_new_extracts(table, raw) == []
    expected = rows(patients.versions_from(patients.cleaned_extracts(raw)))
    assert rows(table.read().select(*patients.HISTORY_COLUMNS)) == expected and len(expected) == 6
    with pytest.raises(ValueError, match="older"):
        patients.merge_new_extracts(table, extract(spark, dt.date(2025, 11, 1), [(1, "ann", "7")]))


def test_history_report(spark, scratch):
    root = scratch + "/raw"
    first = extract(spark, dt.date(2025, 12, 1), [(1, "ann", "1"), (2, "bea", "2")])
    second = extract(spark, dt.date(2025, 12, 2), [(1, "ann", "9"), (2, "bea", "2"), (3, "cleo", "3")])
    unchanged = extract(spark, dt.date(2025, 12, 3), [(2, "bea", "2")])
    os.makedirs(root)
    first.union(second).union(unchanged).write.parquet(root + "/patients.parquet")
    got = rows(patients.patient_history_scd2_merge(spark, root, table_path=scratch + "/history"))
    assert [r[1:] for r in got] == [(2, 2, 0, 0, 2), (3, 2, 1, 1, 3), (1, 0, 0, 1, 3)]
    assert patients.patient_history_scd2_merge(spark, root, table_path=scratch + "/history").count() == 0
