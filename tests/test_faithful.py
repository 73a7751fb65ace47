"""Landing keeps values as they are, and one bad input never hides the others."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from carelake.functions.numeric import text_to_number
from carelake.functions.times import iso_timestamp
from carelake.plans.refresh import warehouse_name
from carelake.sources.csv_drops import read_csv_by_header
from carelake.sources.files import read_table, write_table
from carelake.sources.landing import land_pharmacy_feed, land_relational_extract


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 7.5 ", "-3", ".5", "1e3", "12d", "10f", "0x1p3", "12,5", "NaN", "Infinity", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_number(F.col("t"))).collect()]
    assert got == [12.0, 7.5, -3.0, 0.5, 1000.0] + [None] * 8


def test_a_trailing_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2025-12-01",), ("2025-12-01\n",)], "t string")
    assert [r[0] for r in rows.select(iso_timestamp(F.col("t"))).collect()] == [datetime.datetime(2025, 12, 1), None]


def test_csv_copies_keep_padding(spark, scratch):
    rows = [(" Ann ", "1"), ("\tBo", ' "x", y '), ("a", None)]
    write_table(spark.createDataFrame(rows, "name string, note string"), f"{scratch}/t.csv", "csv")
    assert {tuple(r) for r in read_table(spark, f"{scratch}/t.csv", "csv").collect()} == set(rows)


def test_wide_csv_files_keep_all_columns(spark, scratch):
    with open(os.path.join(scratch, "wide.csv"), "w") as f:
        f.write(",".join(f"c{i}" for i in range(70)) + "\n" + ",".join(str(i) for i in range(70)) + "\n")
    row = read_csv_by_header(spark, scratch).first()
    assert row["c69"] == "69"


def test_lakes_with_the_same_ending_have_their_own_databases():
    ending = "/" + "x" * 60
    assert warehouse_name("/a" + ending) != warehouse_name("/b" + ending)


def test_a_corrupt_table_is_skipped(spark, sf001, scratch):
    for name in ("admissions", "wards"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    # Made-up damage: this file is no Parquet at all.
    with open(f"{scratch}/patients.parquet", "w") as f:
        f.write("not a table")
    landed = land_relational_extract(spark, scratch, f"{scratch}/lake").collect()
    assert {r.table_name for r in landed} == {"admissions", "wards"}


def test_a_feed_of_failures_lands_no_items(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/pharmacy_feed.parquet").where("http_status <> 200").write.parquet(f"{scratch}/pharmacy_feed.parquet")
    assert land_pharmacy_feed(spark, scratch, f"{scratch}/lake").count() == 0


@pytest.mark.parametrize("master", ["yarn"])
def test_clusters_need_a_shared_checkpoint_folder(master):
    from types import SimpleNamespace

    from carelake.session import checkpoint_root

    conf = SimpleNamespace(get=lambda key, default: default)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: conf, master=master)
    with pytest.raises(ValueError):
        checkpoint_root(SimpleNamespace(sparkContext=context))
