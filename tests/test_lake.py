"""What the jobs leave in storage: published tables, the warehouse load and its rejects, strict landing."""

from __future__ import annotations

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.plans import gold, lake, quality, refresh, silver, warehouse
from carelake.plans.inventory import inventory
from carelake.session import LISTING_TASKS
from carelake.sources import landing
from carelake.sources.stored import StoredTable


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_jobs_return_what_they_stored(spark, sf001, scratch):
    stored = lake.silver_wards(spark, sf001, lake_root=scratch)
    assert rows(stored) == rows(silver.silver_wards(spark, sf001))
    assert rows(StoredTable(spark, lake.silver_path(scratch, "silver_wards")).read()) == rows(stored)
    # Another day's run leaves this one alone, and gold holds the newest run.
    lake.silver_wards(spark, sf001, as_of="2025-12-30 06:00:00", lake_root=scratch)
    assert rows(StoredTable(spark, lake.silver_path(scratch, "silver_wards")).read()) == rows(silver.silver_wards(spark, sf001))
    lake.gold_dim_ward(spark, sf001, lake_root=scratch)
    lake.gold_dim_ward(spark, sf001, as_of="2025-12-30 06:00:00", lake_root=scratch)
    assert rows(lake.read_gold(spark, scratch, "gold_dim_ward")) == rows(gold.gold_dim_ward(spark, sf001, "2025-12-30 06:00:00"))


def test_lab_results_are_split_by_file_date(spark, sf001, scratch):
    labs = lake.silver_lab_results(spark, sf001, lake_root=scratch)
    assert labs.columns == silver.SILVER_LAB_COLUMNS and labs.count() == silver.silver_lab_results(spark, sf001).count()
    (folder,) = os.listdir(lake.silver_path(scratch, "silver_lab_results") + "/data")
    assert any(n.startswith("file_date=2025-") for n in os.listdir(lake.silver_path(scratch, "silver_lab_results") + f"/data/{folder}"))


@pytest.fixture
def registered(spark, scratch):
    database = f"test_wh_{uuid.uuid4().hex[:8]}"
    warehouse.register_warehouse(spark, scratch + "/warehouse", database)
    return database


def test_one_table_fails_and_the_others_load(spark, sf001, scratch, registered):
    tables = {n: df for n, df in quality.gold_tables(spark, sf001).items() if n in ("dim_date", "dim_ward", "dim_drug")}
    broken = F.when(F.col("ward_id").isNotNull(), F.raise_error(F.lit("made-up damage"))).cast("long")
    tables["dim_ward"] = tables["dim_ward"].withColumn("ward_id", broken)
    with pytest.raises(RuntimeError, match="dim_ward: .*made-up damage"):
        warehouse.full_reload(spark, tables, registered, DEFAULT_AS_OF, rejects_path=scratch + "/rejects")
    assert spark.table(f"{registered}.dim_drug").count() == tables["dim_drug"].count() > 0
    assert spark.table(f"{registered}.dim_ward").count() == 0
    report = {r.table_name: r.success for r in warehouse.full_reload(spark, tables, registered, DEFAULT_AS_OF, fail=False).collect()}
    assert report == {"dim_date": True, "dim_ward": False, "dim_drug": True}


def test_rejects_keep_the_whole_row(spark, scratch, registered):
    # A stay longer than the warehouse can store, one without a key, and an ordinary one, all made up.
    made_up = [(1, 1e9, "RED"), (None, 5.0, "x" * 21), (3, 5.0, None)]
    stays = spark.createDataFrame(made_up, "admission_id long, length_of_stay_hours double, triage_level string")
    warehouse.full_reload(spark, {"fact_admissions": stays}, registered, DEFAULT_AS_OF, rejects_path=scratch + "/rejects")
    got = warehouse.read_rejects(spark, scratch + "/rejects", ["fact_admissions"]).collect()
    assert sorted((r.row_key or 0, r.column_name, r.reason, r.text_value) for r in got) == [
        (0, "admission_id", "null_key", None),
        (0, "triage_level", "too_long", "x" * 21),
        (1, "length_of_stay_hours", "decimal_range", None),
    ]
    assert [json.loads(r.row) for r in got if r.row_key == 1] == [{"admission_id": 1, "length_of_stay_hours": 1e9, "triage_level": "RED"}]
    loaded = {r.admission_id: r.length_of_stay_hours for r in spark.table(f"{registered}.fact_admissions").collect()}
    assert loaded[1] is None and loaded[3] == 5


def test_reject_counts_equal_the_audit(spark, sf001):
    reasons = ("null_key", "too_long", "decimal_range")
    audit = quality.constraint_audit(spark, sf001).where(F.col("rule").isin(*reasons) & (F.col("violations") > 0) & (F.col("table_name") != "dim_date"))
    listed = warehouse.warehouse_load_rejects(spark, sf001).groupBy("table_name", "column_name", "reason").count()
    assert rows(listed) == rows(audit)


def test_daily_view_is_newest_first(spark, sf001, registered):
    tables = {n: df for n, df in quality.gold_tables(spark, sf001).items() if n in ("dim_date", "fact_admissions")}
    warehouse.full_reload(spark, tables, registered, DEFAULT_AS_OF)
    days = [r.admission_date for r in spark.table(f"{registered}.{warehouse.DAILY_ADMISSIONS_VIEW}").collect()]
    assert days == sorted(days, reverse=True) and days


def test_a_refresh_fails_when_a_source_cannot_be_landed(spark, sf001, scratch):
    for name in os.listdir(sf001):
        if name != "wards.parquet":
            os.symlink(f"{sf001}/{name}", f"{scratch}/{name}")
    # Made-up damage: this file is no Parquet at all.
    with open(f"{scratch}/wards.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(RuntimeError, match="wards"):
        refresh.daily_refresh(spark, scratch, lake_root=scratch + "/lake")
    assert spark.read.parquet(scratch + "/lake/bronze/patients/parquet").count() > 0


def test_other_errors_are_not_taken_for_damaged_sources(spark, scratch):
    wards = spark.range(3).select(F.lit("2025-12-31").cast("date").alias("snapshot_date"), F.when(F.col("id") < 2, 1).otherwise(F.raise_error(F.lit("no space left"))).alias("x"))
    with pytest.raises(Exception, match="no space left"):
        landing.land_relational_extract_from({"wards": wards}, scratch)


def test_audits_store_the_rows_they_count(spark, sf001, scratch):
    counted = quality.foreign_key_audit(spark, sf001, orphans_path=scratch + "/orphans").where("orphan_rows > 0")
    stored = StoredTable(spark, scratch + "/orphans").read().groupBy("child_table", "child_column").count()
    assert rows(stored) == rows(counted.select("child_table", "child_column", "orphan_rows"))
    invalid = quality.raw_field_validation(spark, sf001, quarantine_path=scratch + "/quarantine").where("invalid > 0")
    stored = StoredTable(spark, scratch + "/quarantine").read().groupBy("table_name", "column_name").count()
    assert rows(stored) == rows(invalid.select("table_name", "column_name", "invalid"))


def test_scattered_lab_lines_land_in_one_file_a_day(spark, scratch):
    names = [f"lab_results_2025-01-{d:02d}_01.csv" for d in range(1, 5)]
    lines = spark.range(0, 400, numPartitions=5).select(
        F.col("id").alias("lab_result_id"), F.element_at(F.array(*map(F.lit, names)), (F.col("id") % 4 + 1).cast("int")).alias("source_file")
    )
    report = landing.land_lab_drops_from({"B": lines}, scratch)
    assert sorted((r.source_file, r.row_count) for r in report.collect()) == [(n, 100) for n in names]
    for kind, pattern in [("parquet", "file_date=*/*.parquet"), ("original", "file_date=*/source_file=*/*.csv")]:
        assert len(glob.glob(f"{scratch}/bronze/lab_results/layout=B/{kind}/{pattern}")) == 4
    landed = spark.read.parquet(f"{scratch}/bronze/lab_results/layout=B/parquet").select(*lines.columns)
    assert landed.exceptAll(lines).isEmpty() and landed.count() == 400


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    spark.range(80).select("id", F.col("id").alias("day")).repartition(1).write.partitionBy("day").parquet(f"{scratch}/lake/bronze/days")
    context, before = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    context.setJobGroup("list-many-folders", "list many folders")
    found = inventory(spark, f"{scratch}/lake")
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("list-many-folders") for s in tracker.getJobInfo(job).stageIds]
    context.setJobGroup("other", "")
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 80
    assert spark.conf.get(LISTING_TASKS) == before
    assert {(r.dataset, r.records) for r in found.collect()} == {("days", 80), ("TOTAL", 80)}
