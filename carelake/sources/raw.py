"""Readers of the raw (bronze) tables.

A raw table is Parquet under ``{root}/{name}.parquet`` (a file or a folder of
files, possibly partitioned by ``snapshot_date``). Relational extracts and
inventory snapshots carry ``snapshot_date``; jobs that work on "the latest
extract" filter it to one literal date, so Parquet statistics or partition
pruning skip every other extract.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.times import as_of_date

RAW_TABLES = (
    "patients",
    "wards",
    "admissions",
    "pharmacy_stock",
    "pharmacy_feed",
    "lab_results_a",
    "lab_results_b",
)


def table_path(root: str, name: str) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def latest_date(df: DataFrame, as_of: str, column: str = "snapshot_date") -> _dt.date | None:
    """Greatest ``column`` value not after the as_of date (one scalar, one pruned column)."""
    row = df.where(F.col(column) <= as_of_date(as_of)).agg(F.max(column).alias("d")).first()
    return row["d"] if row else None


def previous_date(df: DataFrame, before: _dt.date, column: str = "snapshot_date") -> _dt.date | None:
    """Greatest ``column`` value strictly before ``before``."""
    row = df.where(F.col(column) < F.lit(before)).agg(F.max(column).alias("d")).first()
    return row["d"] if row else None


def latest_snapshot(df: DataFrame, as_of: str, column: str = "snapshot_date") -> DataFrame:
    """Rows of the newest snapshot not after ``as_of``.

    The date is resolved first as a scalar and then applied as a literal filter,
    which Parquet pushes down (row-group statistics, partition pruning).
    """
    d = latest_date(df, as_of, column)
    if d is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(d))


# Raw table layouts as landed (used where a schema must be given up front, e.g. streams).
RAW_SCHEMAS = {
    "patients": "patient_id long, first_name string, last_name string, gender string, dob string, "
    "contact_number string, snapshot_date date, source_file string, line_no int",
    "wards": "ward_id long, ward_name string, capacity string, snapshot_date date, source_file string, line_no int",
    "admissions": "admission_id long, patient_id long, ward_id long, admission_time string, discharge_time string, "
    "triage_level string, snapshot_date date, source_file string, line_no int",
    "lab_results_a": "test_id long, patient_id long, test_name string, result string, sample_time string, "
    "completed_time string, lab_technician string, source_file string, line_no int",
    "lab_results_b": "lab_result_id long, patient_id long, admission_id long, test_type string, result_value string, "
    "unit string, collected_time string, completed_time string, source_file string",
    "pharmacy_stock": "drug_id long, drug_name string, category string, current_stock long, threshold long, "
    "expiry_date string, last_updated string, snapshot_date date, source_file string, line_no int",
    "pharmacy_feed": "fetch_id long, endpoint string, fetched_at timestamp, http_status int, body string",
}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it yields fewer partitions than there are cores.

    A raw file with a single large row group is one read task; the row-wise cleaning
    that follows is CPU-bound, so spreading it pays for the shuffle. Large inputs
    already have more partitions than cores and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# A part of a keyed table holds an eighth of the rows of a scan's partition.
PARTS_PER_SCAN = 8


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``, of a scanned table in which rows with equal keys are copies.

    Nearly every row has a key of its own, so all of them are held in memory once. They are dealt to as many
    parts as the scan's size asks for, and a part doesn't grow with the table.
    """
    return df.repartition(PARTS_PER_SCAN * df.rdd.getNumPartitions(), *keys).dropDuplicates(keys)
