"""The lake's silver and gold tables, as published for their readers.

Each job builds its table from the raw ones, replaces the stored table in one step and returns
what readers find there from then on. Silver snapshots lie under their run date, so that a
run replaces no other day's; gold tables hold the newest run only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.times import file_date
from carelake.plans import gold as G
from carelake.plans import silver as S
from carelake.session import work_dir
from carelake.sources.stored import StoredTable, published


def silver_path(lake_root: str, name: str, as_of: str = DEFAULT_AS_OF) -> str:
    return f"{lake_root.rstrip('/')}/silver/{name}/run_date={str(as_of)[:10]}"


def gold_path(lake_root: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/gold/{name}"


def publish_silver(rows: DataFrame, lake_root: str, name: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace the silver table of one run; lab results are split by the date in their file names."""
    path = silver_path(lake_root, name, as_of)
    if name != "silver_lab_results":
        return published(rows, path)
    return published(rows.withColumn("file_date", file_date(F.col("source_file"))), path, by="file_date").drop("file_date")


def publish_gold(rows: DataFrame, lake_root: str, name: str) -> DataFrame:
    return published(rows, gold_path(lake_root, name))


def read_gold(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    return StoredTable(spark, gold_path(lake_root, name)).read()


def _silver(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
        return publish_silver(build(spark, root, as_of), lake_root or work_dir(spark, "lake"), build.__name__, as_of)

    return job


def _gold(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
        return publish_gold(build(spark, root, as_of), lake_root or work_dir(spark, "lake"), build.__name__)

    return job


silver_patients = _silver(S.silver_patients)
silver_admissions = _silver(S.silver_admissions)
silver_wards = _silver(S.silver_wards)
silver_pharmacy = _silver(S.silver_pharmacy)
silver_lab_results = _silver(S.silver_lab_results)

gold_dim_date = _gold(G.gold_dim_date)
gold_dim_patient = _gold(G.gold_dim_patient)
gold_dim_ward = _gold(G.gold_dim_ward)
gold_dim_drug = _gold(G.gold_dim_drug)
gold_fact_admissions = _gold(G.gold_fact_admissions)
gold_fact_lab_turnaround = _gold(G.gold_fact_lab_turnaround)
gold_fact_pharmacy_stock = _gold(G.gold_fact_pharmacy_stock)
