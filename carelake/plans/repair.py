"""Recover times that the usual grammar can't read, by formats the caller names."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.times import first_format, iso_timestamp
from carelake.plans import gold as G
from carelake.plans import lake as K
from carelake.plans import silver as S
from carelake.session import work_dir
from carelake.sources.raw import latest_snapshot, read_raw, spread

DAY_FIRST = ("dd/MM/yyyy HH:mm",)
TIME_COLUMNS = {
    "admissions": ("admission_time", "discharge_time"),
    "lab_results_a": ("sample_time", "completed_time"),
    "lab_results_b": ("collected_time", "completed_time"),
}


def unread_times(tables: dict[str, DataFrame], formats: Sequence[str] = DAY_FIRST) -> DataFrame:
    """Every distinct text in a time column that is no ISO time, how often it occurs, and its time by the first format that fits.

    Each table is scanned once for all its columns, and each distinct text is parsed once.
    """
    found = []
    for table, df in tables.items():
        texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in TIME_COLUMNS[table]])
        found.append(df.select(F.lit(table).alias("table_name"), F.inline(texts)))
    texts = functools.reduce(DataFrame.unionByName, found)
    unread = texts.where(F.col("raw_value").isNotNull() & iso_timestamp(F.col("raw_value")).isNull())
    counted = unread.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.withColumn("repaired_time", first_format(F.col("raw_value"), formats))


def with_repaired_times(table: str, df: DataFrame, formats: Sequence[str] = DAY_FIRST) -> DataFrame:
    """Write repaired times as ISO text, so that all later steps read them; any other text stays as it is."""

    def repaired(text: Column) -> Column:
        return F.when(iso_timestamp(text).isNull(), F.coalesce(first_format(text, formats).cast("string"), text)).otherwise(text)

    return df.withColumns({c: repaired(F.col(c)) for c in TIME_COLUMNS[table]})


def time_text_repair(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, formats: Sequence[str] = DAY_FIRST, lake_root: str | None = None
) -> DataFrame:
    """List all unread times with their repair, and publish the admissions and lab facts rebuilt with the repaired ones."""
    lake_root = lake_root or work_dir(spark, "lake-repaired")
    raw = {table: spread(read_raw(spark, root, table)) for table in TIME_COLUMNS}
    mended = {table: with_repaired_times(table, df, formats) for table, df in raw.items()}
    stays = S.clean_admissions(latest_snapshot(mended["admissions"], as_of), as_of)
    tests = S.clean_lab_results(S.union_lab_layouts(mended["lab_results_a"], mended["lab_results_b"]), as_of)
    K.publish_gold(G.fact_admissions_from(stays, as_of), lake_root, "gold_fact_admissions")
    K.publish_gold(G.fact_lab_turnaround_from(tests, as_of), lake_root, "gold_fact_lab_turnaround")
    return unread_times(raw, formats)
