"""What a lake holds: files, bytes and records of every folder, whatever their format."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.plans.refresh import daily_refresh_into
from carelake.session import shared_listing, work_dir
from carelake.sources.files import EXACT_CSV

# How records are counted: Parquet in file footers, text by parsing it.
COUNTED = {"parquet": {}, "csv": {**EXACT_CSV, "multiLine": "true"}, "json": {}}


def records_per_file(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The number of records in each file of one format; none need exist."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{kind}").options(**COUNTED[kind])
    rows = reader.schema("only_to_count string").format(kind).load(root)
    return rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("records"))


def inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """A row per layer and dataset with its files, bytes and records, then a total per layer and a grand total.

    A layer is a folder of the lake and a dataset a folder in it. Stored tables count with all
    versions they still keep. Their log entries and Spark's marker files are counted as files without records.
    """
    root = lake_root.rstrip("/")
    with shared_listing(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
        counts = functools.reduce(DataFrame.unionByName, [records_per_file(spark, root, kind) for kind in COUNTED])
    inside = F.split(F.substring_index("path", f"{root}/", -1), "/")
    is_log = F.col("path").rlike(r"/log/\d+\.json$")
    per_file = files.join(counts, "path", "left").select(
        inside[0].alias("layer"), inside[1].alias("dataset"), "length", F.when(~is_log, F.col("records")).alias("records")
    )
    return per_file.rollup("layer", "dataset").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
    ).select(F.coalesce("layer", F.lit("TOTAL")).alias("layer"), F.coalesce("dataset", F.lit("TOTAL")).alias("dataset"), "files", "bytes", "records")


def lake_inventory(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """The inventory of the lake at ``lake_root``, or of a new one that the daily refresh fills from the raw tables."""
    if lake_root is None:
        lake_root = work_dir(spark, "lake")
        daily_refresh_into(spark, root, lake_root, as_of)
    return inventory(spark, lake_root)
