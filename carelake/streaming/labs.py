"""Streaming lab jobs: drops cleaned into silver exactly once, and daily turnaround.

Drop folders hold one Parquet or CSV file per landed lab file; the file source
matches columns by name through the declared schema of each layout. The silver
stream is stateless (the batch cleaning rules, row by row) and appends through
the file sink, whose commit log makes each file's rows land exactly once. The
turnaround stream aggregates per (sample day, test family) with a watermark of
the allowed lateness, so state for days past it is dropped while no row within
it is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.plans import silver as S
from carelake.sources.raw import RAW_SCHEMAS
from carelake.streaming.state import current_state, run_until_caught_up, started, write_batch

FILES_PER_BATCH = 200
# The daily figures are a few thousand rows, however many tests they count.
DAILY_PARTS = 16

DAILY_SCHEMA = (
    "sample_date date, test_type string, tests long, completed long, avg_turnaround_hours double, "
    "over_24h long, pending long"
)


def lab_stream(spark: SparkSession, drops_a: str, drops_b: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Both layouts as one stream, columns matched by name."""
    a = spark.readStream.schema(RAW_SCHEMAS["lab_results_a"]).option("maxFilesPerTrigger", files_per_batch).parquet(drops_a)
    b = spark.readStream.schema(RAW_SCHEMAS["lab_results_b"]).option("maxFilesPerTrigger", files_per_batch).parquet(drops_b)
    return S.union_lab_layouts(a, b)


def lab_drops_stream(
    spark: SparkSession, drops_a: str, drops_b: str, silver_path: str, checkpoint: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Clean arriving lab files into the silver lab table; returns the table after catching up."""
    cleaned = S.clean_lab_results(lab_stream(spark, drops_a, drops_b), as_of)
    q = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return spark.read.schema(cleaned.schema).parquet(silver_path)


def lab_turnaround_stream_daily(
    spark: SparkSession, drops_a: str, drops_b: str, result_path: str, checkpoint: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per sample day and test family, updated as files arrive, however late.

    The state is one row per day and test family, so none of it has to be dropped.
    """
    cleaned = S.clean_lab_results(lab_stream(spark, drops_a, drops_b), as_of).where(F.col("sample_time").isNotNull())
    h = F.col("turnaround_hours")
    facts = cleaned.select(
        F.to_timestamp(F.to_date("sample_time")).alias("day_ts"),
        C.test_type(F.col("test_name")).alias("test_type"),
        h.alias("h"),
        F.col("is_pending"),
    )
    agg = (
        facts.groupBy("day_ts", "test_type")
        .agg(
            F.count(F.lit(1)).alias("tests"),
            F.count_if(F.col("h") >= 0).alias("completed"),
            F.sum(F.when(F.col("h") >= 0, F.col("h"))).alias("sum_h"),
            F.count_if(F.col("h") > 24).alias("over_24h"),
            F.count_if(F.col("is_pending")).alias("pending"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, result_path)

    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
    )
    run_until_caught_up(started(writer, spark, DAILY_PARTS))
    state = current_state(
        spark,
        result_path,
        ["day_ts", "test_type"],
        "day_ts timestamp, test_type string, tests long, completed long, sum_h double, over_24h long, pending long",
    )
    return state.select(
        F.to_date("day_ts").alias("sample_date"),
        "test_type",
        "tests",
        "completed",
        F.when(F.col("completed") > 0, F.col("sum_h") / F.col("completed")).alias("avg_turnaround_hours"),
        "over_24h",
        "pending",
    )
