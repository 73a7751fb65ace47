"""Consecutive row numbers over a global order without a single-partition window.

``row_number()`` over an unpartitioned window sorts every row in one task. Here
rows are range-partitioned by the order columns, numbered inside each partition,
and shifted by the row counts of the partitions before them (a table with one row
per partition). The partitioned frame is checkpointed first so both uses see the
same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpoint_root


def sequence_ids(df: DataFrame, order: Sequence[str], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... following ``order`` (ties broken by the other columns)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    order = list(order)
    ties = [c for c in df.columns if c not in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_p").orderBy(*order, *ties)
    local = ranged.withColumn("_i", F.row_number().over(w))
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the cumulative offsets are tiny whatever the data size.
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return local.join(F.broadcast(offsets.select("_p", "_off")), "_p").select(
        *[F.col(c) for c in df.columns], (F.col("_i") + F.col("_off")).cast("long").alias(out)
    )
