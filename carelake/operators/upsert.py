"""Merge newly arrived files or snapshots into a stored current-state table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.session import materialize
from carelake.sources.stored import StoredTable

REPORT = "keys long, rows_inserted long, rows_replaced long, rows_outdated long, table_rows long"


def apply_inputs(table: StoredTable, lines: DataFrame, source: str, rank: Callable[[Column], Column], order: Sequence[str] = ()) -> DataFrame:
    """Merge the inputs in ``lines`` that the table hasn't seen yet; the highest ranking input that holds a key wins.

    ``source`` names each line's input, and ``rank`` orders inputs by that name. Of several lines of one
    input with the same key, the last by ``order`` counts. The table keeps the winning line, the name of its
    input and, as ``versions``, the number of inputs that held the key. An input applied before
    changes nothing, and one that arrives late never replaces rows of a later one. Lines without a key are ignored. All new
    inputs are merged in one step, however many there are, and only buckets with their keys are rewritten.

    Returns a row per new input, as if they had been applied one by one in their order: the keys it
    holds, how many of them were inserted, replaced, or left alone as outdated, and the table's rows after it.
    """
    spark, key, state = table.spark, table.key, table.state()
    seen = spark.createDataFrame([(name,) for name in state.applied], "_seen string")
    fresh = lines.where(F.col(key).isNotNull()).join(F.broadcast(seen), F.col(source).cast("string") == F.col("_seen"), "left_anti")
    values = [c for c in lines.columns if c not in (key, source, *order)]
    last = fresh.groupBy(key, source).agg(F.max(F.struct(*order, *values)).alias("_line"))
    last = materialize(last.withColumn("_rank", rank(F.col(source))))
    inputs = [row[0] for row in last.select(F.col(source).cast("string")).distinct().collect()]
    if not inputs:
        return spark.createDataFrame([], StructType([lines.schema[source], *StructType.fromDDL(REPORT)]))

    touched = [row[0] for row in last.select(table.bucket()).distinct().collect()]
    newest = last.groupBy(key).agg(
        F.max(F.struct("_rank", source, "_line")).alias("_new"), F.min("_rank").alias("_first"), F.count(F.lit(1)).cast("int").alias("_times")
    )
    new = newest.select(key, F.col("_new._rank").alias("_new_rank"), "_times", F.struct(*[f"_new._line.{c}" for c in values], f"_new.{source}").alias("_new"))
    rows_before, stored = 0, None
    if state.version:
        rows_before = table.read().count()
        stored = table.read(touched)
        old = stored.select(key, F.struct(*values, source).alias("_old"), rank(F.col(source)).alias("_old_rank"), "versions")
        both = new.join(old, key, "full")
        newer = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new_rank") > F.col("_old_rank")))
        winner = F.when(newer, F.col("_new")).otherwise(F.col("_old"))
        versions = F.coalesce("versions", F.lit(0)) + F.coalesce("_times", F.lit(0))
    else:
        both, winner, versions = new, F.col("_new"), F.col("_times")
    merged = both.select(key, winner.alias("_row"), versions.alias("versions")).select(key, "_row.*", "versions")
    table.change(merged, touched, inputs)

    counted = last.join(newest.select(key, "_first"), key)
    if stored is None:
        counted = counted.withColumn("_stored", F.lit(None).cast(last.schema["_rank"].dataType))
    else:
        counted = counted.join(stored.select(key, rank(F.col(source)).alias("_stored")), key, "left")
    is_new = F.col("_stored").isNull() & (F.col("_rank") == F.col("_first"))
    late = F.col("_stored").isNotNull() & (F.col("_rank") < F.col("_stored"))
    report = counted.groupBy(source, "_rank").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(is_new).alias("rows_inserted"),
        F.count_if(~is_new & ~late).alias("rows_replaced"),
        F.count_if(late).alias("rows_outdated"),
    )
    # One row per input, so a single ordered pass is cheap.
    grown = F.sum("rows_inserted").over(Window.orderBy("_rank", source).rowsBetween(Window.unboundedPreceding, 0))
    return report.withColumn("table_rows", grown + rows_before).drop("_rank")
