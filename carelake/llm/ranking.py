"""Gapless ranks within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random long for each row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_slice(col: Column) -> Column:
    """One of 1024 slices of a hash, in the order of the hash."""
    return F.shiftright(col, 54)


def ranked(df: DataFrame, group: list[str], part: str, order: list[str], out: str = "rank") -> DataFrame:
    """Add each row's rank from 0 within its group, ordered by ``part``, then ``order``.

    ``part`` cuts every group into slices that tasks rank on their own; counts of the
    slices, summed before they are shuffled, say where each one starts. Nulls form a
    group like any value.
    """
    keys = [*group, part]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = df.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    match = F.lit(True)
    for k in keys:
        match = match & within[k].eqNullSafe(first[f"_{k}"])
    return within.join(first, match).withColumn(out, F.col("_first") + F.col("_row") - 1).drop("_row", "_first", *[f"_{k}" for k in keys])
