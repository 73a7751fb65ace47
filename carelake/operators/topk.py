"""Top-k per group that does not pull a whole group into one task.

A window ``row_number()`` over ``partitionBy(group)`` holds every row of a group
in one task. Here rows are first spread over ``salts`` sub-groups by a hash of
their identity; each sub-group keeps its own k best (a window over 1/salts of the
group), and a second window picks the k best of the at most ``k * salts``
survivors. The answer is exact: any of the k best overall is among the k best of
its own sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_by: Sequence[str] | None = None,
    salts: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` first rows per ``group`` by ``order`` (exact), with their 1-based rank."""
    group = list(group)
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
