"""Keep-first deduplication that tolerates hot keys.

A window ``row_number()`` over ``partitionBy(key)`` sends every row of a key to
one task: a placeholder id holding a third of the table would become a single
straggler. Instead the first row per key is picked with ``min`` over a struct
whose leading fields are the order columns. ``min`` is an ordinary aggregate, so
Spark combines it map-side before the shuffle: each map task sends at most one
row per key, whatever the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls form one key): the row smallest by ``order``.

    Ties on ``order`` are broken by the remaining columns, so the result does not
    depend on partitioning. Column order and types are preserved.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    out: list[Column] = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"_first._o{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return picked.select(*out)


def count_removed(before: DataFrame, after: DataFrame) -> int:
    """Rows removed by a deduplication (two counts, no data to the driver)."""
    return before.count() - after.count()
