"""Merge (upsert) operators for current-state tables without a transactional table format.

``merge_by_key`` is the MERGE of a key-matched update set into a table: rows of
the current table whose key is updated or deleted are removed with an anti-join
and the updates appended. ``latest_per_key`` resolves many versions of a key to
the last applied one with a map-side-combined ``max`` over the apply order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], deletes: DataFrame | None = None
) -> DataFrame:
    """Current rows not touched by ``updates`` or ``deletes`` plus all ``updates`` rows."""
    keys = list(keys)
    touched = updates.select(*keys)
    if deletes is not None:
        touched = touched.unionByName(deletes.select(*keys))
    kept = current.join(touched, keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (ties by the remaining columns)."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in order:
            cols.append(F.col(f"_last._o{order.index(c)}").alias(c))
        else:
            cols.append(F.col(f"_last.{c}").alias(c))
    return picked.select(*cols)
