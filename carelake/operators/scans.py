"""Ordered scans per key that survive hot keys.

A window ``partitionBy(key)`` puts every row of a key in one task. When one key
(a placeholder patient) holds a large share of the rows, that task becomes the
whole job. These operators partition by (key, time bucket) instead and carry
state across buckets through a small per-bucket summary table:

* ``next_within`` finds, for each left row, the nearest right row of the same key
  strictly after it and within a horizon (a forward as-of join). Buckets are at
  least the horizon wide, so the answer lies in the row's bucket or the next one;
  right rows are emitted into their own bucket and the previous one.
* ``running_prior_max`` and ``running_sum`` are two-level prefix scans: a local
  scan inside each (key, bucket) plus the scan of the per-bucket totals, which has
  one row per bucket and is cheap even for the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def time_bucket(ts: Column, days: float) -> Column:
    """Index of the ``days``-wide bucket holding ``ts`` (buckets start at the epoch)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
    return F.floor(micros / F.lit(days * 86_400_000_000.0)).cast("long")


def next_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_id: str,
    horizon_hours: float,
    out: str = "next",
) -> DataFrame:
    """Each left row plus ``out``: struct(time, id) of the nearest right row of the same key
    with ``left_time`` < time ≤ ``left_time`` + horizon, ties to the smallest id; null if none.

    ``left`` must not contain columns named ``_b``, ``_k`` or ``_r``.
    """
    width = max(horizon_hours / 24.0, 1.0)
    lcols = left.columns
    l_ev = left.select(
        *[F.col(c) for c in lcols],
        time_bucket(F.col(left_time), width).alias("_b"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_k"),
        F.lit(None).cast(f"struct<t:timestamp_ntz,id:{dict(right.dtypes)[right_id]}>").alias("_r"),
    )
    rb = time_bucket(F.col(right_time), width)
    r_base = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key),
        F.explode(F.array(rb, rb - 1)).alias("_b"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_k"),
        F.struct(F.col(right_time).alias("t"), F.col(right_id).alias("id")).alias("_r"),
    )
    r_ev = r_base.select(*[F.lit(None).cast(t).alias(c) if c != key else F.col(c) for c, t in left.dtypes if c], "_b", "_t", "_k", "_r")
    both = l_ev.unionByName(r_ev)
    w = (
        Window.partitionBy(key, "_b")
        .orderBy(F.col("_t").desc(), F.col("_k").desc(), F.col("_r.id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = both.withColumn("_n", F.last("_r", ignorenulls=True).over(w)).where(F.col("_k") == 1)
    limit = F.timestamp_add("MICROSECOND", F.lit(int(horizon_hours * 3_600_000_000)), F.col(left_time))
    hit = F.when(F.col("_n.t") <= limit, F.col("_n"))
    return found.select(*[F.col(c) for c in lcols], hit.alias(out))


def _bucket_carry(df: DataFrame, key: str, bucket: str, value: str, how: str) -> DataFrame:
    agg = F.max(value) if how == "max" else F.sum(value)
    per_bucket = df.groupBy(key, bucket).agg(agg.alias("_bv"))
    w = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    scan = F.max("_bv").over(w) if how == "max" else F.sum("_bv").over(w)
    return per_bucket.withColumn("_carry", scan).drop("_bv")


def running_prior_max(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = max of ``value`` over the key's earlier rows (by bucket, then ``order``); null for the first."""
    w = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(w))
    carry = _bucket_carry(df, key, bucket, value, "max")
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_local", "_carry")


def running_sum(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this one."""
    w = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(value).over(w))
    carry = _bucket_carry(df, key, bucket, value, "sum")
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).drop("_local", "_carry")
