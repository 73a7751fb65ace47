"""Interval operators: occupancy by midnight, by month and peak concurrency by day.

Intervals are half-open ``[start, end)``. Each operator expands an interval only
into the calendar units it meets (nights, days, months) and then aggregates per
(group, unit) with map-side combining, so a hot group (one ward holding a third
of the stays) is reduced on every map task before the shuffle. The expansion is
linear in total occupied units, the same order as the output itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.times import MICROS_PER_HOUR


def _before(ts: Column) -> Column:
    """The instant one microsecond before ``ts`` (the last instant of a half-open interval)."""
    return F.timestamp_add("MICROSECOND", F.lit(-1), ts)


def _midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def midnight_counts(
    intervals: DataFrame, group: str, start: str, end: str, last_midnight: Column, out: str = "present"
) -> DataFrame:
    """Per group and midnight ``D`` (``D`` ≤ ``last_midnight``): intervals with start ≤ D < end."""
    s, e = F.col(start), F.col(end)
    first = F.when(_midnight(F.to_date(s)) == s, F.to_date(s)).otherwise(F.date_add(F.to_date(s), 1))
    last = F.least(F.to_date(_before(e)), F.to_date(last_midnight))
    nights = intervals.where(e > s).select(F.col(group), first.alias("_f"), last.alias("_l")).where(F.col("_f") <= F.col("_l"))
    exploded = nights.select(F.col(group), F.explode(F.sequence("_f", "_l")).alias("census_date"))
    return exploded.groupBy("census_date", group).agg(F.count(F.lit(1)).alias(out))


def monthly_overlap_hours(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per group and month: total hours of overlap between the group's intervals and the month."""
    s, e = F.col(start), F.col(end)
    spans = intervals.where(e > s).select(
        F.col(group),
        s.alias("_s"),
        e.alias("_e"),
        F.explode(
            F.sequence(F.trunc(F.to_date(s), "month"), F.trunc(F.to_date(_before(e)), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    )
    m0 = _midnight(F.col("month_start"))
    m1 = _midnight(F.add_months(F.col("month_start"), 1))
    overlap = F.timestamp_diff("MICROSECOND", F.greatest(F.col("_s"), m0), F.least(F.col("_e"), m1)) / MICROS_PER_HOUR
    return (
        spans.select("month_start", group, overlap.alias("_h"))
        .groupBy("month_start", group)
        .agg(F.sum("_h").alias("overlap_hours"))
        .where(F.col("overlap_hours") > 0)
    )


def daily_peak(intervals: DataFrame, group: str, start: str, end: str, out: str = "peak") -> DataFrame:
    """Per group and day: the greatest number of intervals containing one instant of the day.

    Each interval is clipped to every day it meets and becomes a +1 event at its
    clipped start and a -1 event at its clipped end. A running sum over the
    (group, day) events, ends before starts at equal instants, gives the number
    of open intervals after each event; its maximum is the peak. Events are
    partitioned by (group, day), so no task holds more than one day of one group.
    """
    s, e = F.col(start), F.col(end)
    days = intervals.where(e > s).select(
        F.col(group),
        s.alias("_s"),
        e.alias("_e"),
        F.explode(F.sequence(F.to_date(s), F.to_date(_before(e)))).alias("day"),
    )
    d0 = _midnight(F.col("day"))
    d1 = _midnight(F.date_add(F.col("day"), 1))
    clipped = days.select(group, "day", F.greatest("_s", d0).alias("_cs"), F.least("_e", d1).alias("_ce"))
    events = clipped.select(
        group,
        "day",
        F.explode(
            F.array(
                F.struct(F.col("_cs").alias("t"), F.lit(1).alias("delta")),
                F.struct(F.col("_ce").alias("t"), F.lit(-1).alias("delta")),
            )
        ).alias("ev"),
    ).select(group, "day", "ev.t", "ev.delta")
    w = Window.partitionBy(group, "day").orderBy("t", "delta").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("_open", F.sum("delta").over(w))
    return running.groupBy("day", group).agg(F.max("_open").cast("long").alias(out))
