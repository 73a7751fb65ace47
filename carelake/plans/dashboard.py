"""The hospital's day at a glance: admissions, beds, lab work and medicine shortages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.times import hours_between, iso_timestamp
from carelake.oracle import AS_OF as _T
from carelake.oracle import hours_sql, iso_ts_sql
from carelake.plans import admissions as A
from carelake.plans import gold as G
from carelake.plans import labs as L
from carelake.plans import pharmacy as P
from carelake.sources.raw import one_per_key, read_raw, spread


def beds_by_day(stays: DataFrame, days: DataFrame, as_of: str) -> DataFrame:
    """Stays present at 00:00 of each ``report_date`` of ``days``.

    A stay adds one on its first midnight and takes it back after its last. These changes are summed
    per day before the running total, which then reads one row per day however long the stays are.
    """

    def next_midnight(time: str) -> F.Column:
        return F.date_add(F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col(time))), 1)

    nights = A.occupancy(stays, as_of).select(next_midnight("start").alias("first"), next_midnight("end").alias("gone"))
    change = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")), F.struct(F.col("gone").alias("day"), F.lit(-1).alias("n"))))
    changes = nights.where("first < gone").select(change.alias("c")).groupBy("c.day").agg(F.sum("c.n").alias("n"))
    spine = days.select(F.col("report_date").alias("day"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    total = F.sum("n").over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, 0))
    return changes.withColumn("asked", F.lit(False)).unionByName(spine).select("asked", F.col("day").alias("report_date"), total.alias("beds_occupied")).where("asked").drop("asked")


def all_tests(spark: SparkSession, root: str) -> DataFrame:
    """Sample and completion time of every test of both layouts, repeated deliveries counted once."""
    a = L.current_tests_from(spread(read_raw(spark, root, "lab_results_a"))).select("sample_time", "completed_time")
    b = one_per_key(read_raw(spark, root, "lab_results_b"), ["source_file", "lab_result_id"])
    both = a.union(b.select("collected_time", "completed_time"))
    return both.select(iso_timestamp(F.col("sample_time")).alias("sampled"), iso_timestamp(F.col("completed_time")).alias("completed"))


def operations_dashboard_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per day of the last two years with admissions, beds, lab work and medicines at risk, quiet days included."""
    first_day, _ = G.calendar_bounds(as_of)
    days = G.dim_date(spark, as_of, start=first_day, end=str(as_of)[:10]).select(F.col("full_date").alias("report_date"))
    stays = A.stays(spark, root, as_of)

    def per_day(rows: DataFrame, time: str, *values: F.Column) -> DataFrame:
        return rows.where(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("report_date")).agg(*values)

    n = F.count(F.lit(1))
    tests = all_tests(spark, root)
    turnaround = hours_between(F.col("sampled"), F.col("completed"))
    snapshots = P.snapshot_rows(spark, root).groupBy(F.col("snapshot_date").alias("report_date"))
    parts = [
        per_day(stays, "admission_time", n.alias("admissions")),
        per_day(stays, "discharge_time", n.alias("discharges")),
        beds_by_day(stays, days, as_of),
        per_day(tests, "sampled", n.alias("tests_sampled")),
        per_day(tests, "completed", n.alias("tests_completed"), F.avg(F.when(turnaround >= 0, turnaround)).alias("mean_turnaround_hours")),
        snapshots.agg(F.count_if(F.col("current_stock") < F.col("threshold")).alias("drugs_at_risk")),
    ]
    out = days
    for part in parts:
        out = out.join(part, "report_date", "left")
    beds = G.gold_dim_ward(spark, root, as_of).agg(F.sum("capacity")).first()[0]
    counts = ["admissions", "discharges", "beds_occupied", "tests_sampled", "tests_completed"]
    rate = (F.col("beds_occupied") / F.lit(beds or None).cast("double")).alias("occupancy_rate")
    return out.fillna(0, counts).select(
        "report_date", "admissions", "discharges", "beds_occupied", rate, "tests_sampled", "tests_completed", "mean_turnaround_hours", "drugs_at_risk"
    )


OPERATIONS_DASHBOARD_DAILY_SQL = f"""
WITH st AS (SELECT DISTINCT * FROM ({G.GOLD_FACT_ADMISSIONS_SQL}) f),
d AS (SELECT CAST(r AS DATE) AS day FROM range(CAST(CAST({_T} AS DATE) - INTERVAL 2 YEAR AS TIMESTAMP), {_T}, INTERVAL 1 DAY) t(r)),
raw AS (SELECT sample_time, completed_time FROM ({L.LAB_RESULTS_UPSERT_SQL}) a
        UNION ALL SELECT any_value(collected_time), any_value(completed_time) FROM lab_results_b GROUP BY source_file, lab_result_id),
tests AS (SELECT {iso_ts_sql('sample_time')} AS s, {iso_ts_sql('completed_time')} AS c FROM raw),
stock AS (SELECT snapshot_date AS day, count(DISTINCT drug_id) FILTER (WHERE current_stock < threshold) AS n FROM pharmacy_stock GROUP BY snapshot_date),
cap AS (SELECT sum(capacity) AS beds FROM ({G.GOLD_DIM_WARD_SQL}) w),
adm AS (SELECT CAST(admission_time AS DATE) AS day, count(*) AS n FROM st GROUP BY 1),
dis AS (SELECT CAST(discharge_time AS DATE) AS day, count(*) AS n FROM st GROUP BY 1),
occ AS (SELECT d.day, count(*) AS n FROM d JOIN st ON admission_time <= d.day AND coalesce(discharge_time, {_T}) > d.day GROUP BY d.day),
smp AS (SELECT CAST(s AS DATE) AS day, count(*) AS n FROM tests GROUP BY 1),
cmp AS (SELECT CAST(c AS DATE) AS day, count(*) AS n, avg({hours_sql('s', 'c')}) FILTER (WHERE c >= s) AS h FROM tests GROUP BY 1)
SELECT d.day AS report_date, coalesce(adm.n, 0) AS admissions, coalesce(dis.n, 0) AS discharges, coalesce(occ.n, 0) AS beds_occupied,
       CASE WHEN beds > 0 THEN coalesce(occ.n, 0) / beds END AS occupancy_rate, coalesce(smp.n, 0) AS tests_sampled,
       coalesce(cmp.n, 0) AS tests_completed, cmp.h AS mean_turnaround_hours, stock.n AS drugs_at_risk
FROM d CROSS JOIN cap LEFT JOIN adm ON adm.day = d.day LEFT JOIN dis ON dis.day = d.day LEFT JOIN occ ON occ.day = d.day
LEFT JOIN smp ON smp.day = d.day LEFT JOIN cmp ON cmp.day = d.day LEFT JOIN stock ON stock.day = d.day
"""

REFERENCE_SQL = {"operations_dashboard_daily": OPERATIONS_DASHBOARD_DAILY_SQL}
