"""Operational reports over silver and gold: the daily admissions view and summaries.

Summaries are single global aggregates (partial aggregation per task, one tiny
final merge). The daily view joins the admissions fact to the calendar; the
calendar's size is fixed by its date range, so it is broadcast only after that
range is checked against a bound, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.oracle import AS_OF as _T
from carelake.plans import gold as G
from carelake.plans import silver as S
from carelake.sources.raw import latest_snapshot, read_raw

# A calendar row is ~100 bytes; 200k days (550 years) stays far below broadcast limits.
MAX_BROADCAST_CALENDAR_DAYS = 200_000

DAILY_ADMISSIONS_VIEW = "v_daily_admissions"


def calendar_join(fact: DataFrame, calendar: DataFrame, days: int, fact_key: str) -> DataFrame:
    """Inner join of a fact to the calendar on its date key; broadcast when the range is bounded."""
    cal = F.broadcast(calendar) if days <= MAX_BROADCAST_CALENDAR_DAYS else calendar
    return fact.join(cal, fact[fact_key] == cal["date_id"], "inner")


def daily_admissions_from(fact: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """Per calendar day with admissions: count, mean stay in days, active stays; newest first."""
    joined = calendar_join(
        fact.select("admission_id", "admission_date_id", "length_of_stay_days", "is_active"),
        calendar.select("date_id", "full_date"),
        days,
        "admission_date_id",
    )
    return (
        joined.groupBy("full_date")
        .agg(
            F.count("admission_id").alias("admission_count"),
            F.avg("length_of_stay_days").alias("avg_length_of_stay"),
            F.count_if(F.col("is_active")).alias("active_admissions"),
        )
        .withColumnRenamed("full_date", "admission_date")
        .orderBy(F.col("admission_date").desc())
    )


def daily_admissions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily admissions view over the default calendar, registered as ``v_daily_admissions``."""
    lo, hi = G.calendar_bounds(as_of)
    result = daily_admissions_from(
        G.gold_fact_admissions(spark, root, as_of), G.dim_date(spark, as_of), (hi - lo).days + 1
    )
    result.createOrReplaceTempView(DAILY_ADMISSIONS_VIEW)
    return result


def admissions_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stays, active stays and mean stay in hours and days (active stays count as 0)."""
    fact = G.gold_fact_admissions(spark, root, as_of)
    return fact.agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.count_if(F.col("is_active")).alias("active_admissions"),
        F.avg("length_of_stay_hours").alias("avg_length_of_stay_hours"),
        F.avg("length_of_stay_days").alias("avg_length_of_stay_days"),
    )


def lab_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tests, pending tests and mean turnaround of completed tests."""
    labs = S.silver_lab_results(spark, root, as_of)
    h = F.col("turnaround_hours")
    return labs.agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(F.col("is_pending")).alias("pending_tests"),
        F.avg(F.when(h >= 0, h)).alias("avg_turnaround_hours"),
    )


def pharmacy_risk_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stock rows, rows at stockout risk and rows at expiry risk in the latest snapshot."""
    ph = S.silver_pharmacy(spark, root, as_of)
    return ph.agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.count_if(F.col("stockout_risk")).alias("stockout_risk_count"),
        F.count_if(F.col("expiry_risk")).alias("expiry_risk_count"),
    )


def inventory_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One landed snapshot: rows, distinct raw categories (sorted by code point), total stock."""
    raw = latest_snapshot(read_raw(spark, root, "pharmacy_stock"), as_of)
    return raw.agg(
        F.count(F.lit(1)).alias("drug_count"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.sum("current_stock").cast("long").alias("total_stock"),
    )


def bed_capacity_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Number of wards and total beds in the ward dimension."""
    wards = G.gold_dim_ward(spark, root, as_of)
    return wards.agg(
        F.count(F.lit(1)).alias("ward_count"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("total_capacity"),
    )


def calendar_coverage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First day, last day and number of days of the calendar dimension."""
    cal = G.gold_dim_date(spark, root, as_of)
    return cal.agg(
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"), F.count(F.lit(1)).alias("days")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("value_count"))
        .select(F.lit(column).alias("column_name"), "value", "value_count")
    )


def category_value_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Frequencies of lab result category, ward type and drug category, most frequent first."""
    labs = S.silver_lab_results(spark, root, as_of).select("result_category")
    wards = S.silver_wards(spark, root, as_of).select("ward_type")
    drugs = G.gold_dim_drug(spark, root, as_of).select("drug_category")
    out = value_counts(labs, "result_category").unionByName(value_counts(wards, "ward_type"))
    out = out.unionByName(value_counts(drugs, "drug_category"))
    order = F.when(F.col("column_name") == "result_category", 0).when(F.col("column_name") == "ward_type", 1).otherwise(2)
    return out.orderBy(order, F.col("value_count").desc(), F.col("value")).select(
        "column_name", "value", "value_count"
    )


def expiry_band(days: F.Column) -> F.Column:
    """Time-to-expiry band of days until expiry."""
    return C.band(
        days,
        [
            (days.isNull(), "UNKNOWN"),
            (days < 0, "EXPIRED"),
            (days < 30, "0-29"),
            (days < 60, "30-59"),
            (days < 90, "60-89"),
        ],
        "90+",
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------

DAILY_ADMISSIONS_SQL = f"""
SELECT d.full_date AS admission_date, count(f.admission_id) AS admission_count,
       avg(f.length_of_stay_days) AS avg_length_of_stay, count(*) FILTER (WHERE f.is_active) AS active_admissions
FROM ({G.GOLD_FACT_ADMISSIONS_SQL}) f
JOIN ({G.GOLD_DIM_DATE_SQL}) d ON f.admission_date_id = d.date_id
GROUP BY d.full_date
ORDER BY d.full_date DESC
"""

ADMISSIONS_SUMMARY_SQL = f"""
SELECT count(*) AS total_admissions, count(*) FILTER (WHERE is_active) AS active_admissions,
       avg(length_of_stay_hours) AS avg_length_of_stay_hours, avg(length_of_stay_days) AS avg_length_of_stay_days
FROM ({G.GOLD_FACT_ADMISSIONS_SQL}) f
"""

LAB_SUMMARY_SQL = f"""
SELECT count(*) AS total_tests, count(*) FILTER (WHERE is_pending) AS pending_tests,
       avg(turnaround_hours) FILTER (WHERE turnaround_hours >= 0) AS avg_turnaround_hours
FROM ({S.SILVER_LAB_RESULTS_SQL}) s
"""

PHARMACY_RISK_SUMMARY_SQL = f"""
SELECT count(*) AS stock_rows, count(*) FILTER (WHERE stockout_risk) AS stockout_risk_count,
       count(*) FILTER (WHERE expiry_risk) AS expiry_risk_count
FROM ({S.SILVER_PHARMACY_SQL}) s
"""

INVENTORY_SUMMARY_SQL = f"""
SELECT count(*) AS drug_count, list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
       CAST(sum(current_stock) AS BIGINT) AS total_stock
FROM pharmacy_stock
WHERE snapshot_date = (SELECT max(snapshot_date) FROM pharmacy_stock WHERE snapshot_date <= CAST({_T} AS DATE))
"""

BED_CAPACITY_SUMMARY_SQL = f"""
SELECT count(*) AS ward_count, CAST(coalesce(sum(capacity), 0) AS BIGINT) AS total_capacity FROM ({G.GOLD_DIM_WARD_SQL}) w
"""

CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT 'result_category' AS column_name, result_category AS value, count(*) AS value_count
FROM ({S.SILVER_LAB_RESULTS_SQL}) l WHERE result_category IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ward_type', ward_type, count(*) FROM ({S.SILVER_WARDS_SQL}) w WHERE ward_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'drug_category', drug_category, count(*) FROM ({G.GOLD_DIM_DRUG_SQL}) d WHERE drug_category IS NOT NULL GROUP BY 2
"""

CALENDAR_COVERAGE_SQL = f"""
SELECT min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS days FROM ({G.GOLD_DIM_DATE_SQL}) d
"""

REFERENCE_SQL = {
    "calendar_coverage": CALENDAR_COVERAGE_SQL,
    "daily_admissions": DAILY_ADMISSIONS_SQL,
    "admissions_summary": ADMISSIONS_SUMMARY_SQL,
    "lab_summary": LAB_SUMMARY_SQL,
    "pharmacy_risk_summary": PHARMACY_RISK_SUMMARY_SQL,
    "inventory_summary": INVENTORY_SUMMARY_SQL,
    "bed_capacity_summary": BED_CAPACITY_SUMMARY_SQL,
    "category_value_counts": CATEGORY_VALUE_COUNTS_SQL,
}
