"""Pharmacy analytics over the full inventory history and the API feed.

``snapshot_rows`` is one row per (snapshot date, drug): repeated lines of a
snapshot are copies. Per-drug sequences are ordered by date; a drug has at most
one row per day, so a window per drug holds at most one row per snapshot day,
however large the inventory grows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.operators.dedup import keep_first
from carelake.operators.merge import latest_per_key
from carelake.operators.upsert import apply_inputs
from carelake.plans import reports as R
from carelake.plans import silver as S
from carelake.sources.feed import FEED_ITEMS_SQL, unwrap_feed
from carelake.session import work_dir
from carelake.sources.raw import read_raw
from carelake.sources.stored import StoredTable

FORECAST_ORIGIN = "2025-12-02"
# A date column ends with the year 9999.
MAX_FORECAST_DAYS = (datetime.date.max - datetime.date.fromisoformat(FORECAST_ORIGIN)).days


def snapshot_rows_from(raw: DataFrame) -> DataFrame:
    return keep_first(raw, ["drug_id", "snapshot_date"], ["source_file", "line_no"])


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_rows_from(read_raw(spark, root, "pharmacy_stock"))


def stock_history_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per drug and snapshot: stock, stock at the previous snapshot, change and restock flag."""
    snaps = snapshot_rows(spark, root).select("drug_id", "snapshot_date", "current_stock")
    w = Window.partitionBy("drug_id").orderBy("snapshot_date")
    prev = F.lag("current_stock").over(w)
    out = snaps.withColumn("previous_stock", prev)
    change = F.col("current_stock") - F.col("previous_stock")
    return out.select(
        "drug_id",
        "snapshot_date",
        "current_stock",
        "previous_stock",
        change.alias("change"),
        F.coalesce(change > 0, F.lit(False)).alias("restocked"),
    )


def _stocked(spark: SparkSession, root: str) -> DataFrame:
    snaps = snapshot_rows(spark, root).where(F.col("current_stock").isNotNull())
    w = Window.partitionBy("drug_id").orderBy("snapshot_date")
    return snaps.select("drug_id", "snapshot_date", "current_stock").withColumn("_prev", F.lag("current_stock").over(w))


def drug_consumption_rate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Units consumed (sum of stock decreases between snapshots) over the days spanned, per drug."""
    s = _stocked(spark, root)
    used = F.greatest(F.col("_prev") - F.col("current_stock"), F.lit(0))
    g = s.groupBy("drug_id").agg(
        F.count(F.lit(1)).cast("int").alias("snapshots"),
        F.coalesce(F.sum(used), F.lit(0)).cast("long").alias("units_used"),
        F.datediff(F.max("snapshot_date"), F.min("snapshot_date")).cast("int").alias("span_days"),
    )
    return g.withColumn(
        "avg_daily_use", F.when(F.col("span_days") > 0, F.col("units_used") / F.col("span_days"))
    )


def stockout_forecast(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, origin: str = FORECAST_ORIGIN
) -> DataFrame:
    """Least-squares line of stock since the last restock and the day it reaches zero."""
    s = _stocked(spark, root).withColumn("_x", F.datediff("snapshot_date", F.lit(origin).cast("date")).cast("double"))
    restock = F.col("current_stock") > F.col("_prev")
    seg_start = s.groupBy("drug_id").agg(
        F.coalesce(F.max(F.when(restock, F.col("snapshot_date"))), F.min("snapshot_date")).alias("_from"),
        F.max(F.struct("snapshot_date", "current_stock")).alias("_last"),
    )
    seg = s.join(seg_start, "drug_id").where(F.col("snapshot_date") >= F.col("_from"))
    y = F.col("current_stock").cast("double")
    fit = seg.groupBy("drug_id").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_slope(y, F.col("_x")).alias("_b"),
        F.regr_intercept(y, F.col("_x")).alias("_a"),
        F.first("_last").alias("_last"),
    )
    b = F.when(F.col("points") >= 2, F.col("_b"))
    a = F.when(F.col("points") >= 2, F.col("_a"))
    days = F.floor(-a / b)
    when_ok = (b < 0) & (F.abs(days) <= MAX_FORECAST_DAYS)
    return fit.select(
        "drug_id",
        "points",
        b.alias("slope"),
        a.alias("intercept"),
        F.when(when_ok, F.date_add(F.lit(origin).cast("date"), days.cast("int"))).alias("predicted_stockout_date"),
        F.col("_last.current_stock").alias("latest_stock"),
    )


def expiry_exposure_by_category(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest-snapshot rows and units per therapeutic group and time-to-expiry band."""
    ph = S.silver_pharmacy(spark, root, as_of)
    return ph.groupBy(
        C.drug_category(F.col("category")).alias("drug_category"), R.expiry_band(F.col("days_until_expiry")).alias("band")
    ).agg(F.count(F.lit(1)).alias("drugs"), F.sum("current_stock").cast("long").alias("units"))


STOCK_COLUMNS = ["drug_id", "drug_name", "category", "current_stock", "threshold", "expiry_date", "last_updated", "snapshot_date"]


def apply_snapshots(table: StoredTable, snaps: DataFrame) -> DataFrame:
    """Merge all inventory snapshots the table hasn't seen yet; a row per new snapshot tells what it changed."""
    return apply_inputs(table, snaps.select(*STOCK_COLUMNS), "snapshot_date", lambda day: day)


def pharmacy_stock_upsert(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    """Bring the stored current stock up to date with the inventory snapshots, and return it.

    Drugs that later snapshots lack keep their last row.
    """
    table = StoredTable(spark, table_path or work_dir(spark, "current-stock"), key="drug_id")
    apply_snapshots(table, snapshot_rows(spark, root))
    return table.read().select(*STOCK_COLUMNS)


def feed_vs_inventory_reconcile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feed stock against the inventory snapshot of the same day, per drug."""
    items = unwrap_feed(read_raw(spark, root, "pharmacy_feed")).where(F.col("drug_id").isNotNull())
    feed = latest_per_key(
        items.select("snapshot_date", "drug_id", "fetched_at", "fetch_id", "item_index", "current_stock"),
        ["snapshot_date", "drug_id"],
        ["fetched_at", "fetch_id", "item_index"],
    ).select("snapshot_date", "drug_id", F.col("current_stock").alias("feed_stock"))
    inv = snapshot_rows(spark, root).select("snapshot_date", "drug_id", F.col("current_stock").alias("inventory_stock"))
    j = feed.join(inv, ["snapshot_date", "drug_id"])
    diff = F.col("feed_stock") - F.col("inventory_stock")
    return j.select(
        "snapshot_date",
        "drug_id",
        "feed_stock",
        "inventory_stock",
        diff.alias("difference"),
        F.coalesce(F.col("feed_stock") == F.col("inventory_stock"), F.lit(False)).alias("matches"),
    )


def stockout_events_from(snaps: DataFrame) -> DataFrame:
    """RISK_START / RISK_END transitions per drug over snapshots that have a risk state."""
    st = snaps.where(F.col("current_stock").isNotNull() & F.col("threshold").isNotNull()).select(
        "drug_id", "snapshot_date", "current_stock", "threshold", (F.col("current_stock") < F.col("threshold")).alias("_risk")
    )
    w = Window.partitionBy("drug_id").orderBy("snapshot_date")
    prev = F.lag("_risk").over(w)
    ev = st.withColumn("_prev", prev)
    event = F.when(F.col("_risk") & (F.col("_prev").isNull() | ~F.col("_prev")), "RISK_START").when(
        ~F.col("_risk") & F.coalesce(F.col("_prev"), F.lit(False)), "RISK_END"
    )
    return ev.select(
        "drug_id", F.col("snapshot_date").alias("event_date"), event.alias("event"), "current_stock", "threshold"
    ).where(F.col("event").isNotNull())


def stockout_events(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return stockout_events_from(snapshot_rows(spark, root))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_SNAPS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drug_id, snapshot_date ORDER BY source_file, line_no) AS rn
             FROM pharmacy_stock) x WHERE rn = 1)"""

STOCK_HISTORY_TREND_SQL = f"""
WITH s AS (SELECT drug_id, snapshot_date, current_stock,
                  lag(current_stock) OVER (PARTITION BY drug_id ORDER BY snapshot_date) AS previous_stock FROM {_SNAPS} y)
SELECT drug_id, snapshot_date, current_stock, previous_stock, current_stock - previous_stock AS change,
       coalesce(current_stock - previous_stock > 0, false) AS restocked
FROM s
"""

DRUG_CONSUMPTION_RATE_SQL = f"""
WITH s AS (SELECT drug_id, snapshot_date, current_stock,
                  lag(current_stock) OVER (PARTITION BY drug_id ORDER BY snapshot_date) AS prev
           FROM {_SNAPS} y WHERE current_stock IS NOT NULL),
g AS (SELECT drug_id, CAST(count(*) AS INTEGER) AS snapshots,
             CAST(coalesce(sum(greatest(prev - current_stock, 0)), 0) AS BIGINT) AS units_used,
             CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) AS INTEGER) AS span_days
      FROM s GROUP BY 1)
SELECT *, CASE WHEN span_days > 0 THEN units_used / span_days END AS avg_daily_use FROM g
"""

STOCKOUT_FORECAST_SQL = f"""
WITH s AS (SELECT drug_id, snapshot_date, current_stock,
                  lag(current_stock) OVER (PARTITION BY drug_id ORDER BY snapshot_date) AS prev
           FROM {_SNAPS} y WHERE current_stock IS NOT NULL),
b AS (SELECT drug_id, coalesce(max(snapshot_date) FILTER (WHERE current_stock > prev), min(snapshot_date)) AS seg_from,
             arg_max(current_stock, snapshot_date) AS latest_stock
      FROM s GROUP BY 1),
f AS (SELECT s.drug_id, count(*) AS points,
             regr_slope(s.current_stock, date_diff('day', DATE '{FORECAST_ORIGIN}', s.snapshot_date)) AS b,
             regr_intercept(s.current_stock, date_diff('day', DATE '{FORECAST_ORIGIN}', s.snapshot_date)) AS a
      FROM s JOIN b USING (drug_id) WHERE s.snapshot_date >= b.seg_from GROUP BY 1)
SELECT f.drug_id, CAST(points AS INTEGER) AS points, CASE WHEN points >= 2 THEN b END AS slope,
       CASE WHEN points >= 2 THEN a END AS intercept,
       CASE WHEN points >= 2 AND b < 0 THEN DATE '{FORECAST_ORIGIN}' + CAST(floor(-a / b) AS INTEGER) END AS predicted_stockout_date,
       b2.latest_stock
FROM f JOIN b b2 USING (drug_id)
"""

EXPIRY_EXPOSURE_BY_CATEGORY_SQL = f"""
SELECT CASE lower(category) WHEN 'analgesic' THEN 'PAIN_RELIEF' WHEN 'antibiotic' THEN 'ANTIBIOTIC'
            WHEN 'antidiabetic' THEN 'DIABETES' WHEN 'antihypertensive' THEN 'BLOOD_PRESSURE'
            WHEN 'antidepressant' THEN 'MENTAL_HEALTH' WHEN 'vitamin' THEN 'SUPPLEMENT' ELSE 'OTHER' END AS drug_category,
       CASE WHEN days_until_expiry IS NULL THEN 'UNKNOWN' WHEN days_until_expiry < 0 THEN 'EXPIRED'
            WHEN days_until_expiry < 30 THEN '0-29' WHEN days_until_expiry < 60 THEN '30-59'
            WHEN days_until_expiry < 90 THEN '60-89' ELSE '90+' END AS band,
       count(*) AS drugs, CAST(sum(current_stock) AS BIGINT) AS units
FROM ({S.SILVER_PHARMACY_SQL}) p GROUP BY 1, 2
"""

PHARMACY_STOCK_UPSERT_SQL = f"""
SELECT drug_id, drug_name, category, current_stock, threshold, expiry_date, last_updated, snapshot_date
FROM (SELECT *, row_number() OVER (PARTITION BY drug_id ORDER BY snapshot_date DESC) AS r FROM {_SNAPS} y) z WHERE r = 1
"""

STOCKOUT_EVENTS_SQL = f"""
WITH s AS (SELECT drug_id, snapshot_date, current_stock, threshold, current_stock < threshold AS risk
           FROM {_SNAPS} y WHERE current_stock IS NOT NULL AND threshold IS NOT NULL),
p AS (SELECT *, lag(risk) OVER (PARTITION BY drug_id ORDER BY snapshot_date) AS prev FROM s)
SELECT drug_id, snapshot_date AS event_date,
       CASE WHEN risk AND (prev IS NULL OR NOT prev) THEN 'RISK_START' ELSE 'RISK_END' END AS event, current_stock, threshold
FROM p WHERE (risk AND (prev IS NULL OR NOT prev)) OR (NOT risk AND coalesce(prev, false))
"""

FEED_VS_INVENTORY_RECONCILE_SQL = f"""
WITH i AS (SELECT * FROM ({FEED_ITEMS_SQL}) x WHERE drug_id IS NOT NULL),
f AS (SELECT snapshot_date, drug_id, arg_max_null(current_stock, (fetched_at, fetch_id, item_index)) AS feed_stock FROM i GROUP BY 1, 2),
v AS (SELECT snapshot_date, drug_id, current_stock AS inventory_stock FROM {_SNAPS} y)
SELECT snapshot_date, drug_id, feed_stock, inventory_stock, feed_stock - inventory_stock AS difference,
       coalesce(feed_stock = inventory_stock, false) AS matches
FROM f JOIN v USING (snapshot_date, drug_id)
"""

REFERENCE_SQL = {
    "feed_vs_inventory_reconcile": FEED_VS_INVENTORY_RECONCILE_SQL,
    "stock_history_trend": STOCK_HISTORY_TREND_SQL,
    "drug_consumption_rate": DRUG_CONSUMPTION_RATE_SQL,
    "stockout_forecast": STOCKOUT_FORECAST_SQL,
    "expiry_exposure_by_category": EXPIRY_EXPOSURE_BY_CATEGORY_SQL,
    "pharmacy_stock_upsert": PHARMACY_STOCK_UPSERT_SQL,
    "stockout_events": STOCKOUT_EVENTS_SQL,
}
