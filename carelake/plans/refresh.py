"""The end-to-end daily refresh: land raw sources, build silver and gold, load the warehouse.

One Spark application runs every stage for one run clock ``as_of``. Each write
replaces exactly what it produces (dynamic partition overwrite for landed data,
a switch to the new table for silver and gold), so running again with the
same inputs, also after a stop part-way, leaves every table identical. Any
failing step raises and fails the run, and so does a source that couldn't be landed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.plans import gold as G
from carelake.plans import lake as K
from carelake.plans import silver as S
from carelake.plans import warehouse as W
from carelake.session import work_dir
from carelake.sources import landing as L
from carelake.sources.feed import FEED_ITEMS_SQL
from carelake.sources.raw import read_raw

SILVER_JOBS = {
    "silver_patients": S.silver_patients,
    "silver_admissions": S.silver_admissions,
    "silver_wards": S.silver_wards,
    "silver_pharmacy": S.silver_pharmacy,
    "silver_lab_results": S.silver_lab_results,
}

GOLD_BUILDERS = {
    "gold_dim_patient": ("silver_patients", G.dim_patient_from),
    "gold_dim_ward": ("silver_wards", G.dim_ward_from),
    "gold_dim_drug": ("silver_pharmacy", G.dim_drug_from),
    "gold_fact_admissions": ("silver_admissions", G.fact_admissions_from),
    "gold_fact_lab_turnaround": ("silver_lab_results", G.fact_lab_turnaround_from),
    "gold_fact_pharmacy_stock": ("silver_pharmacy", G.fact_pharmacy_stock_from),
}


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_name(lake_root: str) -> str:
    """A database of its own for each lake."""
    return "carelake_wh_" + hashlib.sha256(lake_root.rstrip("/").encode()).hexdigest()[:24]


def daily_refresh_into(spark: SparkSession, root: str, lake_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run every stage into ``lake_root`` and report the rows each written table holds."""
    counts: list[tuple[str, str, int]] = []

    rel = L.land_relational_extract(spark, root, lake_root, strict=True)
    counts.append(("bronze", "land_relational_extract", int(rel.agg(F.sum("row_count")).first()[0] or 0)))
    items = L.landed_items(L.land_pharmacy_feed_from(read_raw(spark, root, "pharmacy_feed"), lake_root), lake_root)
    counts.append(("bronze", "land_pharmacy_feed", items.count()))
    labs = L.land_lab_drops(spark, root, lake_root, strict=True)
    counts.append(("bronze", "land_lab_drops", int(labs.agg(F.sum("row_count")).first()[0] or 0)))

    silver = {name: K.publish_silver(job(spark, root, as_of), lake_root, name, as_of) for name, job in SILVER_JOBS.items()}
    counts += [("silver", n, df.count()) for n, df in silver.items()]

    gold = {"gold_dim_date": K.publish_gold(G.dim_date(spark, as_of), lake_root, "gold_dim_date")}
    for name, (source, build) in GOLD_BUILDERS.items():
        gold[name] = K.publish_gold(build(silver[source], as_of), lake_root, name)
    counts += [("gold", n, df.count()) for n, df in gold.items()]

    database = warehouse_name(lake_root)
    W.register_warehouse(spark, _path(lake_root, "warehouse"), database)
    tables = {n.replace("gold_", "", 1): df for n, df in gold.items()}
    report = W.full_reload(spark, tables, database, as_of, rejects_path=_path(lake_root, "rejects"))
    counts += [("warehouse", r["table_name"], spark.table(f"{database}.{r['table_name']}").count()) for r in report.collect()]

    return spark.createDataFrame(counts, "layer string, table_name string, row_count long")


def daily_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """The daily refresh into ``lake_root`` (a new folder under the shared work folder by default)."""
    return daily_refresh_into(spark, root, lake_root or work_dir(spark, "lake"), as_of)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_COUNTS = [
    ("bronze", "land_relational_extract", "(SELECT count(*) FROM patients) + (SELECT count(*) FROM admissions) + (SELECT count(*) FROM wards)"),
    ("bronze", "land_pharmacy_feed", f"(SELECT count(*) FROM ({FEED_ITEMS_SQL}) x)"),
    ("bronze", "land_lab_drops", "(SELECT count(*) FROM lab_results_a) + (SELECT count(*) FROM lab_results_b)"),
    *[("silver", n, f"(SELECT count(*) FROM ({getattr(S, n.upper() + '_SQL')}) x)") for n in
      ["silver_patients", "silver_admissions", "silver_wards", "silver_pharmacy", "silver_lab_results"]],
    *[("gold", n, f"(SELECT count(*) FROM ({getattr(G, n.upper() + '_SQL')}) x)") for n in
      ["gold_dim_date", "gold_dim_patient", "gold_dim_ward", "gold_dim_drug", "gold_fact_admissions",
       "gold_fact_lab_turnaround", "gold_fact_pharmacy_stock"]],
]

DAILY_REFRESH_SQL = (
    "\nUNION ALL\n".join(f"SELECT '{layer}' AS layer, '{name}' AS table_name, {expr} AS row_count" for layer, name, expr in _COUNTS)
    + "\nUNION ALL\nSELECT 'warehouse', table_name, rows_loaded FROM ("
    + W.WAREHOUSE_FULL_RELOAD_SQL
    + ") w"
)

REFERENCE_SQL = {"daily_refresh": DAILY_REFRESH_SQL}
