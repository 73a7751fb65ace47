"""Landing raw sources into the dated raw (bronze) layer.

Each dataset is written partitioned by its date with dynamic partition
overwrite: landing a date again replaces exactly that date's folder and leaves
every other date untouched, so a rerun after a stop converges to the same files.
Empty input writes nothing. A source that cannot be read is skipped and reported
while the others land.
"""

from __future__ import annotations

import logging

from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.times import file_date
from carelake.operators.dedup import keep_first
from carelake.sources.feed import LAND_PHARMACY_FEED_SQL, rejected_fetches, unwrap_feed, utc_date_of
from carelake.sources.files import EXACT_CSV
from carelake.session import work_dir
from carelake.sources.raw import read_raw

LOG = logging.getLogger(__name__)

# Spark reports some damaged files by an exception that has no Python class of its own.
SPARK_ERRORS = (PySparkException, Py4JJavaError)
# What it says about files that are missing or damaged. Other errors, such as a full disk, are no fault of a source.
UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE", "FAILED_READ_FILE", "is not a Parquet file")

RELATIONAL_TABLES = ("patients", "admissions", "wards")
LAB_LAYOUTS = (("A", "lab_results_a"), ("B", "lab_results_b"))
# Writing one more file takes about as long as moving some thousand lines.
LINES_WORTH_A_FILE = 10_000


def _skip(name: str, error: Exception) -> None:
    """Log a source that can't be read; raise any other error again."""
    if not any(sign in str(error) for sign in UNREADABLE):
        raise error
    LOG.error("landing: %s can't be read and was skipped: %s", name, str(error)[:500])


def _demand_all(wanted: Iterable[str], skipped: Iterable[str]) -> None:
    missing = sorted(set(wanted) & set(skipped))
    if missing:
        raise RuntimeError(f"These sources could not be landed, the others were: {', '.join(missing)}")


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def write_dated(df: DataFrame, path: str, date_col: str, fmt: str = "parquet", extra_partitions: Sequence[str] = ()) -> None:
    """Write ``df`` under ``path`` partitioned by ``date_col``, replacing only the dates present."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col, *extra_partitions)
    )
    if fmt == "csv":
        writer.options(**EXACT_CSV).csv(path)
    else:
        writer.format(fmt).save(path)


def land_relational_extract_from(
    tables: dict[str, DataFrame | None], out_root: str, dates: Iterable | None = None, strict: bool = False
) -> DataFrame | None:
    """Land each extract under its snapshot date as Parquet and CSV; report rows per table and date.

    ``tables`` maps a name to its frame, or None when it could not be read; such a
    table is skipped (it yields no report row) and the others still land. With
    ``strict``, a skipped table is an error once the others have landed.
    """
    reports, skipped = [], []
    wanted = [F.lit(d).cast("date") for d in dates] if dates else None
    for name, df in tables.items():
        if df is None:
            LOG.warning("landing: table %s could not be read; skipped, the others still land", name)
            skipped.append(name)
            continue
        if wanted is not None:
            df = df.where(F.col("snapshot_date").isin(*wanted))
        try:
            if df.isEmpty():
                LOG.info("landing: table %s has no rows to land; earlier data left in place", name)
                continue
            write_dated(df, _join(out_root, "bronze", name, "parquet"), "snapshot_date")
            write_dated(df, _join(out_root, "bronze", name, "csv"), "snapshot_date", fmt="csv")
        except SPARK_ERRORS as error:
            _skip(name, error)
            skipped.append(name)
            continue
        reports.append(
            df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "snapshot_date", "row_count"
            )
        )
    _demand_all(tables if strict else (), skipped)
    if not reports:
        return None
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _read_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        df = read_raw(spark, root, name)
        _ = df.schema
        return df
    except SPARK_ERRORS as error:
        _skip(name, error)
        return None


def land_relational_extract(spark: SparkSession, root: str, out_root: str | None = None, dates=None, strict: bool = False) -> DataFrame:
    """Land patients, admissions and wards; one row per table and landed snapshot date."""
    out_root = out_root or work_dir(spark, "lake")
    tables = {n: _read_or_none(spark, root, n) for n in RELATIONAL_TABLES}
    report = land_relational_extract_from(tables, out_root, dates, strict)
    if report is None:
        return spark.createDataFrame([], "table_name string, snapshot_date date, row_count long")
    return report


def land_pharmacy_feed_from(feed: DataFrame, out_root: str) -> DataFrame:
    """Archive raw bodies by fetch date, land parsed items by snapshot date, quarantine rejects."""
    fetches = keep_first(feed, ["fetch_id"], []).withColumn("fetch_date", utc_date_of(F.col("fetched_at")))
    items = unwrap_feed(feed)
    rejects = rejected_fetches(feed)
    if not fetches.isEmpty():
        write_dated(fetches, _join(out_root, "bronze", "pharmacy_feed", "raw"), "fetch_date")
    if not items.isEmpty():
        write_dated(items.drop("fetched_at"), _join(out_root, "bronze", "pharmacy_feed", "items"), "snapshot_date")
    if not rejects.isEmpty():
        write_dated(rejects, _join(out_root, "bronze", "pharmacy_feed", "quarantine"), "fetch_date")
    return items.drop("fetched_at")


def landed_items(items: DataFrame, out_root: str) -> DataFrame:
    """The item rows as landed; without any, nothing was written and the table is empty."""
    if items.isEmpty():
        return items.where("false")
    return items.sparkSession.read.parquet(_join(out_root, "bronze", "pharmacy_feed", "items"))


def land_pharmacy_feed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Unwrap, archive and land the pharmacy feed; returns the landed item rows."""
    out_root = out_root or work_dir(spark, "lake")
    return landed_items(land_pharmacy_feed_from(read_raw(spark, root, "pharmacy_feed"), out_root), out_root).select(
        "fetch_id", "item_index", "snapshot_date", "drug_id", "drug_name", "category", "current_stock", "threshold",
        "expiry_date", "last_updated",
    )


def gather_scattered(dated: DataFrame) -> DataFrame:
    """Bring the lines of each date together where they would else be written as many small files.

    Each part of a table writes a file of its own for every date it holds. Where the lines of a drop file
    already lie together, or are many in each part, moving them would take longer than it saves.
    """
    pieces = dated.select("source_file", F.spark_partition_id().alias("part")).groupBy("source_file", "part").agg(F.count(F.lit(1)).alias("lines"))
    found = pieces.agg(F.count(F.lit(1)).alias("pieces"), F.count_distinct("source_file").alias("files"), F.sum("lines").alias("lines")).first()
    scattered = found.pieces > 2 * found.files and found.lines < LINES_WORTH_A_FILE * found.pieces
    return dated.hint("rebalance", "file_date") if scattered else dated


def land_lab_drops_from(layouts: dict[str, DataFrame | None], out_root: str, strict: bool = False) -> DataFrame | None:
    """Land each layout's files under the date in their name, plus a CSV copy per file with every value as it came.

    With ``strict``, a layout that can't be read is an error once the other has landed.
    """
    reports, skipped = [], []
    for layout, df in layouts.items():
        if df is None:
            LOG.warning("landing: lab layout %s could not be read; skipped, the others still land", layout)
            skipped.append(layout)
            continue
        dated = df.withColumn("file_date", file_date(F.col("source_file")))
        folder = _join(out_root, "bronze", "lab_results", f"layout={layout}")
        try:
            if df.isEmpty():
                continue
            lines = gather_scattered(dated)
            write_dated(lines, f"{folder}/parquet", "file_date")
            write_dated(lines, f"{folder}/original", "file_date", fmt="csv", extra_partitions=["source_file"])
        except SPARK_ERRORS as error:
            _skip(layout, error)
            skipped.append(layout)
            continue
        reports.append(
            dated.groupBy("source_file", "file_date").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layout).alias("layout"), "source_file", "file_date", "row_count"
            )
        )
    _demand_all(layouts if strict else (), skipped)
    if not reports:
        return None
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def land_lab_drops(spark: SparkSession, root: str, out_root: str | None = None, strict: bool = False) -> DataFrame:
    """Land both lab layouts; one row per layout and file with its date and row count."""
    out_root = out_root or work_dir(spark, "lake")
    layouts = {layout: _read_or_none(spark, root, name) for layout, name in LAB_LAYOUTS}
    report = land_lab_drops_from(layouts, out_root, strict)
    if report is None:
        return spark.createDataFrame([], "layout string, source_file string, file_date date, row_count long")
    return report


# --- reference SQL (DuckDB) ------------------------------------------------------------------

LAND_RELATIONAL_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, snapshot_date, count(*) AS row_count FROM {t} GROUP BY snapshot_date" for t in RELATIONAL_TABLES
)

LAND_LAB_DROPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{layout}' AS layout, source_file, try_cast(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
       count(*) AS row_count FROM {table} GROUP BY source_file"""
    for layout, table in LAB_LAYOUTS
)

REFERENCE_SQL = {
    "land_relational_extract": LAND_RELATIONAL_EXTRACT_SQL,
    "land_lab_drops": LAND_LAB_DROPS_SQL,
    "land_pharmacy_feed": LAND_PHARMACY_FEED_SQL,
}
