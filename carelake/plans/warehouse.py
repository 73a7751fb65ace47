"""The warehouse: typed table contracts, catalog registration and full-refresh loads.

The seven warehouse tables are declared as ``StructType`` contracts with their
keys, references and defaults, registered in the Spark catalog as Parquet
tables, and reloaded from gold by truncate-and-insert (an overwrite of the whole
table). Every load is verified by counting the target afterwards.
"""

from __future__ import annotations

import functools
import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from carelake import DEFAULT_AS_OF
from carelake.functions.numeric import half_even
from carelake.functions.times import as_of_ts
from carelake.operators.columns import conform
from carelake.operators.sequence import sequence_ids
from carelake.plans import quality as Q
from carelake.plans.reports import DAILY_ADMISSIONS_VIEW
from carelake.session import work_dir
from carelake.sources.stored import StoredTable, published

LOG = logging.getLogger(__name__)

D = DecimalType(10, 2)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Warehouse table contracts: (column, type, nullable) in warehouse column order.
CONTRACTS: dict[str, StructType] = {
    "dim_date": _s(
        ("date_id", IntegerType(), False),
        ("full_date", DateType(), False),
        ("year", IntegerType(), False),
        ("quarter", IntegerType(), False),
        ("month", IntegerType(), False),
        ("month_name", StringType(), False),
        ("day", IntegerType(), False),
        ("day_of_week", StringType(), False),
        ("day_of_week_num", IntegerType(), False),
        ("is_weekend", BooleanType(), False),
        ("is_holiday", BooleanType(), True),
        ("financial_year", IntegerType(), False),
        ("financial_quarter", IntegerType(), False),
        ("created_at", TimestampNTZType(), True),
    ),
    "dim_patient": _s(
        ("patient_id", LongType(), False),
        ("first_name", StringType(), True),
        ("last_name", StringType(), True),
        ("date_of_birth", DateType(), True),
        ("gender", StringType(), True),
        ("age", IntegerType(), True),
        ("age_group", StringType(), True),
        ("is_active", BooleanType(), True),
        ("dim_loaded_at", TimestampNTZType(), True),
        ("created_at", TimestampNTZType(), True),
    ),
    "dim_ward": _s(
        ("ward_id", LongType(), False),
        ("ward_name", StringType(), True),
        ("ward_type", StringType(), True),
        ("capacity", IntegerType(), True),
        ("capacity_category", StringType(), True),
        ("is_active", BooleanType(), True),
        ("dim_loaded_at", TimestampNTZType(), True),
        ("created_at", TimestampNTZType(), True),
    ),
    "dim_drug": _s(
        ("drug_id", LongType(), False),
        ("drug_name", StringType(), True),
        ("drug_category", StringType(), True),
        ("reorder_level", LongType(), True),
        ("is_active", BooleanType(), True),
        ("dim_loaded_at", TimestampNTZType(), True),
        ("created_at", TimestampNTZType(), True),
    ),
    "fact_admissions": _s(
        ("admission_id", LongType(), False),
        ("patient_id", LongType(), True),
        ("ward_id", LongType(), True),
        ("admission_date", DateType(), True),
        ("admission_date_id", IntegerType(), True),
        ("discharge_date", DateType(), True),
        ("discharge_date_id", IntegerType(), True),
        ("admission_time", TimestampNTZType(), True),
        ("discharge_time", TimestampNTZType(), True),
        ("triage_level", StringType(), True),
        ("length_of_stay_hours", D, True),
        ("length_of_stay_days", D, True),
        ("stay_category", StringType(), True),
        ("is_active", BooleanType(), True),
        ("fact_loaded_at", TimestampNTZType(), True),
        ("created_at", TimestampNTZType(), True),
    ),
    "fact_lab_turnaround": _s(
        ("test_id", LongType(), False),
        ("patient_id", LongType(), True),
        ("test_name", StringType(), True),
        ("test_type", StringType(), True),
        ("result", StringType(), True),
        ("result_category", StringType(), True),
        ("sample_date", DateType(), True),
        ("sample_date_id", IntegerType(), True),
        ("completed_date", DateType(), True),
        ("completed_date_id", IntegerType(), True),
        ("sample_time", TimestampNTZType(), True),
        ("completed_time", TimestampNTZType(), True),
        ("turnaround_hours", D, True),
        ("turnaround_category", StringType(), True),
        ("is_pending", BooleanType(), True),
        ("fact_loaded_at", TimestampNTZType(), True),
        ("created_at", TimestampNTZType(), True),
    ),
    "fact_pharmacy_stock": _s(
        ("stock_id", LongType(), False),
        ("drug_id", LongType(), True),
        ("current_stock", LongType(), True),
        ("threshold", LongType(), True),
        ("expiry_date", DateType(), True),
        ("expiry_date_id", IntegerType(), True),
        ("last_updated", TimestampType(), True),
        ("last_updated_date_id", IntegerType(), True),
        ("stockout_risk", BooleanType(), True),
        ("stock_percentage", D, True),
        ("days_until_expiry", IntegerType(), True),
        ("expiry_risk", BooleanType(), True),
        ("days_of_supply", D, True),
        ("stock_level_category", StringType(), True),
        ("fact_loaded_at", TimestampNTZType(), True),
        ("created_at", TimestampNTZType(), True),
    ),
}

PRIMARY_KEYS = {
    "dim_date": "date_id",
    "dim_patient": "patient_id",
    "dim_ward": "ward_id",
    "dim_drug": "drug_id",
    "fact_admissions": "admission_id",
    "fact_lab_turnaround": "test_id",
    "fact_pharmacy_stock": "stock_id",
}

# Column defaults of the warehouse: (column, SQL default).
DEFAULTS = {"created_at": "current_timestamp()", "is_active": "true", "is_holiday": "false"}

# Days without admissions don't appear; days outside the calendar can't.
DAILY_ADMISSIONS_SQL = """
WITH per_day AS (
    SELECT admission_date_id AS date_id, count(*) AS stays, avg(double(length_of_stay_days)) AS mean_days, count_if(is_active) AS open_stays
    FROM {db}.fact_admissions GROUP BY admission_date_id
)
SELECT full_date AS admission_date, stays AS admission_count, mean_days AS avg_length_of_stay, open_stays AS active_admissions
FROM per_day JOIN {db}.dim_date USING (date_id)
ORDER BY admission_date DESC
"""


def _ddl(db: str, name: str, location: str) -> str:
    cols = []
    for f in CONTRACTS[name].fields:
        col = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if f.name in DEFAULTS and not (name == "dim_date" and f.name == "is_active"):
            col += f" DEFAULT {DEFAULTS[f.name]}"
        cols.append(col)
    refs = ",".join(f"{c}->{p}" for ch, c, p, _ in Q.REFERENCES if ch == name)
    props = f"'primary_key'='{PRIMARY_KEYS[name]}'" + (f", 'references'='{refs}'" if refs else "")
    return (
        f"CREATE TABLE IF NOT EXISTS {db}.{name} ({', '.join(cols)}) USING parquet "
        f"LOCATION '{location}' TBLPROPERTIES ({props})"
    )


def register_warehouse(spark: SparkSession, warehouse_root: str, database: str) -> DataFrame:
    """Create the seven typed tables (if absent) and the daily admissions view."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in CONTRACTS:
        spark.sql(_ddl(database, name, f"{warehouse_root.rstrip('/')}/{name}"))
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{DAILY_ADMISSIONS_VIEW} AS {DAILY_ADMISSIONS_SQL.format(db=database)}")
    rows = [
        (name, "table", len(CONTRACTS[name].fields), PRIMARY_KEYS[name], f"{warehouse_root.rstrip('/')}/{name}")
        for name in CONTRACTS
    ]
    rows.append((DAILY_ADMISSIONS_VIEW, "view", 4, None, None))
    return spark.createDataFrame(
        rows, "table_name string, kind string, column_count int, primary_key string, location string"
    )


def warehouse_schema_register(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register the warehouse in a fresh database under the shared work folder; list what was registered."""
    database = f"carelake_wh_{uuid.uuid4().hex[:8]}"
    listing = register_warehouse(spark, work_dir(spark, "warehouse"), database)
    return listing.join(
        spark.createDataFrame([(t.name, t.tableType) for t in spark.catalog.listTables(database)], "table_name string, catalog_type string"),
        "table_name",
        "left",
    )


def prepare_load(name: str, gold: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame | None]:
    """Gold rows shaped to the warehouse contract, and (for labs) the rows dropped for a null key."""
    dropped = None
    if name == "fact_lab_turnaround":
        if "test_id" not in gold.columns:
            gold = gold.withColumn("test_id", F.lit(-1).cast("long"))
        dropped = gold.where(F.col("test_id").isNull())
        gold = gold.where(F.col("test_id").isNotNull())
    if name == "fact_pharmacy_stock" and "stock_id" not in gold.columns:
        gold = sequence_ids(gold, ["drug_id"], "stock_id")
    defaults = {"created_at": as_of_ts(as_of), "is_active": F.lit(True), "is_holiday": F.lit(False)}
    shaped, extra, missing = conform(gold, CONTRACTS[name], defaults)
    if extra:
        LOG.info("warehouse %s: columns not in the target dropped: %s", name, ", ".join(extra))
    if missing:
        LOG.info("warehouse %s: target columns filled by defaults: %s", name, ", ".join(missing))
    return shaped, dropped


def misfits(name: str, gold: DataFrame) -> F.Column:
    """All reasons why a gold row doesn't fit its warehouse table, as an array of (column_name, reason, text_value).

    A check that the row passes leaves a null in the array.
    """

    def found(column: str, reason: str, when: F.Column, text: F.Column | None = None) -> F.Column:
        text = F.lit(None).cast("string") if text is None else text
        return F.when(when, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"), text.alias("text_value")))

    checks = []
    key = Q.TABLE_KEYS.get(name)
    if key in gold.columns:
        checks.append(found(key, "null_key", F.col(key).isNull()))
    for column, kind in gold.dtypes:
        if kind == "string":
            too_long = F.length(column) > Q.TEXT_LIMITS.get(column, Q.DEFAULT_TEXT_LIMIT)
            checks.append(found(column, "too_long", too_long, F.col(column)))
        if column in Q.DECIMAL_COLUMNS:
            checks.append(found(column, "decimal_range", F.abs(half_even(F.col(column), 2)) >= Q.DECIMAL_LIMIT))
    return F.array(*checks)


def write_rejects(name: str, gold: DataFrame, path: str) -> None:
    """Write each row that doesn't fit in full, once per column and reason, replacing this table's earlier rejects."""
    key = Q.TABLE_KEYS.get(name, "drug_id")
    found = gold.select(F.struct("*").alias("gold"), F.explode(misfits(name, gold)).alias("why")).where(F.col("why").isNotNull())
    rows = found.select(F.col(f"gold.{key}").cast("long").alias("row_key"), "why.*", F.to_json("gold").alias("row"))
    published(rows, f"{path.rstrip('/')}/{name}")


def read_rejects(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The rejected rows of the named tables, with their table, column and reason."""
    tables = [StoredTable(spark, f"{path.rstrip('/')}/{name}").read().select(F.lit(name).alias("table_name"), "*") for name in names]
    return functools.reduce(DataFrame.unionByName, tables)


def load_table(spark: SparkSession, name: str, gold: DataFrame, database: str, as_of: str, rejects_path: str | None) -> tuple[int, int, int, bool]:
    """Replace one warehouse table and count it; an empty gold table leaves its target as it is.

    A row without a key can't be loaded. In other rows only the values that don't fit are lost, and the
    reject table keeps these rows as they were.
    """
    rows_read = gold.count()
    if rows_read == 0:
        return 0, 0, 0, True
    if rejects_path:
        write_rejects(name, gold, rejects_path)
    shaped, dropped = prepare_load(name, gold, as_of)
    rows_dropped = dropped.count() if dropped is not None else 0
    if rows_dropped:
        LOG.warning("warehouse %s: %d rows with a null key dropped", name, rows_dropped)
    shaped.write.insertInto(f"{database}.{name}", overwrite=True)
    loaded = rows_read - rows_dropped
    return rows_read, rows_dropped, loaded, spark.table(f"{database}.{name}").count() == loaded


def full_reload(
    spark: SparkSession, gold: dict[str, DataFrame], database: str, as_of: str, fail: bool = True, rejects_path: str | None = None
) -> DataFrame:
    """Replace each warehouse table with its gold table and verify the row count after the load.

    A table that fails doesn't keep the others from loading. Unless ``fail`` is off, the run fails
    at the end and names all tables that did.
    """
    report, reasons = [], {}
    for name, df in gold.items():
        try:
            report.append((name, *load_table(spark, name, df, database, as_of, rejects_path)))
            if not report[-1][-1]:
                reasons[name] = "the table's count differs from the rows loaded"
        except (PySparkException, Py4JJavaError) as error:
            LOG.exception("warehouse %s: the load failed", name)
            report.append((name, None, None, None, False))
            reasons[name] = str(error).splitlines()[0]
    if fail and reasons:
        raise RuntimeError("The warehouse load failed for " + "; ".join(f"{name}: {reason}" for name, reason in reasons.items()))
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_dropped long, rows_loaded long, success boolean")


def warehouse_full_reload(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register a warehouse under the shared work folder and reload every table from gold."""
    database = f"carelake_wh_{uuid.uuid4().hex[:8]}"
    folder = work_dir(spark, "warehouse")
    register_warehouse(spark, folder, database)
    return full_reload(spark, Q.gold_tables(spark, root, as_of), database, as_of, rejects_path=f"{folder}-rejects")


def warehouse_load_rejects(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, rejects_path: str | None = None) -> DataFrame:
    """Write the gold rows whose values don't fit the warehouse tables to the reject tables, and list them.

    The calendar is made to fit and isn't checked.
    """
    path = rejects_path or work_dir(spark, "rejects")
    gold = {name: df for name, df in Q.gold_tables(spark, root, as_of).items() if name != "dim_date"}
    for name, df in gold.items():
        write_rejects(name, df, path)
    return read_rejects(spark, path, list(gold)).select("table_name", "row_key", "column_name", "reason", "text_value")


# --- reference SQL (DuckDB) ------------------------------------------------------------------


def _reload_row(name: str) -> str:
    src = f"({Q._GOLD_SQL[name]})"
    if name == "fact_lab_turnaround":
        return (
            f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE test_id IS NULL) AS rows_dropped, "
            f"count(*) FILTER (WHERE test_id IS NOT NULL) AS rows_loaded, true AS success FROM {src} g"
        )
    return f"SELECT '{name}', count(*), 0, count(*), true FROM {src} g"


WAREHOUSE_FULL_RELOAD_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(_reload_row(n) for n in CONTRACTS)
    + "\n) r(table_name, rows_read, rows_dropped, rows_loaded, success)"
)



def _rejects_sql(name: str, key: str, texts: dict[str, int], decimals: list[str]) -> str:
    rows = [] if name == "fact_pharmacy_stock" else [f"SELECT {key}, '{key}', 'null_key', NULL FROM g WHERE {key} IS NULL"]
    rows += [f"SELECT {key}, '{c}', 'too_long', {c} FROM g WHERE length({c}) > {n}" for c, n in texts.items()]
    rows += [f"SELECT {key}, '{c}', 'decimal_range', NULL FROM g WHERE abs(round_even({c}, 2)) >= 100000000" for c in decimals]
    union = " UNION ALL ".join(rows)
    return f"SELECT '{name}' AS table_name, * FROM (WITH g AS ({Q._GOLD_SQL[name]}) {union}) r(row_key, column_name, reason, text_value)"


WAREHOUSE_LOAD_REJECTS_SQL = "\nUNION ALL\n".join(
    [
        _rejects_sql("dim_patient", "patient_id", {"first_name": 100, "last_name": 100}, []),
        _rejects_sql("dim_ward", "ward_id", {"ward_name": 100}, []),
        _rejects_sql("dim_drug", "drug_id", {"drug_name": 200}, []),
        _rejects_sql("fact_admissions", "admission_id", {}, ["length_of_stay_hours", "length_of_stay_days"]),
        _rejects_sql("fact_lab_turnaround", "test_id", {"test_name": 200, "result": 100}, ["turnaround_hours"]),
        _rejects_sql("fact_pharmacy_stock", "drug_id", {}, ["stock_percentage", "days_of_supply"]),
    ]
)

REFERENCE_SQL = {"warehouse_full_reload": WAREHOUSE_FULL_RELOAD_SQL, "warehouse_load_rejects": WAREHOUSE_LOAD_REJECTS_SQL}
