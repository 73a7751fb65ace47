"""Data-quality jobs over raw and gold tables: census, profiles, validations and audits.

Every check returns a DataFrame (nothing is printed or collected). Checks over
several tables union one small result per table; each per-table result is a
single aggregate pass, so the cost is one scan per table whatever the number of
columns or rules.
"""

from __future__ import annotations

import functools
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.numeric import half_even, text_to_number
from carelake.functions.text import strip
from carelake.functions.times import as_of_date, file_date, iso_date, iso_timestamp
from carelake.operators import profile as P
from carelake.oracle import AS_OF as _T
from carelake.oracle import file_date_sql, half_even_sql, iso_ts_sql, strip_sql
from carelake.plans import gold as G
from carelake.plans.gold import DIM_DATE_COLUMNS
from carelake.plans import silver as S
from carelake.sources.feed import utc_date_of
from carelake.session import work_dir
from carelake.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw
from carelake.sources.stored import published

LOG = logging.getLogger(__name__)

DATE_WORDS = ["date", "time", "dob", "admission", "discharge"]

NULL_KEY_COLUMNS = [
    ("patients", "patient_id"),
    ("admissions", "patient_id"),
    ("admissions", "ward_id"),
    ("lab_results_a", "patient_id"),
    ("lab_results_b", "patient_id"),
    ("lab_results_b", "admission_id"),
]

PREVIEW_TABLES = ["patients", "wards", "admissions", "pharmacy_stock", "lab_results_a"]

# Warehouse text limits in characters; every other text column allows 50.
TEXT_LIMITS = {
    "first_name": 100,
    "last_name": 100,
    "ward_name": 100,
    "result": 100,
    "drug_name": 200,
    "test_name": 200,
    "gender": 20,
    "age_group": 20,
    "capacity_category": 20,
    "triage_level": 20,
    "month_name": 20,
    "day_of_week": 20,
}
DEFAULT_TEXT_LIMIT = 50
KEY_COLUMNS = ["date_id", "patient_id", "ward_id", "drug_id", "admission_id", "test_id"]
TABLE_KEYS = {
    "dim_date": "date_id",
    "dim_patient": "patient_id",
    "dim_ward": "ward_id",
    "dim_drug": "drug_id",
    "fact_admissions": "admission_id",
    "fact_lab_turnaround": "test_id",
}
DECIMAL_COLUMNS = ["length_of_stay_hours", "length_of_stay_days", "turnaround_hours", "stock_percentage", "days_of_supply"]
DECIMAL_LIMIT = 1e8

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("fact_admissions", "patient_id", "dim_patient", "patient_id"),
    ("fact_admissions", "ward_id", "dim_ward", "ward_id"),
    ("fact_admissions", "admission_date_id", "dim_date", "date_id"),
    ("fact_admissions", "discharge_date_id", "dim_date", "date_id"),
    ("fact_lab_turnaround", "patient_id", "dim_patient", "patient_id"),
    ("fact_lab_turnaround", "sample_date_id", "dim_date", "date_id"),
    ("fact_lab_turnaround", "completed_date_id", "dim_date", "date_id"),
    ("fact_pharmacy_stock", "drug_id", "dim_drug", "drug_id"),
    ("fact_pharmacy_stock", "expiry_date_id", "dim_date", "date_id"),
    ("fact_pharmacy_stock", "last_updated_date_id", "dim_date", "date_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def _try_read(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        df = read_raw(spark, root, name)
        _ = df.schema  # resolves the path now, so a missing table is reported here
        return df
    except AnalysisException:
        return None


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables that exist under ``root``."""
    out = {}
    for name in RAW_TABLES:
        df = _try_read(spark, root, name)
        if df is not None:
            out[name] = df
    return out


def gold_tables(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The seven gold tables keyed by their warehouse names."""
    return {
        "dim_date": G.dim_date(spark, as_of),
        "dim_patient": G.gold_dim_patient(spark, root, as_of),
        "dim_ward": G.gold_dim_ward(spark, root, as_of),
        "dim_drug": G.gold_dim_drug(spark, root, as_of),
        "fact_admissions": G.gold_fact_admissions(spark, root, as_of),
        "fact_lab_turnaround": G.gold_fact_lab_turnaround(spark, root, as_of),
        "fact_pharmacy_stock": G.gold_fact_pharmacy_stock(spark, root, as_of),
    }


def null_key_check(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Null counts of key columns over all raw rows; a warning, nothing is removed."""
    frames = []
    by_table: dict[str, list[str]] = {}
    for t, c in NULL_KEY_COLUMNS:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        df = read_raw(spark, root, t)
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
        )
        frames.append(agg.select(F.lit(t).alias("table_name"), "row_count", rows).select(
            "table_name", "column_name", "row_count", "null_count"
        ))
    return _union(frames)


def source_census(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per raw source: newest file, rows, columns and status, plus a grand total."""
    frames = []
    for name in RAW_TABLES:
        df = _try_read(spark, root, name)
        if df is None:
            frames.append(
                spark.createDataFrame([(name, None, 0, 0, "missing")], "source string, newest_file string, row_count long, column_count int, status string")
            )
            continue
        if name == "pharmacy_feed":
            newest = F.max("fetch_id").cast("string")
        else:
            newest = F.max(F.struct(file_date(F.col("source_file")), F.col("source_file")))["source_file"]
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), newest.alias("newest_file"))
        empty = F.col("row_count") == 0
        frames.append(
            agg.select(
                F.lit(name).alias("source"),
                F.when(~empty, F.col("newest_file")).alias("newest_file"),
                "row_count",
                F.when(empty, 0).otherwise(F.lit(len(df.columns))).cast("int").alias("column_count"),
                F.when(empty, "missing").otherwise("ok").alias("status"),
            )
        )
    per = _union(frames)
    total = per.agg(F.sum("row_count").cast("long").alias("row_count")).select(
        F.lit("TOTAL").alias("source"),
        F.lit(None).cast("string").alias("newest_file"),
        "row_count",
        F.lit(None).cast("int").alias("column_count"),
        F.lit("ok").alias("status"),
    )
    return per.unionByName(total)


def column_profile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Type, nulls, numeric range or distinct count of every column of every raw table."""
    return _union([P.column_profile(df, name) for name, df in raw_tables(spark, root).items()])


def sample_values(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Up to three smallest distinct values of each non-numeric raw column."""
    return _union([P.sample_values(df, name) for name, df in raw_tables(spark, root).items()])


def table_quality_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows, columns, null cells and exactly repeated rows of every raw table."""
    return _union([P.quality_summary(df, name) for name, df in raw_tables(spark, root).items()])


def date_like_columns(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw columns whose lower-cased names contain a date or time word (from table schemas)."""
    pairs = [(name, c) for name, df in raw_tables(spark, root).items() for c in df.columns]
    df = spark.createDataFrame(pairs, "table_name string, column_name string")
    lc = F.lower(F.col("column_name"))
    flag = functools.reduce(lambda a, b: a | b, [lc.contains(w) for w in DATE_WORDS])
    return df.select("table_name", "column_name", flag.alias("is_date_like"))


def data_freshness(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age in days of each raw source's newest data at the run date."""
    frames = []
    for name, df in raw_tables(spark, root).items():
        if "snapshot_date" in df.columns:
            newest = F.max("snapshot_date")
        elif name == "pharmacy_feed":
            newest = F.max(utc_date_of(F.col("fetched_at")))
        else:
            newest = F.max(file_date(F.col("source_file")))
        frames.append(df.agg(newest.alias("newest_date")).select(F.lit(name).alias("table_name"), "newest_date"))
    out = _union(frames)
    lag = F.datediff(as_of_date(as_of), F.col("newest_date"))
    return out.select("table_name", "newest_date", lag.alias("lag_days"), (lag > 1).alias("is_stale"))


def row_preview(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = 2) -> DataFrame:
    """First ``n`` rows of each raw table in file order, as JSON of up to five non-blank fields."""
    frames = []
    for name in PREVIEW_TABLES:
        df = read_raw(spark, root, name)
        first = df.orderBy("source_file", "line_no").limit(n)
        fields = F.array(*[F.struct(F.lit(c).alias("k"), P.as_text(df, c).alias("v")) for c in df.columns])
        kept = F.slice(F.filter(fields, lambda x: x["v"].isNotNull() & (strip(x["v"]) != "")), 1, 5)
        w = Window.orderBy("source_file", "line_no")
        frames.append(
            first.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(w).cast("int").alias("position"),
                F.to_json(F.map_from_entries(kept)).alias("preview"),
            )
        )
    return _union(frames)


def constraint_audit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gold tables against the warehouse contract: keys, required columns, text lengths, decimals."""
    frames = []
    for table, df in gold_tables(spark, root, as_of).items():
        types = dict(df.dtypes)
        checks: list[tuple[str, str, F.Column]] = []
        key = TABLE_KEYS.get(table)
        if key:
            checks.append((key, "null_key", F.count_if(F.col(key).isNull())))
        if table == "dim_date":
            checks += [(c, "not_null", F.count_if(F.col(c).isNull())) for c in df.columns]
        for c, t in types.items():
            if t == "string":
                limit = TEXT_LIMITS.get(c, DEFAULT_TEXT_LIMIT)
                checks.append((c, "too_long", F.count_if(F.length(F.col(c)) > limit)))
            if c in DECIMAL_COLUMNS:
                checks.append((c, "decimal_range", F.count_if(F.abs(half_even(F.col(c), 2)) >= DECIMAL_LIMIT)))
        agg = df.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(checks)])
        rows = F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_v{i}").alias("violations"))
                    for i, (c, rule, _) in enumerate(checks)
                ]
            )
        )
        frames.append(agg.select(F.lit(table).alias("table_name"), rows))
        if key:
            dup = (
                df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))
            )
            frames.append(
                dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("rule"), "violations")
            )
    out = _union(frames)
    return out.select("table_name", "column_name", "rule", F.col("violations").cast("long").alias("violations"))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference has no parent, tagged with table and column."""
    frames = []
    for child, col, parent, pcol in REFERENCES:
        c = tables[child]
        keys = tables[parent].select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        orphans = c.where(F.col(col).isNotNull()).join(keys, c[col] == keys["_pk"], "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.col(col).cast("string").alias("orphan_key"),
                F.to_json(F.struct(*[F.col(x) for x in c.columns])).alias("row_json"),
            )
        )
    return _union(frames)


def foreign_key_audit(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, orphans_path: str | None = None
) -> DataFrame:
    """Per declared reference: fact rows and distinct values with no parent (nulls never orphan).

    Child keys are counted per value first, so the anti-join sees one row per key
    value however hot the key. The orphan rows are written to ``orphans_path``, by default
    a new folder under the shared work folder.
    """
    tables = gold_tables(spark, root, as_of)
    frames = []
    for child, col, parent, pcol in REFERENCES:
        counts = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        missing = counts.join(keys, "_k", "left_anti")
        frames.append(
            missing.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).cast("long").alias("orphan_keys"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    orphans = published(orphan_rows(tables), orphans_path or work_dir(spark, "orphans"))
    LOG.info("foreign keys: %d rows without a parent written", orphans.count())
    return _union(frames)


def _checked_fields(spark: SparkSession, root: str) -> list[tuple[str, str, DataFrame, F.Column]]:
    """(table, column, table frame, parsed value) for every validated raw field."""
    p = read_raw(spark, root, "patients")
    w = read_raw(spark, root, "wards")
    ph = read_raw(spark, root, "pharmacy_stock")
    ad = read_raw(spark, root, "admissions")
    la = read_raw(spark, root, "lab_results_a")
    lb = read_raw(spark, root, "lab_results_b")
    return [
        ("patients", "dob", p, S.birth_date(F.col("dob"))),
        ("wards", "capacity", w, text_to_number(F.col("capacity"))),
        ("pharmacy_stock", "expiry_date", ph, iso_date(F.col("expiry_date"))),
        ("pharmacy_stock", "last_updated", ph, iso_timestamp(F.col("last_updated"))),
        ("admissions", "admission_time", ad, iso_timestamp(F.col("admission_time"))),
        ("admissions", "discharge_time", ad, iso_timestamp(F.col("discharge_time"))),
        ("lab_results_a", "sample_time", la, iso_timestamp(F.col("sample_time"))),
        ("lab_results_a", "completed_time", la, iso_timestamp(F.col("completed_time"))),
        ("lab_results_b", "collected_time", lb, iso_timestamp(F.col("collected_time"))),
        ("lab_results_b", "completed_time", lb, iso_timestamp(F.col("completed_time"))),
    ]


def field_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every checked raw value with its line reference and whether it parses."""
    by_table: dict[str, tuple[DataFrame, list[tuple[str, F.Column]]]] = {}
    for t, c, df, parsed in _checked_fields(spark, root):
        by_table.setdefault(t, (df, []))[1].append((c, parsed))
    frames = []
    for t, (df, cols) in by_table.items():
        line = F.col("line_no").cast("long") if "line_no" in df.columns else F.col("lab_result_id")
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        (F.col(c).isNotNull() & parsed.isNull()).alias("invalid"),
                    )
                    for c, parsed in cols
                ]
            )
        )
        frames.append(
            df.select(F.lit(t).alias("table_name"), "source_file", line.alias("line_ref"), cells.alias("_c")).select(
                "table_name", "_c.column_name", "source_file", "line_ref", "_c.value", "_c.invalid"
            )
        )
    return _union(frames)


def raw_field_validation(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, quarantine_path: str | None = None
) -> DataFrame:
    """Non-null and invalid counts of each checked raw field.

    Failing lines are written to ``quarantine_path``, by default a new folder under the shared work folder.
    """
    checks = field_checks(spark, root)
    failing = published(checks.where("invalid").drop("invalid"), quarantine_path or work_dir(spark, "quarantine"))
    LOG.info("raw fields: %d failing values quarantined", failing.count())
    return checks.groupBy("table_name", "column_name").agg(
        F.count("value").alias("non_null"), F.count_if(F.col("invalid")).alias("invalid")
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------


def _raw_columns(table: str) -> list[tuple[str, str]]:
    return [tuple(f.strip().split(" ", 1)) for f in RAW_SCHEMAS[table].split(",")]


NULL_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, c in NULL_KEY_COLUMNS
)

TABLE_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count, {len(_raw_columns(t))} AS column_count,
       CAST({' + '.join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c, _ in _raw_columns(t))} AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS duplicate_rows FROM {t}"""
    for t in RAW_TABLES
)

_NEWEST = {
    "pharmacy_feed": "CAST(max(fetch_id) AS VARCHAR)",
}

SOURCE_CENSUS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS source, {_NEWEST.get(t, f"arg_max(source_file, ({file_date_sql('source_file')}, source_file))")} AS newest_file,
       count(*) AS row_count, {len(_raw_columns(t))} AS column_count, 'ok' AS status FROM {t}"""
        for t in RAW_TABLES
    ]
    + [f"SELECT 'TOTAL', NULL, (SELECT sum(n) FROM ({' UNION ALL '.join(f'SELECT count(*) AS n FROM {t}' for t in RAW_TABLES)}) x), NULL, 'ok'"]
)

DATA_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, d AS newest_date, CAST(date_diff('day', d, CAST({_T} AS DATE)) AS INTEGER) AS lag_days,
       date_diff('day', d, CAST({_T} AS DATE)) > 1 AS is_stale
FROM (SELECT {expr} AS d FROM {t}) x"""
    for t, expr in [
        ("patients", "max(snapshot_date)"),
        ("wards", "max(snapshot_date)"),
        ("admissions", "max(snapshot_date)"),
        ("pharmacy_stock", "max(snapshot_date)"),
        ("pharmacy_feed", "max(CAST(timezone('UTC', fetched_at) AS DATE))"),
        ("lab_results_a", f"max({file_date_sql('source_file')})"),
        ("lab_results_b", f"max({file_date_sql('source_file')})"),
    ]
)

DATE_LIKE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       {' OR '.join(f"contains(lower('{c}'), '{w}')" for w in DATE_WORDS)} AS is_date_like"""
    for t in RAW_TABLES
    for c, _ in _raw_columns(t)
)

_CAPACITY = f"try_cast({strip_sql('capacity')} AS DOUBLE)"
_CHECKS = [
    ("patients", "dob", "line_no", "CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}(T00:00:00)?') THEN try_cast(dob[1:10] AS DATE) END"),
    ("wards", "capacity", "line_no", f"CASE WHEN NOT (isnan({_CAPACITY}) OR isinf({_CAPACITY})) THEN {_CAPACITY} END"),
    ("pharmacy_stock", "expiry_date", "line_no", "CASE WHEN regexp_full_match(expiry_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(expiry_date AS DATE) END"),
    ("pharmacy_stock", "last_updated", "line_no", iso_ts_sql("last_updated")),
    ("admissions", "admission_time", "line_no", iso_ts_sql("admission_time")),
    ("admissions", "discharge_time", "line_no", iso_ts_sql("discharge_time")),
    ("lab_results_a", "sample_time", "line_no", iso_ts_sql("sample_time")),
    ("lab_results_a", "completed_time", "line_no", iso_ts_sql("completed_time")),
    ("lab_results_b", "collected_time", "lab_result_id", iso_ts_sql("collected_time")),
    ("lab_results_b", "completed_time", "lab_result_id", iso_ts_sql("completed_time")),
]

RAW_FIELD_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({parsed}) IS NULL) AS invalid FROM {t}"""
    for t, c, _, parsed in _CHECKS
)

_GOLD_SQL = {
    "dim_date": G.GOLD_DIM_DATE_SQL,
    "dim_patient": G.GOLD_DIM_PATIENT_SQL,
    "dim_ward": G.GOLD_DIM_WARD_SQL,
    "dim_drug": G.GOLD_DIM_DRUG_SQL,
    "fact_admissions": G.GOLD_FACT_ADMISSIONS_SQL,
    "fact_lab_turnaround": G.GOLD_FACT_LAB_TURNAROUND_SQL,
    "fact_pharmacy_stock": G.GOLD_FACT_PHARMACY_STOCK_SQL,
}

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.{col}) AS orphan_keys
FROM ({_GOLD_SQL[child]}) c
WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM ({_GOLD_SQL[parent]}) p WHERE {pcol} IS NOT NULL)"""
    for child, col, parent, pcol in REFERENCES
)

_NUMERIC = {"long", "int", "bigint", "integer", "double"}


def _profile_sql(t: str) -> str:
    cols = _raw_columns(t)
    parts = []
    for c, typ in cols:
        spark_type = {"long": "bigint", "int": "int", "string": "string", "date": "date", "timestamp": "timestamp"}[typ]
        num = typ in _NUMERIC
        parts.append(
            f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{spark_type}' AS data_type,
       count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN {half_even_sql(f'count(*) FILTER (WHERE "{c}" IS NULL) * 100.0 / count(*)', 2)} ELSE 0.0 END AS null_percent,
       {f'CAST(min("{c}") AS VARCHAR)' if num else 'NULL'} AS min_value, {f'CAST(max("{c}") AS VARCHAR)' if num else 'NULL'} AS max_value,
       {'NULL' if num else f'count(DISTINCT "{c}")'} AS distinct_count FROM {t}"""
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in RAW_TABLES)


def _text_sql(c: str, typ: str) -> str:
    if typ == "date":
        return f"strftime(\"{c}\", '%Y-%m-%d')"
    if typ == "timestamp":
        w = f"timezone('UTC', \"{c}\")"
        return (
            f"strftime({w}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({w}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(microsecond({w}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END"
        )
    return f'CAST("{c}" AS VARCHAR)'


SAMPLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(rank AS INTEGER) AS rank, substring(v, 1, 50) AS value
FROM (SELECT v, row_number() OVER (ORDER BY v) AS rank FROM (SELECT DISTINCT {_text_sql(c, typ)} AS v FROM {t} WHERE "{c}" IS NOT NULL) d) r
WHERE rank <= 3"""
    for t in RAW_TABLES
    for c, typ in _raw_columns(t)
    if typ not in _NUMERIC
)

REFERENCE_SQL = {
    "null_key_check": NULL_KEY_CHECK_SQL,
    "table_quality_summary": TABLE_QUALITY_SUMMARY_SQL,
    "source_census": SOURCE_CENSUS_SQL,
    "data_freshness": DATA_FRESHNESS_SQL,
    "date_like_columns": DATE_LIKE_COLUMNS_SQL,
    "raw_field_validation": RAW_FIELD_VALIDATION_SQL,
    "foreign_key_audit": FOREIGN_KEY_AUDIT_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "sample_values": SAMPLE_VALUES_SQL,
}

# Text and decimal columns of each gold table (what the warehouse limits apply to).
GOLD_TEXT_COLUMNS = {
    "dim_date": ["month_name", "day_of_week"],
    "dim_patient": ["first_name", "last_name", "gender", "age_group"],
    "dim_ward": ["ward_name", "ward_type", "capacity_category"],
    "dim_drug": ["drug_name", "drug_category"],
    "fact_admissions": ["triage_level", "stay_category"],
    "fact_lab_turnaround": ["test_name", "result", "result_category", "turnaround_category", "test_type"],
    "fact_pharmacy_stock": ["stock_level_category"],
}
GOLD_DECIMAL_COLUMNS = {
    "fact_admissions": ["length_of_stay_hours", "length_of_stay_days"],
    "fact_lab_turnaround": ["turnaround_hours"],
    "fact_pharmacy_stock": ["stock_percentage", "days_of_supply"],
}


def _audit_sql(table: str) -> str:
    src = f"({_GOLD_SQL[table]})"
    parts = []
    key = TABLE_KEYS.get(table)
    if key:
        parts.append(f"SELECT '{table}', '{key}', 'null_key', count(*) FILTER (WHERE {key} IS NULL) FROM {src} t")
        parts.append(
            f"SELECT '{table}', '{key}', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
            f"FROM (SELECT {key}, count(*) AS n FROM {src} t WHERE {key} IS NOT NULL GROUP BY 1) d"
        )
    if table == "dim_date":
        parts += [
            f"SELECT '{table}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {src} t" for c in DIM_DATE_COLUMNS
        ]
    parts += [
        f"SELECT '{table}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > {TEXT_LIMITS.get(c, DEFAULT_TEXT_LIMIT)}) FROM {src} t"
        for c in GOLD_TEXT_COLUMNS[table]
    ]
    parts += [
        f"SELECT '{table}', '{c}', 'decimal_range', count(*) FILTER (WHERE abs({half_even_sql(c, 2)}) >= {DECIMAL_LIMIT}) FROM {src} t"
        for c in GOLD_DECIMAL_COLUMNS.get(table, [])
    ]
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_AUDIT_SQL = (
    "SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, CAST(col3 AS BIGINT) AS violations FROM (\n"
    + "\nUNION ALL\n".join(_audit_sql(t) for t in _GOLD_SQL)
    + "\n) x(col0, col1, col2, col3)"
)

REFERENCE_SQL["constraint_audit"] = CONSTRAINT_AUDIT_SQL


def _preview_sql(t: str, n: int = 2) -> str:
    fields = ", ".join(
        f"{{'k': '{c}', 'v': {_text_sql(c, typ)}}}" for c, typ in _raw_columns(t)
    )
    kept = f"list_filter([{fields}], lambda x: x.v IS NOT NULL AND {strip_sql('x.v')} <> '')[1:5]"
    return f"""SELECT '{t}' AS table_name, CAST(position AS INTEGER) AS position,
       CAST(to_json(map_from_entries(list_transform({kept}, lambda x: (x.k, x.v)))) AS VARCHAR) AS preview
FROM (SELECT *, row_number() OVER (ORDER BY source_file, line_no) AS position FROM {t}) r WHERE position <= {n}"""


ROW_PREVIEW_SQL = "\nUNION ALL\n".join(_preview_sql(t) for t in PREVIEW_TABLES)
REFERENCE_SQL["row_preview"] = ROW_PREVIEW_SQL
