"""Silver jobs: clean each raw entity into a typed, derived table.

Each job is a pure function of its raw input and the run clock ``as_of``; the
``*_job`` wrappers read the raw table at a root path and select the latest
extract. Cleaning is row-local (one narrow stage, no shuffle) except patients,
which are deduplicated by id with a map-side-combined aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.functions.numeric import clamp, half_even, safe_ratio, text_to_number
from carelake.functions.text import strip, title_case
from carelake.functions.times import (
    MICROS_PER_DAY,
    as_of_date,
    as_of_ts,
    hours_between,
    iso_date,
    iso_timestamp,
    utc_instant,
)
from carelake.operators.columns import normalise_columns
from carelake.operators.dedup import keep_first
from carelake.oracle import AS_OF as _T
from carelake.oracle import half_even_sql, hours_sql, iso_ts_sql, strip_sql, title_sql
from carelake.sources.raw import latest_snapshot, read_raw, spread

LOG = logging.getLogger(__name__)

DOB_TEXT = r"^\d{4}-\d{2}-\d{2}(T00:00:00)?\z"

LAB_B_RENAMES = {"test_type": "test_name", "collected_time": "sample_time", "result_value": "result"}

SILVER_LAB_COLUMNS = [
    "test_id",
    "lab_result_id",
    "patient_id",
    "admission_id",
    "test_name",
    "result",
    "unit",
    "lab_technician",
    "sample_time",
    "completed_time",
    "turnaround_hours",
    "is_pending",
    "result_category",
    "source_file",
    "line_no",
    "silver_loaded_at",
    "data_source",
]


def _audit(df: DataFrame, as_of: str, source: str) -> DataFrame:
    return df.withColumns({"silver_loaded_at": as_of_ts(as_of), "data_source": F.lit(source)})


def birth_date(dob: DataFrame | F.Column) -> F.Column:
    """``dob`` text as a date when it is ``yyyy-MM-dd`` or ``yyyy-MM-ddT00:00:00``."""
    return F.when(dob.rlike(DOB_TEXT), F.substring(dob, 1, 10).try_cast("date"))


def age_at(dob: F.Column, as_of: str) -> F.Column:
    """Whole days to the run date over 365.25, floored, clamped to 0..120."""
    years = F.floor(F.datediff(as_of_date(as_of), dob) / F.lit(365.25))
    return clamp(years, 0, 120).cast("int")


def clean_patients(latest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient id (first by file and line), names, gender, birth date and age."""
    return clean_patient_rows(keep_first(normalise_columns(latest), ["patient_id"], ["source_file", "line_no"]), as_of)


def clean_patient_rows(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row-wise patient cleaning: title-cased names, gender code, birth date, age.

    Extracts name the birth date ``dob`` (text) or ``date_of_birth``; when the
    latter is present it is used as it is (cast to a date).
    """
    if "date_of_birth" in df.columns:
        dob = F.col("date_of_birth").try_cast("date") if dict(df.dtypes)["date_of_birth"] != "string" else birth_date(
            F.col("date_of_birth")
        )
    else:
        dob = birth_date(F.col("dob"))
    df = df.select(
        "patient_id",
        title_case(strip(F.col("first_name"))).alias("first_name"),
        title_case(strip(F.col("last_name"))).alias("last_name"),
        C.gender_code(F.col("gender")).alias("gender"),
        dob.alias("date_of_birth"),
        "contact_number",
        age_at(dob, as_of).alias("age"),
        "snapshot_date",
        "source_file",
        "line_no",
    )
    return _audit(df, as_of, "postgres")


def patient_load_report(latest: DataFrame) -> DataFrame:
    """Rows read, duplicate rows removed and null ids (counted before deduplication)."""
    return latest.agg(
        F.count(F.lit(1)).alias("rows_read"),
        (F.count(F.lit(1)) - F.count_distinct(F.col("patient_id")) - F.max(F.col("patient_id").isNull().cast("int")))
        .cast("long")
        .alias("duplicates_removed"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_ids"),
    ).select(
        "rows_read",
        F.coalesce(F.col("duplicates_removed"), F.lit(0)).alias("duplicates_removed"),
        "null_patient_ids",
    )


def clean_admissions(latest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Parsed times, length of stay in hours (0 when open or unparsed), active flag, triage colour."""
    df = normalise_columns(latest)
    adm = iso_timestamp(F.col("admission_time"))
    dis = iso_timestamp(F.col("discharge_time"))
    df = df.select(
        "admission_id",
        "patient_id",
        "ward_id",
        adm.alias("admission_time"),
        dis.alias("discharge_time"),
        C.triage_colour(F.col("triage_level")).alias("triage_level"),
        "snapshot_date",
        "source_file",
        "line_no",
    )
    df = df.withColumns(
        {
            "length_of_stay_hours": F.coalesce(
                hours_between(F.col("admission_time"), F.col("discharge_time")), F.lit(0.0)
            ),
            "is_active": F.col("discharge_time").isNull(),
        }
    )
    df = df.select(
        "admission_id",
        "patient_id",
        "ward_id",
        "admission_time",
        "discharge_time",
        "triage_level",
        "length_of_stay_hours",
        "is_active",
        "snapshot_date",
        "source_file",
        "line_no",
    )
    return _audit(df, as_of, "postgres")


def clean_wards(latest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Title-cased names, capacity as an integer in 0..1000, ward type from the name."""
    df = normalise_columns(latest)
    name = title_case(strip(F.col("ward_name")))
    cap = F.coalesce(clamp(text_to_number(F.col("capacity")), 0, 1000).cast("int"), F.lit(0))
    inferred = "ward_type" not in df.columns
    df = df.select(
        "ward_id",
        name.alias("ward_name"),
        cap.alias("capacity"),
        (C.ward_type(name) if inferred else F.col("ward_type")).alias("ward_type"),
        "snapshot_date",
        "source_file",
        "line_no",
    )
    return _audit(df, as_of, "postgres")


def clean_pharmacy(latest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stock ratios, stockout risk, parsed expiry and update time, days to expiry and expiry risk."""
    df = normalise_columns(latest)
    stock, threshold = F.col("current_stock"), F.col("threshold")
    expiry = iso_date(F.col("expiry_date"))
    days = F.floor(
        F.timestamp_diff("MICROSECOND", as_of_ts(as_of), expiry.cast("timestamp_ntz")) / F.lit(MICROS_PER_DAY)
    ).cast("int")
    df = df.select(
        "drug_id",
        F.upper(strip(F.col("drug_name"))).alias("drug_name"),
        title_case(strip(F.col("category"))).alias("category"),
        "current_stock",
        "threshold",
        expiry.alias("expiry_date"),
        utc_instant(F.col("last_updated")).alias("last_updated"),
        F.coalesce(stock < threshold, F.lit(False)).alias("stockout_risk"),
        half_even(safe_ratio(stock, threshold) * 100, 1).alias("stock_percentage"),
        days.alias("days_until_expiry"),
        "snapshot_date",
        "source_file",
        "line_no",
    )
    df = df.withColumn("expiry_risk", F.coalesce(F.col("days_until_expiry") < 30, F.lit(False)))
    df = df.select(
        "drug_id",
        "drug_name",
        "category",
        "current_stock",
        "threshold",
        "expiry_date",
        "last_updated",
        "stockout_risk",
        "stock_percentage",
        "days_until_expiry",
        "expiry_risk",
        "snapshot_date",
        "source_file",
        "line_no",
    )
    return _audit(df, as_of, "pharmacy_api")


def union_lab_layouts(layout_a: DataFrame, layout_b: DataFrame) -> DataFrame:
    """Both lab layouts under one schema, matched by column name (never by position)."""
    a = normalise_columns(layout_a)
    b = normalise_columns(layout_b).withColumnsRenamed(LAB_B_RENAMES)
    return a.unionByName(b, allowMissingColumns=True)


def harmonise_lab_columns(mixed: DataFrame) -> DataFrame:
    """One frame holding rows of both layouts: layout-B names folded into the layout-A ones."""
    df = normalise_columns(mixed)
    for b_name, a_name in LAB_B_RENAMES.items():
        if b_name in df.columns and a_name in df.columns:
            df = df.withColumn(a_name, F.coalesce(F.col(a_name), F.col(b_name))).drop(b_name)
        elif b_name in df.columns:
            df = df.withColumnRenamed(b_name, a_name)
    return df


def silver_lab_results_from_drops(spark: SparkSession, drops_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver lab rows from a folder of raw CSV drops of either layout, matched by header name."""
    from carelake.sources.csv_drops import read_csv_by_header

    return clean_lab_results(harmonise_lab_columns(read_csv_by_header(spark, drops_root)), as_of)


def clean_lab_results(labs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Turnaround in hours (-1 when either time is missing), pending flag, result category."""
    for c in SILVER_LAB_COLUMNS:
        if c not in labs.columns and c not in ("turnaround_hours", "is_pending", "result_category"):
            labs = labs.withColumn(c, F.lit(None).cast("long" if c.endswith("_id") or c == "line_no" else "string"))
    sample = iso_timestamp(F.col("sample_time"))
    done = iso_timestamp(F.col("completed_time"))
    result = F.lower(strip(F.col("result")))
    df = labs.select(
        F.col("test_id").cast("long").alias("test_id"),
        F.col("lab_result_id").cast("long").alias("lab_result_id"),
        F.col("patient_id").cast("long").alias("patient_id"),
        F.col("admission_id").cast("long").alias("admission_id"),
        title_case(strip(F.col("test_name"))).alias("test_name"),
        result.alias("result"),
        F.col("unit").cast("string").alias("unit"),
        F.col("lab_technician").cast("string").alias("lab_technician"),
        sample.alias("sample_time"),
        done.alias("completed_time"),
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
    )
    df = df.withColumns(
        {
            "turnaround_hours": F.coalesce(hours_between(F.col("sample_time"), F.col("completed_time")), F.lit(-1.0)),
            "is_pending": F.col("completed_time").isNull(),
            "result_category": C.result_category(F.col("result")),
        }
    )
    return _audit(df, as_of, "lab_csv").select(*SILVER_LAB_COLUMNS)


# --- jobs over a root folder of raw tables -------------------------------------------------


def silver_patients(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, report: bool = True) -> DataFrame:
    """Silver patients from the latest extract; logs duplicates removed and null ids (a warning, never a rejection)."""
    latest = latest_snapshot(read_raw(spark, root, "patients"), as_of)
    if report:
        r = patient_load_report(latest).first()
        LOG.info("patients: %d rows read, %d removed as duplicates", r["rows_read"], r["duplicates_removed"])
        if r["null_patient_ids"]:
            LOG.warning("patients: %d rows have a null patient_id (kept as one key)", r["null_patient_ids"])
    return clean_patients(latest, as_of)


def silver_admissions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return clean_admissions(latest_snapshot(read_raw(spark, root, "admissions"), as_of), as_of)


def silver_wards(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return clean_wards(latest_snapshot(read_raw(spark, root, "wards"), as_of), as_of)


def silver_pharmacy(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return clean_pharmacy(latest_snapshot(read_raw(spark, root, "pharmacy_stock"), as_of), as_of)


def silver_lab_results(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    labs = union_lab_layouts(spread(read_raw(spark, root, "lab_results_a")), spread(read_raw(spark, root, "lab_results_b")))
    return clean_lab_results(labs, as_of)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

def _latest_sql(table: str) -> str:
    return (
        f"SELECT * FROM {table} WHERE snapshot_date = "
        f"(SELECT max(snapshot_date) FROM {table} WHERE snapshot_date <= CAST({_T} AS DATE))"
    )


SILVER_ADMISSIONS_SQL = f"""
WITH p AS (
  SELECT admission_id, patient_id, ward_id, {iso_ts_sql('admission_time')} AS adm,
         {iso_ts_sql('discharge_time')} AS dis, triage_level, snapshot_date, source_file, line_no
  FROM ({_latest_sql('admissions')}) l
)
SELECT admission_id, patient_id, ward_id, adm AS admission_time, dis AS discharge_time,
       CASE upper(triage_level) WHEN '1' THEN 'RED' WHEN '2' THEN 'ORANGE' WHEN '3' THEN 'YELLOW'
            WHEN '4' THEN 'GREEN' WHEN '5' THEN 'BLUE' ELSE 'UNKNOWN' END AS triage_level,
       coalesce({hours_sql('adm', 'dis')}, 0.0) AS length_of_stay_hours,
       dis IS NULL AS is_active, snapshot_date, source_file, line_no,
       {_T} AS silver_loaded_at, 'postgres' AS data_source
FROM p
"""

SILVER_PATIENTS_SQL = f"""
WITH l AS ({_latest_sql('patients')}),
f AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY source_file, line_no, first_name, last_name,
                                gender, dob, contact_number) AS rn
  FROM l
),
c AS (
  SELECT patient_id, first_name, last_name, gender, contact_number, snapshot_date, source_file, line_no,
         CASE WHEN regexp_full_match(dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T00:00:00)?') THEN try_cast(dob[1:10] AS DATE) END AS dob_d
  FROM f WHERE rn = 1
)
SELECT patient_id, {title_sql(strip_sql('first_name'))} AS first_name, {title_sql(strip_sql('last_name'))} AS last_name,
       CASE WHEN upper({strip_sql('gender')}) IN ('M', 'F', 'OTHER') THEN upper({strip_sql('gender')}) ELSE 'OTHER' END AS gender,
       dob_d AS date_of_birth, contact_number,
       CAST(CASE WHEN dob_d IS NOT NULL THEN least(greatest(floor(date_diff('day', dob_d, CAST({_T} AS DATE)) / 365.25), 0), 120) END AS INTEGER) AS age,
       snapshot_date, source_file, line_no, {_T} AS silver_loaded_at, 'postgres' AS data_source
FROM c
"""

_WARD_NAME = title_sql(strip_sql("ward_name"))
_CAP = f"try_cast({strip_sql('capacity')} AS DOUBLE)"

SILVER_WARDS_SQL = f"""
WITH n AS (
  SELECT ward_id, {_WARD_NAME} AS ward_name,
         CASE WHEN {_CAP} IS NULL OR isnan({_CAP}) OR isinf({_CAP}) THEN 0
              ELSE CAST(trunc(least(greatest({_CAP}, 0), 1000)) AS INTEGER) END AS capacity,
         snapshot_date, source_file, line_no
  FROM ({_latest_sql('wards')}) l
)
SELECT ward_id, ward_name, capacity,
       CASE WHEN lower(ward_name) SIMILAR TO '.*(icu|intensive|critical).*' THEN 'ICU'
            WHEN lower(ward_name) SIMILAR TO '.*(surgical|surgery).*' THEN 'SURGICAL'
            WHEN lower(ward_name) SIMILAR TO '.*(medical|medicine).*' THEN 'MEDICAL'
            WHEN lower(ward_name) SIMILAR TO '.*(pediatric|children|child).*' THEN 'PEDIATRIC'
            WHEN lower(ward_name) SIMILAR TO '.*(maternity|obgyn|labor).*' THEN 'MATERNITY'
            WHEN lower(ward_name) SIMILAR TO '.*(emergency|er|a&e).*' THEN 'EMERGENCY'
            ELSE 'GENERAL' END AS ward_type,
       snapshot_date, source_file, line_no, {_T} AS silver_loaded_at, 'postgres' AS data_source
FROM n
"""

_EXP = "CASE WHEN regexp_full_match(expiry_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(expiry_date AS DATE) END"

SILVER_PHARMACY_SQL = f"""
WITH p AS (
  SELECT *, {_EXP} AS exp_d, {iso_ts_sql('last_updated')} AS lu FROM ({_latest_sql('pharmacy_stock')}) l
)
SELECT drug_id, upper({strip_sql('drug_name')}) AS drug_name, {title_sql(strip_sql('category'))} AS category,
       current_stock, threshold, exp_d AS expiry_date, lu AS last_updated,
       coalesce(current_stock < threshold, false) AS stockout_risk,
       CASE WHEN threshold <> 0 THEN {half_even_sql('CAST(current_stock AS DOUBLE) / threshold * 100', 1)} END AS stock_percentage,
       CAST(floor((epoch_us(CAST(exp_d AS TIMESTAMP)) - epoch_us({_T})) / 86400000000.0) AS INTEGER) AS days_until_expiry,
       coalesce(floor((epoch_us(CAST(exp_d AS TIMESTAMP)) - epoch_us({_T})) / 86400000000.0) < 30, false) AS expiry_risk,
       snapshot_date, source_file, line_no, {_T} AS silver_loaded_at, 'pharmacy_api' AS data_source
FROM p
"""

SILVER_LAB_RESULTS_SQL = f"""
WITH u AS (
  SELECT test_id, CAST(NULL AS BIGINT) AS lab_result_id, patient_id, CAST(NULL AS BIGINT) AS admission_id,
         test_name, result, CAST(NULL AS VARCHAR) AS unit, lab_technician, sample_time, completed_time, source_file, line_no
  FROM lab_results_a
  UNION ALL
  SELECT NULL, lab_result_id, patient_id, admission_id, test_type, result_value, unit, NULL,
         collected_time, completed_time, source_file, NULL
  FROM lab_results_b
),
p AS (SELECT *, {iso_ts_sql('sample_time')} AS s, {iso_ts_sql('completed_time')} AS c,
             lower({strip_sql('result')}) AS r FROM u)
SELECT test_id, lab_result_id, patient_id, admission_id, {title_sql(strip_sql('test_name'))} AS test_name, r AS result,
       unit, lab_technician, s AS sample_time, c AS completed_time,
       coalesce({hours_sql('s', 'c')}, -1.0) AS turnaround_hours, c IS NULL AS is_pending,
       CASE WHEN r IN ('normal', 'abnormal', 'critical', 'pending', 'positive', 'negative') THEN upper(r) ELSE 'OTHER' END
         AS result_category,
       source_file, line_no, {_T} AS silver_loaded_at, 'lab_csv' AS data_source
FROM p
"""

REFERENCE_SQL = {
    "silver_admissions": SILVER_ADMISSIONS_SQL,
    "silver_patients": SILVER_PATIENTS_SQL,
    "silver_wards": SILVER_WARDS_SQL,
    "silver_pharmacy": SILVER_PHARMACY_SQL,
    "silver_lab_results": SILVER_LAB_RESULTS_SQL,
}
