"""Gold jobs: the star schema of three dimensions, a calendar and three facts.

Facts are one row per silver row with date keys and bands: pure projections of
their silver input, one narrow stage with no exchange. Dimensions are one row
per natural key; the patient dimension inherits uniqueness from silver, the
ward and drug dimensions deduplicate their (small, repeated) silver rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.functions.numeric import half_even, safe_ratio
from carelake.functions.text import strip, title_case
from carelake.functions.times import as_of_ts, date_key
from carelake.operators.dedup import keep_first
from carelake.oracle import AS_OF as _T
from carelake.oracle import date_key_sql, half_even_sql, strip_sql, title_sql
from carelake.plans import silver as S

DIM_DATE_COLUMNS = [
    "full_date",
    "date_id",
    "year",
    "quarter",
    "month",
    "month_name",
    "day",
    "day_of_week",
    "day_of_week_num",
    "is_weekend",
    "is_holiday",
    "financial_year",
    "financial_quarter",
]


def _as_of_datetime(as_of: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(str(as_of))


def calendar_bounds(as_of: str = DEFAULT_AS_OF) -> tuple[_dt.date, _dt.date]:
    """Default calendar: two years before the run date to one year after, inclusive."""
    d = _as_of_datetime(as_of).date()

    def shift(years: int) -> _dt.date:
        try:
            return d.replace(year=d.year + years)
        except ValueError:  # 29 February in a non-leap year
            return d.replace(year=d.year + years, day=28)

    return shift(-2), shift(1)


def dim_date(
    spark: SparkSession, as_of: str = DEFAULT_AS_OF, start=None, end=None, aligned_quarters: bool = False
) -> DataFrame:
    """One row per calendar day with keys, names and financial periods (year from April).

    By default the financial quarter is ``((month - 1) div 3 + 2) mod 4 + 1`` (July
    to September is quarter 1); with ``aligned_quarters`` quarter 1 is April to June,
    matching the financial year. ``start`` and ``end`` replace the default bounds.
    """
    lo, hi = calendar_bounds(as_of)
    start = _dt.date.fromisoformat(str(start)) if start else lo
    end = _dt.date.fromisoformat(str(end)) if end else hi
    days = (end - start).days + 1
    # The spine is generated in parallel: a range of day offsets, not a driver-side list.
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    df = spark.range(0, max(days, 0), numPartitions=max(1, min(64, days // 4096 + 1))).select(d.alias("full_date"))
    month = F.month("full_date")
    return df.select(
        "full_date",
        date_key(F.col("full_date")).alias("date_id"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        month.alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.weekday("full_date").alias("day_of_week_num"),
        F.weekday("full_date").isin(5, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.when(month >= 4, F.year("full_date")).otherwise(F.year("full_date") - 1).alias("financial_year"),
        (
            (F.floor(F.pmod(month - 4, F.lit(12)) / 3).cast("int") + 1)
            if aligned_quarters
            else (F.floor((month - 1) / 3).cast("int") + 2) % 4 + 1
        ).alias("financial_quarter"),
    )


def dim_patient_from(silver_patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patient dimension: silver patients are already one per id; adds the age band."""
    return silver_patients.select(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "age",
        C.age_group(F.col("age")).alias("age_group"),
        as_of_ts(as_of).alias("dim_loaded_at"),
        F.lit(True).alias("is_active"),
    )


def dim_ward_from(silver_wards: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ward dimension: first silver row per ward id, with a size band."""
    first = keep_first(
        silver_wards.select("ward_id", "ward_name", "ward_type", "capacity", "source_file", "line_no"),
        ["ward_id"],
        ["source_file", "line_no"],
    )
    return first.select(
        "ward_id",
        "ward_name",
        "ward_type",
        "capacity",
        C.capacity_category(F.col("capacity")).alias("capacity_category"),
        as_of_ts(as_of).alias("dim_loaded_at"),
        F.lit(True).alias("is_active"),
    )


def dim_drug_from(silver_pharmacy: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Drug dimension: first silver row per drug id, title-cased name and therapeutic group."""
    first = keep_first(
        silver_pharmacy.select("drug_id", "drug_name", "category", "threshold", "source_file", "line_no"),
        ["drug_id"],
        ["source_file", "line_no"],
    )
    return first.select(
        "drug_id",
        title_case(strip(F.col("drug_name"))).alias("drug_name"),
        C.drug_category(F.col("category")).alias("drug_category"),
        F.col("threshold").alias("reorder_level"),
        as_of_ts(as_of).alias("dim_loaded_at"),
        F.lit(True).alias("is_active"),
    )


def fact_admissions_from(silver_admissions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per silver admission: date keys, stay in days (2 decimals, half-even) and band."""
    days = half_even(F.col("length_of_stay_hours") / 24, 2)
    adm_date = F.to_date("admission_time")
    dis_date = F.to_date("discharge_time")
    return silver_admissions.select(
        "admission_id",
        "patient_id",
        "ward_id",
        "admission_time",
        "discharge_time",
        "triage_level",
        "length_of_stay_hours",
        "is_active",
        adm_date.alias("admission_date"),
        date_key(adm_date).alias("admission_date_id"),
        dis_date.alias("discharge_date"),
        date_key(dis_date).alias("discharge_date_id"),
        days.alias("length_of_stay_days"),
        C.stay_category(days).alias("stay_category"),
        as_of_ts(as_of).alias("fact_loaded_at"),
    )


def fact_lab_turnaround_from(silver_labs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per silver lab row: date keys, turnaround band and test family."""
    s_date = F.to_date("sample_time")
    c_date = F.to_date("completed_time")
    return silver_labs.select(
        "test_id",
        "patient_id",
        "test_name",
        "result",
        "result_category",
        "sample_time",
        "completed_time",
        "turnaround_hours",
        "is_pending",
        s_date.alias("sample_date"),
        date_key(s_date).alias("sample_date_id"),
        c_date.alias("completed_date"),
        date_key(c_date).alias("completed_date_id"),
        C.turnaround_category(F.col("turnaround_hours")).alias("turnaround_category"),
        C.test_type(F.col("test_name")).alias("test_type"),
        as_of_ts(as_of).alias("fact_loaded_at"),
    )


def _utc_date(ts: F.Column) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch))


def fact_pharmacy_stock_from(silver_pharmacy: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per silver stock row: date keys, days of supply and stock band."""
    lu_date = _utc_date(F.col("last_updated"))
    return silver_pharmacy.select(
        "drug_id",
        "current_stock",
        "threshold",
        "expiry_date",
        "last_updated",
        "stockout_risk",
        "stock_percentage",
        "days_until_expiry",
        "expiry_risk",
        date_key(F.col("expiry_date")).alias("expiry_date_id"),
        lu_date.alias("last_updated_date"),
        date_key(lu_date).alias("last_updated_date_id"),
        half_even(safe_ratio(F.col("current_stock"), F.col("threshold")) * 30, 1).alias("days_of_supply"),
        C.stock_level_category(F.col("stock_percentage")).alias("stock_level_category"),
        as_of_ts(as_of).alias("fact_loaded_at"),
    )


# --- jobs over a root folder of raw tables -------------------------------------------------


def gold_dim_date(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dim_date(spark, as_of)


def gold_dim_patient(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dim_patient_from(S.silver_patients(spark, root, as_of, report=False), as_of)


def gold_dim_ward(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dim_ward_from(S.silver_wards(spark, root, as_of), as_of)


def gold_dim_drug(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dim_drug_from(S.silver_pharmacy(spark, root, as_of), as_of)


def gold_fact_admissions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return fact_admissions_from(S.silver_admissions(spark, root, as_of), as_of)


def gold_fact_lab_turnaround(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return fact_lab_turnaround_from(S.silver_lab_results(spark, root, as_of), as_of)


def gold_fact_pharmacy_stock(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return fact_pharmacy_stock_from(S.silver_pharmacy(spark, root, as_of), as_of)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_FACT_ADMISSIONS_BODY = f"""
SELECT admission_id, patient_id, ward_id, admission_time, discharge_time, triage_level, length_of_stay_hours, is_active,
       CAST(admission_time AS DATE) AS admission_date, {date_key_sql('admission_time')} AS admission_date_id,
       CAST(discharge_time AS DATE) AS discharge_date, {date_key_sql('discharge_time')} AS discharge_date_id,
       {half_even_sql('length_of_stay_hours / 24', 2)} AS length_of_stay_days,
       CASE WHEN {half_even_sql('length_of_stay_hours / 24', 2)} < 1 THEN 'LESS_THAN_1_DAY'
            WHEN {half_even_sql('length_of_stay_hours / 24', 2)} <= 3 THEN '1-3_DAYS'
            WHEN {half_even_sql('length_of_stay_hours / 24', 2)} <= 7 THEN '4-7_DAYS'
            WHEN {half_even_sql('length_of_stay_hours / 24', 2)} <= 14 THEN '8-14_DAYS'
            ELSE 'OVER_14_DAYS' END AS stay_category,
       {_T} AS fact_loaded_at
FROM ({S.SILVER_ADMISSIONS_SQL}) s
"""

GOLD_FACT_ADMISSIONS_SQL = _FACT_ADMISSIONS_BODY

GOLD_DIM_DATE_SQL = f"""
SELECT CAST(d AS DATE) AS full_date, {date_key_sql('d')} AS date_id, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_of_week, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week_num,
       isodow(d) >= 6 AS is_weekend, false AS is_holiday,
       CAST(CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS financial_year,
       CAST(((month(d) - 1) // 3 + 2) % 4 + 1 AS INTEGER) AS financial_quarter
FROM generate_series(CAST({_T} AS DATE) - INTERVAL 2 YEAR, CAST({_T} AS DATE) + INTERVAL 1 YEAR, INTERVAL 1 DAY) g(d)
"""

GOLD_DIM_PATIENT_SQL = f"""
SELECT patient_id, first_name, last_name, date_of_birth, gender, age,
       CASE WHEN age >= 0 AND age < 18 THEN '0-18' WHEN age >= 18 AND age < 30 THEN '19-30'
            WHEN age >= 30 AND age < 45 THEN '31-45' WHEN age >= 45 AND age < 60 THEN '46-60'
            WHEN age >= 60 AND age < 75 THEN '61-75' WHEN age >= 75 AND age < 100 THEN '75+' END AS age_group,
       {_T} AS dim_loaded_at, true AS is_active
FROM ({S.SILVER_PATIENTS_SQL}) s
"""

GOLD_DIM_WARD_SQL = f"""
SELECT ward_id, ward_name, ward_type, capacity,
       CASE WHEN capacity <= 10 THEN 'SMALL' WHEN capacity <= 30 THEN 'MEDIUM' ELSE 'LARGE' END AS capacity_category,
       {_T} AS dim_loaded_at, true AS is_active
FROM (SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY source_file, line_no, ward_name, capacity) AS rn
      FROM ({S.SILVER_WARDS_SQL}) s) w
WHERE rn = 1
"""

GOLD_DIM_DRUG_SQL = f"""
SELECT drug_id, {title_sql(strip_sql('drug_name'))} AS drug_name,
       CASE lower(category) WHEN 'analgesic' THEN 'PAIN_RELIEF' WHEN 'antibiotic' THEN 'ANTIBIOTIC'
            WHEN 'antidiabetic' THEN 'DIABETES' WHEN 'antihypertensive' THEN 'BLOOD_PRESSURE'
            WHEN 'antidepressant' THEN 'MENTAL_HEALTH' WHEN 'vitamin' THEN 'SUPPLEMENT' ELSE 'OTHER' END AS drug_category,
       threshold AS reorder_level, {_T} AS dim_loaded_at, true AS is_active
FROM (SELECT *, row_number() OVER (PARTITION BY drug_id ORDER BY source_file, line_no, drug_name, category, threshold) AS rn
      FROM ({S.SILVER_PHARMACY_SQL}) s) d
WHERE rn = 1
"""

GOLD_FACT_LAB_TURNAROUND_SQL = f"""
SELECT test_id, patient_id, test_name, result, result_category, sample_time, completed_time, turnaround_hours, is_pending,
       CAST(sample_time AS DATE) AS sample_date, {date_key_sql('sample_time')} AS sample_date_id,
       CAST(completed_time AS DATE) AS completed_date, {date_key_sql('completed_time')} AS completed_date_id,
       CASE WHEN turnaround_hours < 0 THEN 'PENDING' WHEN turnaround_hours <= 1 THEN 'UNDER_1_HOUR'
            WHEN turnaround_hours <= 4 THEN '1-4_HOURS' WHEN turnaround_hours <= 12 THEN '4-12_HOURS'
            WHEN turnaround_hours <= 24 THEN '12-24_HOURS' ELSE 'OVER_24_HOURS' END AS turnaround_category,
       CASE WHEN lower(test_name) SIMILAR TO '.*(blood|cbc|hemoglobin).*' THEN 'BLOOD_TEST'
            WHEN lower(test_name) SIMILAR TO '.*(urine|urinalysis).*' THEN 'URINE_TEST'
            WHEN lower(test_name) SIMILAR TO '.*(x-ray|xray|radiography).*' THEN 'IMAGING'
            WHEN lower(test_name) SIMILAR TO '.*(mri|ct|scan).*' THEN 'ADVANCED_IMAGING'
            WHEN lower(test_name) SIMILAR TO '.*(culture|microbiology).*' THEN 'MICROBIOLOGY'
            ELSE 'OTHER' END AS test_type,
       {_T} AS fact_loaded_at
FROM ({S.SILVER_LAB_RESULTS_SQL}) s
"""

GOLD_FACT_PHARMACY_STOCK_SQL = f"""
SELECT drug_id, current_stock, threshold, expiry_date, last_updated, stockout_risk, stock_percentage, days_until_expiry,
       expiry_risk, {date_key_sql('expiry_date')} AS expiry_date_id, CAST(last_updated AS DATE) AS last_updated_date,
       {date_key_sql('last_updated')} AS last_updated_date_id,
       CASE WHEN threshold <> 0 THEN {half_even_sql('CAST(current_stock AS DOUBLE) / threshold * 30', 1)} END AS days_of_supply,
       CASE WHEN stock_percentage < 50 THEN 'CRITICAL' WHEN stock_percentage < 80 THEN 'LOW'
            WHEN stock_percentage < 120 THEN 'NORMAL' ELSE 'HIGH' END AS stock_level_category,
       {_T} AS fact_loaded_at
FROM ({S.SILVER_PHARMACY_SQL}) s
"""

REFERENCE_SQL = {
    "gold_dim_date": GOLD_DIM_DATE_SQL,
    "gold_dim_patient": GOLD_DIM_PATIENT_SQL,
    "gold_dim_ward": GOLD_DIM_WARD_SQL,
    "gold_dim_drug": GOLD_DIM_DRUG_SQL,
    "gold_fact_admissions": GOLD_FACT_ADMISSIONS_SQL,
    "gold_fact_lab_turnaround": GOLD_FACT_LAB_TURNAROUND_SQL,
    "gold_fact_pharmacy_stock": GOLD_FACT_PHARMACY_STOCK_SQL,
}
