"""What happened to each patient, and how long it took: event logs and waits for diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.times import hours_between, iso_timestamp
from carelake.operators.scans import running_prior_max, running_sum, time_bucket
from carelake.oracle import hours_sql, iso_ts_sql
from carelake.plans import admissions as A
from carelake.plans import gold as G
from carelake.plans import labs as L
from carelake.session import materialize
from carelake.sources.raw import one_per_key, read_raw, spread

# One patient's events are numbered in parts of a day, since a placeholder patient may hold a large share of them.
PART_DAYS = 1


def layout_b_tests(spark: SparkSession, root: str) -> DataFrame:
    """Layout-B tests with parsed times; repeated deliveries count once."""
    rows = one_per_key(read_raw(spark, root, "lab_results_b"), ["source_file", "lab_result_id"])
    times = {"sample_time": iso_timestamp(F.col("collected_time")), "completed_time": iso_timestamp(F.col("completed_time"))}
    return rows.withColumns(times)


def numbered_events(events: DataFrame) -> DataFrame:
    """Number each patient's events in time order, with the hours since the one before."""
    order = ["event_time", "event_type", "event_id", "source_file"]
    events = materialize(events.where("patient_id is not null and event_time is not null").withColumn("part", time_bucket(F.col("event_time"), PART_DAYS)))
    counted = running_sum(events.withColumn("one", F.lit(1)), "patient_id", "part", order, "one", "event_no")
    known = running_prior_max(counted, "patient_id", "part", order, "event_time", "before")
    return known.select("patient_id", F.col("event_no").cast("long").alias("event_no"), *order, hours_between(F.col("before"), F.col("event_time")).alias("hours_since_previous"))


def patient_timeline(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One time-ordered log per patient of admissions, discharges and lab samples of both layouts."""
    stays = A.stays(spark, root, as_of)
    tests = L.current_tests_from(spread(read_raw(spark, root, "lab_results_a")))

    def events(rows: DataFrame, kind: str, time: Column, key: str, source: Column | None = None) -> DataFrame:
        source = F.lit(None).cast("string") if source is None else source
        return rows.select("patient_id", time.alias("event_time"), F.lit(kind).alias("event_type"), F.col(key).alias("event_id"), source.alias("source_file"))

    found = events(stays, "ADMISSION", F.col("admission_time"), "admission_id")
    found = found.unionByName(events(stays, "DISCHARGE", F.col("discharge_time"), "admission_id"))
    found = found.unionByName(events(tests, "LAB_A", iso_timestamp(F.col("sample_time")), "test_id"))
    found = found.unionByName(events(layout_b_tests(spark, root), "LAB_B", F.col("sample_time"), "lab_result_id", F.col("source_file")))
    out = numbered_events(found)
    return out.select("patient_id", "event_no", "event_time", "event_type", "event_id", "source_file", "hours_since_previous")


def diagnostic_waiting_times(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hours from each admission to its first lab sample and first lab result; a stay without tests waits for ever (null).

    Tests belong to a stay by its id alone, whatever patient they name. Samples taken before the admission don't count.
    """
    stays = A.stays(spark, root, as_of).where("admission_time is not null").select("admission_id", "ward_id", "triage_level", "admission_time")
    tests = layout_b_tests(spark, root).where("admission_id is not null and sample_time is not null").select("admission_id", "sample_time", "completed_time")
    later = tests.join(stays.select("admission_id", "admission_time"), "admission_id").where("sample_time >= admission_time")
    result = F.min(F.when(F.col("completed_time") >= F.col("sample_time"), F.col("completed_time")))
    waits = later.groupBy("admission_id").agg(F.count(F.lit(1)).alias("tests"), F.min("sample_time").alias("first_sample_time"), result.alias("first_result"))
    return stays.join(waits, "admission_id", "left").select(
        "admission_id",
        "ward_id",
        "triage_level",
        F.coalesce("tests", F.lit(0)).cast("long").alias("tests"),
        "first_sample_time",
        hours_between(F.col("admission_time"), F.col("first_sample_time")).alias("hours_to_first_sample"),
        hours_between(F.col("admission_time"), F.col("first_result")).alias("hours_to_first_result"),
    )


_STAYS = f"(SELECT DISTINCT * FROM ({G.GOLD_FACT_ADMISSIONS_SQL}) f)"
_TESTS_B = f"""(SELECT source_file, lab_result_id, any_value(patient_id) AS patient_id, any_value(admission_id) AS admission_id,
  any_value({iso_ts_sql('collected_time')}) AS s, any_value({iso_ts_sql('completed_time')}) AS c FROM lab_results_b GROUP BY source_file, lab_result_id)"""

PATIENT_TIMELINE_SQL = f"""
WITH e AS (
  SELECT patient_id, admission_time AS t, 'ADMISSION' AS kind, admission_id AS id, NULL AS source_file FROM {_STAYS} a
  UNION ALL SELECT patient_id, discharge_time, 'DISCHARGE', admission_id, NULL FROM {_STAYS} d
  UNION ALL SELECT patient_id, {iso_ts_sql('sample_time')}, 'LAB_A', test_id, NULL FROM ({L.LAB_RESULTS_UPSERT_SQL}) u
  UNION ALL SELECT patient_id, s, 'LAB_B', lab_result_id, source_file FROM {_TESTS_B} b)
SELECT patient_id, row_number() OVER w AS event_no, t AS event_time, kind AS event_type, id AS event_id, source_file,
       {hours_sql('lag(t) OVER w', 't')} AS hours_since_previous
FROM e WHERE patient_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY patient_id ORDER BY t, kind, id, source_file)
"""

DIAGNOSTIC_WAITING_TIMES_SQL = f"""
SELECT a.admission_id, any_value(a.ward_id) AS ward_id, any_value(triage_level) AS triage_level, count(b.s) AS tests, min(b.s) AS first_sample_time,
       {hours_sql('any_value(admission_time)', 'min(b.s)')} AS hours_to_first_sample,
       {hours_sql('any_value(admission_time)', 'min(b.c) FILTER (WHERE b.c >= b.s)')} AS hours_to_first_result
FROM {_STAYS} a LEFT JOIN {_TESTS_B} b ON b.admission_id = a.admission_id AND b.s >= a.admission_time
WHERE admission_time IS NOT NULL GROUP BY a.admission_id
"""

REFERENCE_SQL = {"patient_timeline": PATIENT_TIMELINE_SQL, "diagnostic_waiting_times": DIAGNOSTIC_WAITING_TIMES_SQL}
