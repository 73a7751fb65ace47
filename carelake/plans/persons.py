"""Patients as persons: one master record for all ids of a person, who met whom, and data for research."""

from __future__ import annotations

import secrets

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.text import strip
from carelake.plans import admissions as A
from carelake.plans import gold as G
from carelake.plans import labs as L
from carelake.plans import patients as P
from carelake.plans import silver as S
from carelake.plans.lake import publish_gold
from carelake.session import materialize, work_dir
from carelake.sources.raw import one_per_key, read_raw, spread

CONTACT_DAYS = 7
DAY = 86_400_000_000
PAIRS_AT_ONCE = 1_000_000
SMALLEST_GROUP = 5
TRAITS = ["gender", "age_group", "ward_type"]


# --- one record per person -------------------------------------------------------------------


def master_records(people: DataFrame) -> DataFrame:
    """Merge cleaned patients with a ``cluster_id`` into one row per cluster.

    Names and birth date are those of the smallest id; gender and contact number come from
    the first id that has a usable one.
    """
    known_gender = F.when(F.col("gender").isin("M", "F"), F.struct("patient_id", "gender"))
    reachable = F.when(strip(F.col("contact_number")) != "", F.struct("patient_id", "contact_number"))
    merged = people.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("patient_id")).alias("merged_ids"),
        F.min(F.struct("patient_id", "first_name", "last_name", "date_of_birth")).alias("own"),
        F.min(known_gender).alias("gender"),
        F.min(reachable).alias("contact"),
    )
    return merged.select(
        F.col("cluster_id").alias("master_patient_id"),
        "merged_ids",
        "own.first_name",
        "own.last_name",
        "own.date_of_birth",
        F.coalesce("gender.gender", F.lit("OTHER")).alias("gender"),
        "contact.contact_number",
    )


def with_master_ids(fact: DataFrame, ids: DataFrame) -> DataFrame:
    """The fact with merged patient ids replaced by their master's; all other rows stay as they are."""
    merged = ids.where("patient_id <> cluster_id").select("patient_id", "cluster_id")
    return fact.join(merged, "patient_id", "left").withColumn("patient_id", F.coalesce("cluster_id", "patient_id")).select(*fact.columns)


def patient_master_index(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """One record per person with the stays and lab tests of all their ids.

    The admissions and lab facts are published with master ids beside it.
    """
    lake_root = lake_root or work_dir(spark, "lake")
    patients = S.silver_patients(spark, root, as_of, report=False).where("patient_id is not null")
    people = materialize(patients.join(P.linked_ids(patients), "patient_id"))
    admissions = G.gold_fact_admissions(spark, root, as_of)
    publish_gold(with_master_ids(admissions, people), lake_root, "person_fact_admissions")
    publish_gold(with_master_ids(G.gold_fact_lab_turnaround(spark, root, as_of), people), lake_root, "person_fact_lab_turnaround")

    # Counted per id first, so a placeholder id with many rows joins as one row.
    stays = A.stays_from(admissions).groupBy("patient_id").agg(F.count(F.lit(1)).alias("stays"), F.max("admission_time").alias("last_time"))
    second = one_per_key(read_raw(spark, root, "lab_results_b"), ["source_file", "lab_result_id"])
    tests = L.current_tests_from(spread(read_raw(spark, root, "lab_results_a"))).select("patient_id").unionByName(second.select("patient_id"))
    tests = tests.groupBy("patient_id").agg(F.count(F.lit(1)).alias("tests"))
    activity = people.select("patient_id", F.col("cluster_id").alias("master_patient_id")).join(stays, "patient_id", "left").join(tests, "patient_id", "left")
    totals = activity.groupBy("master_patient_id").agg(
        F.coalesce(F.sum("stays"), F.lit(0)).alias("stays"), F.coalesce(F.sum("tests"), F.lit(0)).alias("lab_tests"), F.max("last_time").alias("last_admission_time")
    )
    return master_records(people).join(totals, "master_patient_id")


# --- infection control -----------------------------------------------------------------------


def by_day(intervals: DataFrame) -> DataFrame:
    """Repeat each interval ``start`` to ``end`` for every day it touches."""
    return intervals.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))


def micros(time: str) -> Column:
    """Microseconds since 1970, which hold any timestamp exactly."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def _contacts_of_day(place: tuple, stays: pd.DataFrame, exposed: pd.DataFrame) -> pd.DataFrame:
    """The contacts that begin on one day in one ward: per stay their number, first start and last end."""
    columns = ["admission_id", "tests", "first", "last"]
    begin, end, source = (exposed[c].to_numpy() for c in ("from", "to", "source_id"))
    found = []
    step = max(1, PAIRS_AT_ONCE // max(1, len(exposed)))
    for at in range(0, len(stays) if len(exposed) else 0, step):
        part = stays.iloc[at : at + step]
        start, stop, patient, known = (part[c].to_numpy()[:, None] for c in ("start", "end", "patient_id", "known"))
        first, last = np.maximum(start, begin), np.minimum(stop, end)
        meets = (first < last) & (first >= place[1]) & ~(known & (patient == source))
        tests = meets.sum(axis=1)
        earliest = np.where(meets, first, np.iinfo(np.int64).max).min(axis=1)
        latest = np.where(meets, last, np.iinfo(np.int64).min).max(axis=1)
        found.append(pd.DataFrame(dict(zip(columns, (part["admission_id"], tests, earliest, latest))))[tests > 0])
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def contacts(occupied: DataFrame, positive: DataFrame, days: int = CONTACT_DAYS) -> DataFrame:
    """Stays that shared a ward with another patient around that patient's positive test.

    ``occupied`` holds stays as intervals, ``positive`` the ``test_id``, ``patient_id`` and
    ``sample_time`` of tests, a row per test. Both meet by ward and day, so neither a busy ward nor a
    placeholder patient with many stays gathers in one task. A pair counts on the first day it
    shares. Pairs are counted where they meet and never written, as their number grows much
    faster than that of the stays.
    """
    occupied = materialize(by_day(occupied.where("ward_id is not null")))
    tests = positive.where("patient_id is not null").withColumn("day", F.to_date("sample_time"))
    near = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    # All stays that a test belongs to hold its sample time, so those in one ward expose it without a gap.
    exposed = tests.join(occupied, ["patient_id", "day"]).where("start <= sample_time and sample_time < end")
    exposed = exposed.groupBy("test_id", F.col("patient_id").alias("source_id"), "ward_id").agg(
        F.min(F.greatest("start", F.col("sample_time") - near)).alias("start"), F.max(F.least("end", F.col("sample_time") + near)).alias("end")
    )
    midnight = F.unix_date("day").cast("long") * DAY
    risks = by_day(exposed).select(F.col("ward_id").alias("place"), midnight.alias("date"), "source_id", micros("start").alias("from"), micros("end").alias("to"))
    known = F.col("patient_id").isNotNull().alias("known")
    present = occupied.select(
        "ward_id", midnight.alias("midnight"), "admission_id", F.coalesce("patient_id", F.lit(0)).alias("patient_id"), known, micros("start").alias("start"), micros("end").alias("end")
    )
    met = present.groupBy("ward_id", "midnight").cogroup(risks.groupBy("place", "date")).applyInPandas(_contacts_of_day, "admission_id long, tests long, first long, last long")
    totals = met.groupBy("admission_id").agg(F.sum("tests").alias("positive_tests"), F.min("first").alias("first"), F.max("last").alias("last"))
    time = lambda c: F.timestamp_add("MICROSECOND", F.col(c), F.lit("1970-01-01").cast("timestamp_ntz"))
    return totals.select("admission_id", "positive_tests", time("first").alias("first_contact_time"), time("last").alias("last_contact_time"))


def infection_contacts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = CONTACT_DAYS) -> DataFrame:
    """Every stay exposed to a patient who tested positive within ``days`` of the shared time."""
    stays = materialize(A.stays(spark, root, as_of))
    tests = L.parsed_current_tests(spark, root).where(F.lower(strip(F.col("result"))) == "positive")
    found = contacts(A.occupancy(stays, as_of), tests.select("test_id", "patient_id", F.col("sample_ts").alias("sample_time")), days)
    known = stays.select("admission_id", "patient_id", "ward_id", F.col("discharge_time").isNull().alias("is_active"))
    return found.join(known, "admission_id").select("admission_id", "patient_id", "ward_id", *found.columns[1:], "is_active")


# --- research --------------------------------------------------------------------------------


def keyed_hash(secret: str, text: Column) -> Column:
    """A hash that nobody can compute, or check guesses against, without the secret."""
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), text), 256)), 256)


def disguised(rows: DataFrame, secret: str, row_id: str, times: list[str]) -> DataFrame:
    """Add a ``pseudonym`` and move ``times`` back by 1 to 365 days, alike for all rows of a patient.

    Rows without a patient have no pseudonym and a shift of their own.
    """
    owner = F.coalesce(F.concat(F.lit("patient:"), F.col("patient_id")), F.concat(F.lit("row:"), F.col(row_id)), F.lit("none"))
    days = F.conv(F.substring(keyed_hash(secret, F.concat(F.lit("shift:"), owner)), 1, 12), 16, 10).cast("long") % 365 + 1
    moved = {c: F.col(c) - F.make_dt_interval(days.cast("int")) for c in times}
    return rows.withColumns({"pseudonym": keyed_hash(secret, F.concat(F.lit("name:"), F.col("patient_id").cast("string"))), **moved})


def suppress_rare(rows: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Hide the personal traits of rows whose combination fewer than ``k`` patients share."""
    groups = rows.select(*TRAITS, "patient_id").distinct().groupBy(*TRAITS).agg((F.count("patient_id") < k).alias("rare"))
    hidden = {c: F.when(F.col("rare"), "SUPPRESSED").otherwise(F.col(c)) for c in TRAITS}
    return rows.join(groups, TRAITS).withColumns(hidden).drop("rare")


def research_extract(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, secret: str | None = None, k: int = SMALLEST_GROUP, lake_root: str | None = None
) -> DataFrame:
    """Publish stays and lab turnaround without identities, and return the stays.

    Keep the ``secret`` to get the same pseudonyms again; without one, a new random secret
    is used and forgotten. Of lab tests only categories and times are released, no free text.
    """
    secret, lake_root = secret or secrets.token_hex(32), lake_root or work_dir(spark, "lake")
    people = G.gold_dim_patient(spark, root, as_of).where("patient_id is not null").select("patient_id", "gender", "age_group")
    wards = G.gold_dim_ward(spark, root, as_of).select("ward_id", "ward_type")
    stays = A.stays(spark, root, as_of).join(people, "patient_id", "left").join(wards, "ward_id", "left")
    stays = stays.fillna({"gender": "UNKNOWN", "age_group": "UNKNOWN", "ward_type": "UNASSIGNED"})
    released = disguised(suppress_rare(materialize(stays), k), secret, "admission_id", ["admission_time", "discharge_time"])
    labs = disguised(G.gold_fact_lab_turnaround(spark, root, as_of), secret, "test_id", ["sample_time", "completed_time"])
    labs = labs.select("pseudonym", "test_type", "result_category", "sample_time", "completed_time", "turnaround_hours", "turnaround_category", "is_pending")
    publish_gold(labs, lake_root, "research_lab_turnaround")
    columns = ["pseudonym", *TRAITS, "triage_level", "admission_time", "discharge_time", "length_of_stay_hours"]
    return publish_gold(released.select(*columns), lake_root, "research_stays")
