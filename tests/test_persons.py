"""Master records, contacts and research data on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carelake.plans import admissions, gold, persons
from carelake.plans.lake import read_gold
from carelake.sources.raw import one_per_key

T0 = dt.datetime(2025, 3, 1)


def test_master_record_takes_the_first_usable_values(spark):
    born = dt.date(1980, 1, 2)
    rows = [(9, "ANA", "LEE", born, "F", "555", 4), (4, "Ana", "Lee", born, "OTHER", " ", 4), (7, "ana", "lee", born, "M", None, 4), (5, None, None, None, "OTHER", None, 5)]
    people = spark.createDataFrame(rows, "patient_id long, first_name string, last_name string, date_of_birth date, gender string, contact_number string, cluster_id long")
    got = {tuple(map(str, r)) for r in persons.master_records(people).collect()}
    assert got == {("4", "[4, 7, 9]", "Ana", "Lee", "1980-01-02", "M", "555"), ("5", "[5]", "None", "None", "None", "OTHER", "None")}
    fact = spark.createDataFrame([(9, 1), (4, 2), (None, 3), (88, 4)], "patient_id long, n int")
    assert sorted((r.n, r.patient_id) for r in persons.with_master_ids(fact, people).collect()) == [(1, 4), (2, 4), (3, None), (4, 88)]


def test_master_index_keeps_every_row_of_the_facts(spark, sf001, scratch):
    index = persons.patient_master_index(spark, sf001, lake_root=scratch).collect()
    known = {i for r in index for i in r.merged_ids}
    stays = admissions.stays(spark, sf001).select("patient_id").collect()
    assert sum(r.stays for r in index) == sum(r.patient_id in known for r in stays)
    assert read_gold(spark, scratch, "person_fact_admissions").count() == gold.gold_fact_admissions(spark, sf001).count()
    assert read_gold(spark, scratch, "person_fact_lab_turnaround").count() == gold.gold_fact_lab_turnaround(spark, sf001).count()


def test_larger_tables_are_deduplicated_in_more_parts(spark, scratch):
    lines = spark.range(4000).selectExpr("concat('file', id % 7) AS source_file", "id % 1000 AS lab_result_id")
    lines.repartition(2).write.parquet(f"{scratch}/small")
    lines.repartition(20).write.parquet(f"{scratch}/large")
    small, large = (one_per_key(spark.read.parquet(f"{scratch}/{n}"), ["source_file", "lab_result_id"]) for n in ("small", "large"))
    assert small.count() == large.count() == lines.distinct().count()
    assert large.rdd.getNumPartitions() > small.rdd.getNumPartitions()


def test_contacts_match_all_pairs(spark):
    rng = random.Random(3)
    hour = lambda n: T0 + dt.timedelta(hours=n)
    stays = []
    for i in range(150):
        start = rng.randrange(900)
        stays.append((i, rng.choice([None, 0, 0, *range(1, 30)]), rng.choice([None, 1, 2]), hour(start), hour(start + rng.randint(1, 500))))
    tests = [(i, rng.choice([None, 0, *range(1, 30)]), rng.choice([None, *[hour(rng.randrange(1200)) for _ in range(9)]])) for i in range(40)]
    # Touching intervals share only an instant.
    stays += [(900, 70, 3, hour(0), hour(24)), (901, 71, 3, hour(24), hour(48)), (902, 72, 3, hour(23), hour(30))]
    tests.append((900, 70, hour(0)))
    week, expected = dt.timedelta(days=7), {}
    for test, patient, at in tests:
        for _, who, ward, start, end in stays:
            if patient is None or at is None or ward is None or who != patient or not start <= at < end:
                continue
            for stay, other, place, s, e in stays:
                first, last = max(s, start, at - week), min(e, end, at + week)
                if place == ward and other != patient and first < last:
                    found = expected.setdefault(stay, [set(), first, last])
                    found[0].add(test)
                    found[1:] = [min(found[1], first), max(found[2], last)]
    occupied = spark.createDataFrame(stays, "admission_id long, patient_id long, ward_id long, start timestamp_ntz, end timestamp_ntz")
    positive = spark.createDataFrame(tests, "test_id long, patient_id long, sample_time timestamp_ntz")
    got = {r.admission_id: (r.positive_tests, r.first_contact_time, r.last_contact_time) for r in persons.contacts(occupied, positive).collect()}
    assert got == {k: (len(t), first, last) for k, (t, first, last) in expected.items()} and 902 in got and 901 not in got


def test_research_data_hides_identities(spark, sf001, scratch):
    released = persons.research_extract(spark, sf001, secret="made up", lake_root=scratch).cache()
    stays = admissions.stays(spark, sf001).cache()
    assert released.count() == stays.count()
    assert released.agg(F.count_distinct("pseudonym")).first()[0] == stays.agg(F.count_distinct("patient_id")).first()[0]
    groups = released.where("gender <> 'SUPPRESSED'").groupBy(*persons.TRAITS).agg(F.count_distinct("pseudonym").alias("n"))
    assert groups.where("n < 5").isEmpty()
    moved = persons.disguised(stays.withColumn("before", F.col("admission_time")), "made up", "admission_id", ["admission_time"]).where("before is not null")
    shifts = moved.select("patient_id", "pseudonym", F.timestamp_diff("SECOND", "admission_time", "before").alias("s")).collect()
    assert all(r.s % 86400 == 0 and 1 <= r.s // 86400 <= 365 for r in shifts)
    by_patient: dict = {}
    for r in shifts:
        assert (r.pseudonym is None) == (r.patient_id is None)
        if r.patient_id is not None:
            assert by_patient.setdefault(r.patient_id, (r.pseudonym, r.s)) == (r.pseudonym, r.s)
    assert "patient_id" not in read_gold(spark, scratch, "research_lab_turnaround").columns


def test_contacts_are_counted_without_a_list_of_pairs(spark):
    day = T0 + dt.timedelta(days=1)
    stays = spark.range(400).selectExpr("id AS admission_id", "id AS patient_id", "1L AS ward_id").withColumns({"start": F.lit(T0).cast("timestamp_ntz"), "end": F.lit(day).cast("timestamp_ntz")})
    positive = stays.select(F.col("admission_id").alias("test_id"), "patient_id", F.col("start").alias("sample_time"))
    found = persons.contacts(stays, positive)
    assert {(r.positive_tests, r.last_contact_time) for r in found.collect()} == {(399, day)}
    # A distinct count over stays and tests would have to shuffle and sort every pair.
    assert "distinct test_id" not in found._jdf.queryExecution().toString()
