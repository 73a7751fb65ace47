"""Job behaviours without a SQL statement: feed shapes, merges, reruns, restarts, error bounds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carelake.plans import labs, refresh
from carelake.sources import feed, landing
from carelake.sources.raw import RAW_SCHEMAS, read_raw
from carelake.streaming import labs as stream_labs

T = dt.datetime(2025, 12, 7, 21, 8, 2, tzinfo=dt.timezone.utc)


def test_feed_unwrap_body_shapes(spark):
    # Made-up API responses covering every body shape the feed can return.
    bodies = [
        (1, 200, '{"drugs": [{"drug_id": 10, "current_stock": 5, "threshold": 3}, {"drug_id": 11, "current_stock": "644"}]}'),
        (2, 200, '[{"drug_id": 12, "current_stock": 12.5}, {"drug_id": 12, "current_stock": 7}]'),
        (3, 200, '{"drug_id": 13, "current_stock": null, "extra": true}'),
        (4, 200, "[]"),
        (5, 200, '{"drugs": [], "meta": {"page": 3}}'),
        (6, 200, '{"drugs": [{"drug_id": 14'),
        (7, 404, '{"error": "not found"}'),
        (1, 200, '{"drugs": [{"drug_id": 10, "current_stock": 5, "threshold": 3}, {"drug_id": 11, "current_stock": "644"}]}'),
    ]
    rows = [(i, "https://example.invalid/api", T, s, b) for i, s, b in bodies]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["pharmacy_feed"])
    items = {(r["fetch_id"], r["item_index"]): (r["drug_id"], r["current_stock"], r["threshold"]) for r in feed.unwrap_feed(df).collect()}
    assert items == {
        (1, 0): (10, 5, 3),
        (1, 1): (11, 644, None),
        (2, 0): (12, None, None),
        (2, 1): (12, 7, None),
        (3, 0): (13, None, None),
    }
    rejects = {r["fetch_id"]: r["reject_reason"] for r in feed.rejected_fetches(df).collect()}
    assert rejects == {6: "malformed", 7: "status"}
    assert {r["snapshot_date"] for r in feed.unwrap_feed(df).collect()} == {dt.date(2025, 12, 7)}


def test_landing_rerun_replaces_only_its_dates(spark, scratch):
    schema = RAW_SCHEMAS["wards"]
    d1, d2 = dt.date(2025, 12, 30), dt.date(2025, 12, 31)
    first = spark.createDataFrame([(1, "A", "10", d1, "w1.csv", 1), (2, "B", "5", d2, "w2.csv", 1)], schema)
    landing.land_relational_extract_from({"wards": first}, scratch)
    again = spark.createDataFrame([(3, "C", "7", d2, "w2.csv", 1), (4, "D", "8", d2, "w2.csv", 2)], schema)
    report = landing.land_relational_extract_from({"wards": again, "patients": None}, scratch)
    assert [tuple(r) for r in report.collect()] == [("wards", d2, 2)]
    landed = spark.read.parquet(os.path.join(scratch, "bronze", "wards", "parquet"))
    assert sorted((r["ward_id"], r["snapshot_date"]) for r in landed.collect()) == [(1, d1), (3, d2), (4, d2)]
    empty = spark.createDataFrame([], schema)
    assert landing.land_relational_extract_from({"wards": empty}, scratch) is None
    assert spark.read.parquet(os.path.join(scratch, "bronze", "wards", "parquet")).count() == 3


def test_approximate_queries_within_their_bounds(spark, sf01):
    from carelake.plans import gold

    fact = gold.gold_fact_lab_turnaround(spark, sf01).where("turnaround_hours >= 0")
    values = {}
    for r in fact.select("test_type", "turnaround_hours").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in labs.lab_turnaround_quantiles(spark, sf01).collect():
        v = sorted(values[r["test_type"]])
        n = len(v)
        assert r["n"] == n

        def lower(q):
            k = max(1, -(-int(round(q * n * 1e9)) // int(1e9)))
            return v[min(max(k, 1), n) - 1]

        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert lower(max(q - 0.01, 0)) <= got <= lower(min(q + 0.01, 1))
    exact = {
        (r[0], r[1]): r[2]
        for r in gold.gold_fact_lab_turnaround(spark, sf01)
        .where("patient_id IS NOT NULL AND sample_date IS NOT NULL")
        .groupBy(F.trunc("sample_date", "month"), "test_type")
        .agg(F.count_distinct("patient_id"))
        .collect()
    }
    est = {(r[0], r[1]): r[2] for r in labs.distinct_patients_tested_approx(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_audit_sample_counts_and_membership(spark, sf01):
    a = labs.lab_audit_sample(spark, sf01, seed=1)
    b = labs.lab_audit_sample(spark, sf01, seed=1)
    c = labs.lab_audit_sample(spark, sf01, seed=2)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert rows_a != sorted(tuple(r) for r in c.collect())
    assert all(r["count"] <= 50 for r in a.groupBy("test_type").count().collect())
    # Layout A and B files may share a name, so (file, line) alone need not be unique;
    # every sampled row must still be a line of the input.
    from carelake.functions import classify as C
    from carelake.plans import silver

    lines = silver.silver_lab_results(spark, sf01).select(
        C.test_type(F.col("test_name")).alias("test_type"),
        "source_file",
        F.coalesce(F.col("line_no").cast("long"), F.col("lab_result_id")).alias("line_ref"),
        "patient_id",
        C.turnaround_category(F.col("turnaround_hours")).alias("turnaround_category"),
    )
    assert a.exceptAll(lines).count() == 0


def test_lab_stream_restart_loses_and_repeats_nothing(spark, sf001, scratch):
    a = read_raw(spark, sf001, "lab_results_a")
    b = read_raw(spark, sf001, "lab_results_b")
    files_a = sorted(r[0] for r in a.select("source_file").distinct().collect())
    half = files_a[: len(files_a) // 2]
    drops_a, drops_b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    a.where(F.col("source_file").isin(half)).write.partitionBy("source_file").parquet(drops_a)
    b.write.partitionBy("source_file").parquet(drops_b)
    out, ckpt = os.path.join(scratch, "silver"), os.path.join(scratch, "ckpt")
    stream_labs.lab_drops_stream(spark, drops_a, drops_b, out, ckpt)
    a.where(~F.col("source_file").isin(half)).write.mode("append").partitionBy("source_file").parquet(drops_a)
    got = stream_labs.lab_drops_stream(spark, drops_a, drops_b, out, ckpt)
    from carelake.plans import silver

    want = silver.silver_lab_results(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_turnaround_stream_splits_its_state_into_few_parts(spark, sf001, scratch):
    for layout in ("a", "b"):
        read_raw(spark, sf001, f"lab_results_{layout}").write.parquet(f"{scratch}/{layout}")
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        stream_labs.lab_turnaround_stream_daily(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/result", f"{scratch}/checkpoint")
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, usual)
    parts = [name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == stream_labs.DAILY_PARTS


def test_daily_refresh_rerun_is_identical(spark, sf001, scratch):
    first = sorted(tuple(r) for r in refresh.daily_refresh(spark, sf001, lake_root=scratch).collect())
    second = sorted(tuple(r) for r in refresh.daily_refresh(spark, sf001, lake_root=scratch).collect())
    assert first == second
    assert {r[0] for r in first} == {"bronze", "silver", "gold", "warehouse"}


def test_patients_accept_a_date_of_birth_column(spark):
    from carelake.plans import silver

    # A patient made up for the test.
    rows = [(1, " ann ", "o'neil", "f", dt.date(1980, 5, 1), "0123", dt.date(2025, 12, 31), "p.csv", 1)]
    schema = (
        "patient_id long, first_name string, last_name string, gender string, date_of_birth date, "
        "contact_number string, snapshot_date date, source_file string, line_no int"
    )
    r = silver.clean_patients(spark.createDataFrame(rows, schema)).first()
    assert (r["first_name"], r["last_name"], r["gender"], r["date_of_birth"], r["age"]) == (
        "Ann", "O'Neil", "F", dt.date(1980, 5, 1), 45
    )


def test_format_dispatched_round_trip(spark, scratch):
    from carelake.sources.files import read_table, write_table

    df = spark.createDataFrame([(1, "a,b", "line\nbreak"), (2, None, "x")], "id long, s string, t string")
    for fmt in ("parquet", "csv", "json"):
        path = os.path.join(scratch, f"t.{fmt}")
        write_table(df, path, fmt)
        back = read_table(spark, path, schema=df.schema)
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_drops_are_read_by_header_name(spark, scratch):
    from carelake.sources.csv_drops import read_csv_by_header

    root = os.path.join(scratch, "drops")
    os.makedirs(os.path.join(root, "2025-11-02"))
    files = {
        "lab_results_2025-11-01.csv": "test_id,patient_id,result\n1,10,Normal\n2,11,\"a, b\"\n",
        "2025-11-02/lab_results_2025-11-02.csv": "result,test_id,patient_id\nHigh,3,12\n",
        "lab_results_b_2025-11-01.csv": "lab_result_id,patient_id,result_value\n1,13,7.5\n",
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w") as f:
            f.write(text)
    df = read_csv_by_header(spark, root)
    assert set(df.columns) == {"test_id", "patient_id", "result", "lab_result_id", "result_value", "source_file", "line_no"}
    got = sorted(
        (r["source_file"], r["test_id"], r["patient_id"], r["result"], r["lab_result_id"], r["result_value"]) for r in df.collect()
    )
    assert got == [
        ("lab_results_2025-11-01.csv", "1", "10", "Normal", None, None),
        ("lab_results_2025-11-01.csv", "2", "11", "a, b", None, None),
        ("lab_results_2025-11-02.csv", "3", "12", "High", None, None),
        ("lab_results_b_2025-11-01.csv", None, "13", None, "1", "7.5"),
    ]


def test_silver_labs_from_csv_drops_equal_the_same_rows_from_tables(spark, sf001, scratch):
    from carelake.plans import silver

    a = read_raw(spark, sf001, "lab_results_a").where(F.col("source_file") < "lab_results_2024-03")
    b = read_raw(spark, sf001, "lab_results_b").where(F.col("source_file") < "lab_results_2024-03")
    root = os.path.join(scratch, "csv")
    written = {}
    for name, df in (("a", a), ("b", b)):
        # One CSV per landed file, header first, as the drops arrive.
        written[name] = sorted(r[0] for r in df.select("source_file").distinct().collect())[:6]
        for f in written[name]:
            part = df.where(F.col("source_file") == f).drop("source_file")
            if "line_no" in part.columns:
                part = part.orderBy("line_no").drop("line_no")
            pdf = part.toPandas()
            os.makedirs(os.path.join(root, name), exist_ok=True)
            pdf.to_csv(os.path.join(root, name, f), index=False)
    got = silver.silver_lab_results_from_drops(spark, root)
    want = silver.clean_lab_results(
        silver.union_lab_layouts(a.where(F.col("source_file").isin(written["a"])), b.where(F.col("source_file").isin(written["b"])))
    )
    cols = ["test_id", "lab_result_id", "patient_id", "test_name", "result", "sample_time", "completed_time", "source_file"]
    assert got.count() == want.count() > 0
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_fetch_endpoints_then_unwrap(spark, scratch):
    from carelake.sources import feed as feed_mod

    # Made-up API responses stored as local files and fetched through file:// URLs.
    ok = os.path.join(scratch, "page1.json")
    with open(ok, "w") as f:
        f.write('{"drugs": [{"drug_id": 1, "current_stock": 9, "threshold": 4}]}')
    bad = os.path.join(scratch, "page2.json")
    with open(bad, "w") as f:
        f.write('{"drugs": [')
    urls = [f"file://{ok}", f"file://{bad}", f"file://{os.path.join(scratch, 'missing.json')}"]
    fetched = feed_mod.fetch_endpoints(spark.createDataFrame([(u,) for u in urls], "endpoint string")).cache()
    status = {r["endpoint"]: r["http_status"] for r in fetched.collect()}
    assert status == {urls[0]: 200, urls[1]: 200, urls[2]: 0}
    items = feed_mod.unwrap_feed(fetched).collect()
    assert [(r["drug_id"], r["current_stock"], r["threshold"]) for r in items] == [(1, 9, 4)]
    reasons = sorted(r["reject_reason"] for r in feed_mod.rejected_fetches(fetched).collect())
    assert reasons == ["malformed", "status"]
