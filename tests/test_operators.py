"""Custom operators against brute-force Python versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carelake.operators.dedup import keep_first
from carelake.operators.intervals import daily_peak, midnight_counts, monthly_overlap_hours
from carelake.operators.merge import latest_per_key, merge_by_key
from carelake.operators.scans import next_within, running_prior_max, running_sum, time_bucket
from carelake.operators.sequence import sequence_ids
from carelake.operators.topk import top_k

T0 = dt.datetime(2024, 1, 1)


def _intervals(seed=7, n=60, groups=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20), minutes=rnd.choice([0, 0, 17]))
        end = start + dt.timedelta(hours=rnd.choice([0, 1, 5, 24, 30, 100, 300]))
        rows.append((i, rnd.randint(1, groups), start, end))
    # Odd rows: an interval ending exactly when another starts, and one at midnight.
    rows.append((900, 1, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)))
    rows.append((901, 1, dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 4, 5)))
    return rows


def test_daily_peak_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "id long, g long, s timestamp_ntz, e timestamp_ntz")
    got = {(r["day"], r["g"]): r["peak"] for r in daily_peak(df, "g", "s", "e").collect()}
    want = {}
    for _, g, s, e in rows:
        if e <= s:
            continue
        d = s.date()
        while dt.datetime.combine(d, dt.time()) < e:
            lo = max(s, dt.datetime.combine(d, dt.time()))
            hi = min(e, dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
            if lo < hi:
                want.setdefault((d, g), [])
            d += dt.timedelta(days=1)
    for (d, g) in want:
        d0 = dt.datetime.combine(d, dt.time())
        instants = {d0} | {s for _, gg, s, e in rows if gg == g and d0 <= s < d0 + dt.timedelta(days=1)}
        want[(d, g)] = max(sum(1 for _, gg, s, e in rows if gg == g and s <= t < e) for t in instants)
    assert got == want


def test_midnight_counts_and_monthly_overlap(spark):
    rows = _intervals(seed=3)
    df = spark.createDataFrame(rows, "id long, g long, s timestamp_ntz, e timestamp_ntz")
    cap = dt.datetime(2024, 1, 15, 6)
    got = {(r["census_date"], r["g"]): r["present"] for r in midnight_counts(df, "g", "s", "e", F.lit(cap)).collect()}
    want = {}
    for d in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)):
        m = dt.datetime.combine(d, dt.time())
        if m > cap:
            break
        for g in {r[1] for r in rows}:
            n = sum(1 for _, gg, s, e in rows if gg == g and s <= m < e)
            if n:
                want[(d, g)] = n
    assert got == want
    hours = {(r["month_start"], r["g"]): r["overlap_hours"] for r in monthly_overlap_hours(df, "g", "s", "e").collect()}
    total = sum((e - s).total_seconds() / 3600 for _, _, s, e in rows if e > s)
    assert abs(sum(hours.values()) - total) < 1e-6


def test_next_within_brute_force(spark):
    rnd = random.Random(11)
    events = [(i, rnd.choice([1, 2, 2, 2]), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 120))) for i in range(80)]
    left = spark.createDataFrame([(i, k, t) for i, k, t in events], "lid long, k long, t timestamp_ntz")
    right = spark.createDataFrame([(k, t, i) for i, k, t in events], "k long, rt timestamp_ntz, rid long")
    got = {r["lid"]: (r["nx"]["id"] if r["nx"] else None) for r in next_within(left, right, "k", "t", "rt", "rid", 720, "nx").collect()}
    want = {}
    for i, k, t in events:
        cands = [(rt, j) for j, kk, rt in events if kk == k and t < rt <= t + dt.timedelta(hours=720)]
        want[i] = min(cands)[1] if cands else None
    assert got == want


def test_bucketed_scans_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 1, 1, 2]), T0 + dt.timedelta(days=rnd.randint(0, 200)), rnd.randint(0, 50)) for i in range(70)]
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v long").withColumn("b", time_bucket(F.col("t"), 30))
    pm = {r["id"]: r["pm"] for r in running_prior_max(df, "k", "b", ["t", "id"], "v", "pm").collect()}
    rs = {r["id"]: r["rs"] for r in running_sum(df, "k", "b", ["t", "id"], "v", "rs").collect()}
    for i, k, t, v in rows:
        earlier = [vv for j, kk, tt, vv in rows if kk == k and (tt, j) < (t, i)]
        assert pm[i] == (max(earlier) if earlier else None)
        assert rs[i] == sum(earlier) + v


def test_keep_first_with_null_keys_and_hot_key(spark):
    rows = [(None, "f2", 1, "x"), (None, "f1", 9, "y"), (1, "f1", 3, "a"), (1, "f1", 2, "b"), (2, "f0", 1, "c")]
    rows += [(7, f"f{i % 3}", i, f"h{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "k long, source_file string, line_no int, v string")
    got = {r["k"]: r["v"] for r in keep_first(df, ["k"], ["source_file", "line_no"]).collect()}
    assert got == {None: "y", 1: "b", 2: "c", 7: "h0"}
    assert keep_first(df, ["k"], ["source_file", "line_no"]).columns == df.columns


def test_top_k_and_latest_per_key(spark):
    rows = [(g, i, (i * 37) % 101) for g in ("a", "b") for i in range(120)] + [("c", 1, 5)]
    df = spark.createDataFrame(rows, "g string, id long, key long")
    got = top_k(df, ["g"], [F.col("key"), F.col("id")], 5, salts=8).collect()
    for g in ("a", "b", "c"):
        want = sorted([(k, i) for gg, i, k in rows if gg == g])[:5]
        assert sorted((r["key"], r["id"]) for r in got if r["g"] == g) == want
    latest = {r["g"]: r["id"] for r in latest_per_key(df, ["g"], ["key", "id"]).collect()}
    assert latest == {g: max((k, i) for gg, i, k in rows if gg == g)[1] for g in ("a", "b", "c")}


def test_merge_by_key(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    upd = spark.createDataFrame([(2, "B"), (4, "D")], "id long, v string")
    dele = spark.createDataFrame([(3,)], "id long")
    got = sorted(tuple(r) for r in merge_by_key(cur, upd, ["id"], dele).collect())
    assert got == [(1, "a"), (2, "B"), (4, "D")]


def test_sequence_ids_are_dense_and_ordered(spark):
    rows = [(k % 13, f"r{k}") for k in range(100)]
    df = spark.createDataFrame(rows, "drug_id long, v string")
    got = sequence_ids(df, ["drug_id"], "stock_id", partitions=4).orderBy("stock_id").collect()
    assert [r["stock_id"] for r in got] == list(range(1, 101))
    assert [r["drug_id"] for r in got] == sorted(k % 13 for k in range(100))


def test_interval_operators_ignore_empty_reversed_and_null_intervals(spark):
    rows = [
        (1, 1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10)),  # empty
        (2, 1, dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 1, 10)),  # reversed
        (3, 1, None, dt.datetime(2024, 1, 3)),  # no start
        (4, 1, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2)),  # ends exactly at midnight
        (5, 1, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 1)),  # starts when 4 ends
    ]
    df = spark.createDataFrame(rows, "id long, g long, s timestamp_ntz, e timestamp_ntz")
    peaks = {(r["day"], r["g"]): r["peak"] for r in daily_peak(df, "g", "s", "e").collect()}
    assert peaks == {(dt.date(2024, 1, 1), 1): 1, (dt.date(2024, 1, 2), 1): 1}
    nights = {(r["census_date"], r["g"]): r["present"] for r in midnight_counts(df, "g", "s", "e", F.lit(dt.datetime(2024, 2, 1))).collect()}
    assert nights == {(dt.date(2024, 1, 2), 1): 1}


def test_next_within_ties_nulls_and_horizon_edges(spark):
    t = dt.datetime(2024, 3, 1, 12)
    left = spark.createDataFrame([(1, 7, t), (2, None, t), (3, 8, t)], "lid long, k long, t timestamp_ntz")
    right = spark.createDataFrame(
        [
            (7, t, 100),  # same instant: not after
            (7, t + dt.timedelta(hours=5), 12),
            (7, t + dt.timedelta(hours=5), 11),  # tie on time: smallest id wins
            (None, t + dt.timedelta(hours=1), 50),
            (8, t + dt.timedelta(hours=720), 60),  # exactly at the horizon: included
            (8, t + dt.timedelta(hours=720, microseconds=1), 61),
        ],
        "k long, rt timestamp_ntz, rid long",
    )
    got = {r["lid"]: (r["nx"]["id"] if r["nx"] else None) for r in next_within(left, right, "k", "t", "rt", "rid", 720, "nx").collect()}
    assert got == {1: 11, 2: None, 3: 60}
