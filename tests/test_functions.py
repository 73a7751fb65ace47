"""Column rules on small hand-built rows, including odd ones (padding, junk, nulls, ties)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions import classify as C
from carelake.functions.numeric import clamp, half_even, safe_ratio, text_to_number
from carelake.functions.text import collapse_ws, strip, title_case
from carelake.functions.times import date_key, file_date, hours_between, iso_date, iso_timestamp, utc_instant


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_title_case(spark):
    # Names made up for the test.
    vals = ["o'neil-smith", "500MG", "ICU", " \tmary\n", "", None, "x-ray chest", "élodie dupont", "MCDONALD"]
    got = one_col(spark, vals, lambda c: title_case(strip(c)))
    assert got == ["O'Neil-Smith", "500Mg", "Icu", "Mary", "", None, "X-Ray Chest", "Élodie Dupont", "Mcdonald"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ '-1\t ", max_size=12), min_size=1, max_size=8))
def test_title_case_matches_python(spark, words):
    got = one_col(spark, words, lambda c: title_case(strip(c)))
    assert got == [w.strip().title() for w in words]


def test_collapse_ws(spark):
    assert one_col(spark, ["  Liver   Function\t", None, "MG/dL "], collapse_ws) == ["liver function", None, "mg/dl"]


def test_iso_timestamp_grammar(spark):
    vals = [
        "2025-01-02 10:11",
        "2025-01-02T10:11:12.123456",
        "2025-01-02 10:11:12Z",
        "2025-01-02T10:11:12+02:00",
        "2025-01-02",
        "02/01/2025 10:00",
        "2025-13-01 10:00:00",
        "2025-02-30 10:00:00",
        "not recorded",
        "",
        None,
    ]
    got = one_col(spark, vals, iso_timestamp)
    assert got[:5] == [
        dt.datetime(2025, 1, 2, 10, 11),
        dt.datetime(2025, 1, 2, 10, 11, 12, 123456),
        dt.datetime(2025, 1, 2, 10, 11, 12),
        dt.datetime(2025, 1, 2, 8, 11, 12),
        dt.datetime(2025, 1, 2),
    ]
    assert got[5:] == [None] * 6


def test_utc_instant_and_dates(spark):
    got = one_col(spark, ["2025-12-31T13:35:12Z", "2025-12-31T13:35:12+01:00", "2025-12-31 13:35:12", "junk"], utc_instant)
    assert [g.replace(tzinfo=None) if g else None for g in got][:3] == [
        dt.datetime(2025, 12, 31, 13, 35, 12),
        dt.datetime(2025, 12, 31, 12, 35, 12),
        dt.datetime(2025, 12, 31, 13, 35, 12),
    ]
    assert got[3] is None
    assert one_col(spark, ["2026-02-30", "2026-02-28", "12/2026", None], iso_date) == [None, dt.date(2026, 2, 28), None, None]
    assert one_col(spark, ["lab_results_2024-06-12_00.csv", "lab_results.csv", "x_2024-02-31.csv"], file_date) == [
        dt.date(2024, 6, 12),
        None,
        None,
    ]


def test_date_key_and_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 1), dt.datetime(2024, 2, 29, 4, 30))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(date_key(F.to_date("a")).alias("k"), hours_between(F.col("a"), F.col("b")).alias("h")).first()
    assert r["k"] == 20240229 and r["h"] == 3.5


@pytest.mark.parametrize("x,digits", [(1.015, 2), (0.575, 2), (2.5, 0), (49.95, 1), (0.125, 2), (186.66666, 1)])
def test_half_even_matches_numpy(spark, x, digits):
    got = one_col(spark, [x], lambda c: half_even(c, digits), "double")[0]
    assert got == float(np.round(x, digits))


def test_clamp_keeps_null_and_ratio(spark):
    assert one_col(spark, [-5.0, 500.0, 2000.0, None], lambda c: clamp(c, 0, 1000), "double") == [0.0, 500.0, 1000.0, None]
    df = spark.createDataFrame([(5, 0), (5, None), (3, 4)], "a long, b long")
    assert [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()] == [None, None, 0.75]
    assert one_col(spark, [" 17 ", "20.7", "abc", "", None, "NaN", "-5"], text_to_number) == [17.0, 20.7, None, None, None, None, -5.0]


def test_classification_rules(spark):
    assert one_col(spark, ["1", "5", " 2 ", "3.0", "red", None, "6"], C.triage_colour) == [
        "RED", "BLUE", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"
    ]
    assert one_col(spark, ["M", " f ", "Male", "OTHER", None, ""], C.gender_code) == ["M", "F", "OTHER", "OTHER", "OTHER", "OTHER"]
    names = ["General Ward", "Surgical ICU", "Children's Ward", "A&E", "Geriatric Ward", "Oncology", None]
    assert one_col(spark, names, C.ward_type) == ["EMERGENCY", "ICU", "PEDIATRIC", "EMERGENCY", "EMERGENCY", "GENERAL", "GENERAL"]
    tests = ["Blood Culture", "Thyroid Panel", "Liver Function", "Chest Xray", "Urinalysis", "Mri", None]
    # "ct" matches inside words, so Liver Function is advanced imaging by the substring rule.
    assert one_col(spark, tests, C.test_type) == [
        "BLOOD_TEST", "OTHER", "ADVANCED_IMAGING", "IMAGING", "URINE_TEST", "ADVANCED_IMAGING", "OTHER"
    ]
    assert one_col(spark, ["Analgesic", "anti-biotic", "VITAMIN", None], C.drug_category) == [
        "PAIN_RELIEF", "OTHER", "SUPPLEMENT", "OTHER"
    ]


def test_bands_at_boundaries(spark):
    ages = [17, 18, 29, 30, 45, 60, 75, 99, 100, None]
    assert one_col(spark, ages, C.age_group, "int") == [
        "0-18", "19-30", "19-30", "31-45", "46-60", "61-75", "75+", "75+", None, None
    ]
    days = [0.0, 0.99, 1.0, 3.0, 3.01, 7.0, 14.0, 14.01]
    assert one_col(spark, days, C.stay_category, "double") == [
        "LESS_THAN_1_DAY", "LESS_THAN_1_DAY", "1-3_DAYS", "1-3_DAYS", "4-7_DAYS", "4-7_DAYS", "8-14_DAYS", "OVER_14_DAYS"
    ]
    hours = [-1.0, 0.0, 1.0, 1.0003, 4.0, 12.0, 24.0, 24.0003]
    assert one_col(spark, hours, C.turnaround_category, "double") == [
        "PENDING", "UNDER_1_HOUR", "UNDER_1_HOUR", "1-4_HOURS", "1-4_HOURS", "4-12_HOURS", "12-24_HOURS", "OVER_24_HOURS"
    ]
    pct = [49.9, 50.0, 79.9, 80.0, 119.9, 120.0, None]
    assert one_col(spark, pct, C.stock_level_category, "double") == ["CRITICAL", "LOW", "LOW", "NORMAL", "NORMAL", "HIGH", "HIGH"]
    assert one_col(spark, [10, 11, 30, 31], C.capacity_category, "int") == ["SMALL", "MEDIUM", "MEDIUM", "LARGE"]


def test_corrected_rule_options(spark):
    lenient = one_col(spark, ["1", " 2 ", "3.0", "Red", "critical", "semi-urgent", "6", None], lambda c: C.triage_colour(c, lenient=True))
    assert lenient == ["RED", "ORANGE", "YELLOW", "RED", "RED", "YELLOW", "UNKNOWN", "UNKNOWN"]
    wards = one_col(spark, ["General Ward", "ER", "Emergency Dept", "Geriatric Ward"], lambda c: C.ward_type(c, whole_word_er=True))
    assert wards == ["GENERAL", "EMERGENCY", "EMERGENCY", "GENERAL"]
    tests = one_col(spark, ["Electrolytes", "Head CT", "CT Scan", "Liver Function"], lambda c: C.test_type(c, whole_word_ct=True))
    assert tests == ["OTHER", "ADVANCED_IMAGING", "ADVANCED_IMAGING", "OTHER"]
    ages = one_col(spark, [18, 19, 30, 31, 75, 76, 110, None], lambda c: C.age_group(c, match_labels=True), "int")
    assert ages == ["0-18", "19-30", "19-30", "31-45", "61-75", "75+", "75+", None]


def test_financial_quarters_both_ways(spark):
    from carelake.plans.gold import dim_date

    default = {r["month"]: r["financial_quarter"] for r in dim_date(spark, start="2024-01-01", end="2024-12-31").collect()}
    aligned = {r["month"]: r["financial_quarter"] for r in dim_date(spark, start="2024-01-01", end="2024-12-31", aligned_quarters=True).collect()}
    assert [default[m] for m in (1, 4, 7, 10)] == [3, 4, 1, 2]
    assert [aligned[m] for m in (1, 4, 7, 10)] == [4, 1, 2, 3]
