"""Predictive jobs: outputs cover their populations and come near a constant baseline at least, where features tell little."""

from __future__ import annotations

import datetime as dt

from carelake.plans import models


def test_stay_model_predicts_every_active_stay_and_is_checked_on_unseen_ones(spark, sf01):
    feats = models.stay_features(spark, sf01)
    active = feats.where("is_active AND admission_time IS NOT NULL").count()
    pred = models.length_of_stay_model(spark, sf01)
    assert pred.count() == active
    assert pred.where("predicted_stay_days < 0").count() == 0
    h = models.length_of_stay_model_holdout(spark, sf01).first()
    assert h["training_stays"] > 3 * h["holdout_stays"] > 0
    assert h["model_rmse"] <= h["baseline_rmse"] * 1.02


def test_forecast_has_fourteen_days_per_ward_type_and_backtests(spark, sf01):
    fc = models.bed_demand_forecast(spark, sf01)
    per_type = fc.groupBy("ward_type").count().collect()
    assert per_type and all(r["count"] == 14 for r in per_type)
    checked = models.bed_demand_forecast_backtest(spark, sf01).collect()
    assert {r["ward_type"] for r in checked} == {r["ward_type"] for r in per_type}
    assert sum(r["forecast_mae"] for r in checked) <= 1.15 * sum(r["flat_mae"] for r in checked)


def test_forecast_is_the_mean_of_all_earlier_days_of_a_weekday(spark):
    # Made-up counts: 1 December 2025 is a Monday.
    day = lambda d: dt.date(2025, 12, d)
    daily = spark.createDataFrame([("ICU", day(1), 4), ("ICU", day(15), 5), ("ICU", day(16), 7), ("WARD", day(2), 6)], "ward_type string, admission_date date, admissions long")
    types = spark.createDataFrame([("ICU",), ("WARD",), ("NEW",)], "ward_type string")
    got = {(r.ward_type, r.forecast_date): r.predicted_admissions for r in models.weekday_forecast(daily, types, day(15), day(16)).collect()}
    assert len(got) == 42
    assert [got["ICU", day(d)] for d in (16, 17, 22, 29)] == [0, 0, 3, 3] and got["WARD", day(16)] == 3 and got["NEW", day(22)] == 0
    assert {r.predicted_admissions for r in models.weekday_forecast(daily.limit(0), types, day(15), day(16)).collect()} == {None}


def test_readmission_model_scores_discharged_stays(spark, sf01):
    out = models.readmission_risk_model(spark, sf01)
    assert out.where("readmission_probability < 0 OR readmission_probability > 1").count() == 0
    h = models.readmission_model_holdout(spark, sf01).first()
    assert h["holdout_rows"] > 0
    assert h["model_log_loss"] <= h["baseline_log_loss"] * 1.05
