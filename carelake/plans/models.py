"""Predictive jobs: length of stay, bed demand and readmission risk.

Features come from the gold tables (ward type, triage colour, patient age band and
gender). Models train with Spark ML, whose optimisers aggregate gradients across
partitions (``treeAggregate``), so training scales with the data like any other
aggregate. Train/holdout splits hash the admission id, so they are reproducible
and independent of partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.times import as_of_ts
from carelake.plans import admissions as A
from carelake.plans import gold as G
from carelake.session import materialize

CATEGORICAL = ["ward_type", "triage_level", "age_group", "gender"]
HOLDOUT_BUCKETS = 5  # one fifth of stays, by hashed admission id, is held out
FORECAST_DAYS = 14
READMISSION_DAYS = 30


def stay_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per stay with its categorical features (missing values get their own level)."""
    st = A.stays(spark, root, as_of)
    wards = G.gold_dim_ward(spark, root, as_of).select("ward_id", "ward_type")
    pats = G.gold_dim_patient(spark, root, as_of).where(F.col("patient_id").isNotNull()).select(
        "patient_id", "age_group", "gender"
    )
    j = st.join(wards, "ward_id", "left").join(pats, "patient_id", "left")
    return j.withColumns(
        {
            "ward_type": F.coalesce("ward_type", F.lit("UNASSIGNED")),
            "age_group": F.coalesce("age_group", F.lit("UNKNOWN")),
            "gender": F.coalesce("gender", F.lit("UNKNOWN")),
            "is_holdout": F.pmod(F.xxhash64("admission_id"), F.lit(HOLDOUT_BUCKETS)) == 0,
        }
    )


def _encoder(extra_numeric: list[str] | None = None) -> list:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + (extra_numeric or []), outputCol="features"),
    ]


def completed_stays(features: DataFrame) -> DataFrame:
    """Stays with a discharge not before admission: the training population for stay length."""
    return features.where(
        ~F.col("is_active") & F.col("admission_time").isNotNull() & (F.col("length_of_stay_days") >= 0)
    )


def fit_stay_model(train: DataFrame, label: str = "length_of_stay_days") -> PipelineModel:
    reg = LinearRegression(featuresCol="features", labelCol=label, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*_encoder(), reg]).fit(train)


def length_of_stay_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Predicted length of stay (days) and expected discharge for every active admission.

    The model learns from all completed stays; ``length_of_stay_model_holdout`` tells how far to trust it.
    """
    feats = stay_features(spark, root, as_of)
    model = fit_stay_model(completed_stays(feats))
    active = feats.where(F.col("is_active") & F.col("admission_time").isNotNull())
    pred = model.transform(active)
    days = F.greatest(F.col("prediction"), F.lit(0.0))
    return pred.select(
        "admission_id",
        "patient_id",
        "ward_id",
        *CATEGORICAL,
        "admission_time",
        days.alias("predicted_stay_days"),
        F.timestamp_add("SECOND", (days * 86400).cast("long"), F.col("admission_time")).alias("expected_discharge"),
        F.greatest(
            F.lit(0.0), days - F.timestamp_diff("SECOND", F.col("admission_time"), as_of_ts(as_of)) / 86400.0
        ).alias("predicted_remaining_days"),
    )


def length_of_stay_model_holdout(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Errors in hours of the stay model and of the training mean, on a fifth of the stays that neither has seen."""
    hours = F.col("length_of_stay_hours")
    done = stay_features(spark, root, as_of).where("admission_time is not null and discharge_time >= admission_time")
    done = materialize(done.select("admission_id", *CATEGORICAL, "length_of_stay_hours"))
    held_out = F.col("admission_id") % HOLDOUT_BUCKETS == 0
    train, unseen = done.where(~held_out), done.where(held_out)
    n, mean = train.agg(F.count(F.lit(1)), F.avg(hours)).first()
    if n and not unseen.isEmpty():
        unseen = fit_stay_model(train, "length_of_stay_hours").transform(unseen)
    else:
        unseen = unseen.withColumn("prediction", F.lit(None).cast("double"))
        mean = None

    def error(guess: F.Column) -> F.Column:
        return F.sqrt(F.avg(F.pow(guess - hours, 2)))

    return unseen.agg(
        F.lit(n).cast("long").alias("training_stays"),
        F.count(F.lit(1)).alias("holdout_stays"),
        error(F.lit(mean).cast("double")).alias("baseline_rmse"),
        error(F.col("prediction")).alias("model_rmse"),
    )


def daily_ward_type_admissions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Admissions per ward type and day, for wards that exist."""
    wards = G.gold_dim_ward(spark, root, as_of).select("ward_id", "ward_type")
    stays = A.stays(spark, root, as_of).where("admission_date is not null").join(wards, "ward_id")
    return materialize(stays.groupBy("ward_type", "admission_date").agg(F.count(F.lit(1)).alias("admissions")))


def weekday_means(daily: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Per ward type and weekday, the mean admissions over all days from ``start`` to ``end``; days without any count as 0."""
    days = G.dim_date(daily.sparkSession, start=start, end=end).groupBy(F.col("day_of_week_num").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    seen = daily.where(F.col("admission_date").between(F.lit(start), F.lit(end)))
    total = seen.groupBy("ward_type", F.weekday("admission_date").alias("weekday")).agg(F.sum("admissions").alias("n"))
    return total.join(days, "weekday").select("ward_type", "weekday", (F.col("n") / F.col("days")).alias("expected"))


def weekday_forecast(daily: DataFrame, types: DataFrame, end: _dt.date, first: _dt.date) -> DataFrame:
    """Expected admissions of each ward type on the 14 days from ``first``, from all days up to ``end``."""
    start = daily.agg(F.min("admission_date")).first()[0]
    last = first + _dt.timedelta(days=FORECAST_DAYS - 1)
    ahead = types.select("ward_type", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date"))
    ahead = ahead.withColumn("weekday", F.weekday("forecast_date"))
    if start is None or start > end:
        return ahead.withColumn("predicted_admissions", F.lit(None).cast("double"))
    found = ahead.join(weekday_means(daily, start, end), ["ward_type", "weekday"], "left")
    return found.select("ward_type", "forecast_date", "weekday", F.coalesce("expected", F.lit(0.0)).alias("predicted_admissions"))


def _ward_types(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return G.gold_dim_ward(spark, root, as_of).select("ward_type").distinct()


def _last_whole_day(as_of: str) -> _dt.date:
    return _dt.datetime.fromisoformat(str(as_of)).date() - _dt.timedelta(days=1)


def bed_demand_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily admissions per ward type for the 14 days after the run date, as the mean of all earlier days of that weekday."""
    known = _last_whole_day(as_of)
    return weekday_forecast(daily_ward_type_admissions(spark, root, as_of), _ward_types(spark, root, as_of), known, known + _dt.timedelta(days=2))


def bed_demand_forecast_backtest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean daily error per ward type over the last 14 whole days, forecast from the days before, and that of a flat mean."""
    first = _last_whole_day(as_of) - _dt.timedelta(days=FORECAST_DAYS - 1)
    end = first - _dt.timedelta(days=1)
    daily = daily_ward_type_admissions(spark, root, as_of)
    start = daily.agg(F.min("admission_date")).first()[0]
    history_days = max((end - start).days + 1, 0) if start else 0
    before = daily.where(F.col("admission_date") <= F.lit(end)).groupBy("ward_type").agg(F.sum("admissions").alias("n"))
    days = weekday_forecast(daily, _ward_types(spark, root, as_of), end, first)
    days = days.join(daily.withColumnRenamed("admission_date", "forecast_date"), ["ward_type", "forecast_date"], "left").join(before, "ward_type", "left")
    actual = F.coalesce("admissions", F.lit(0))
    flat = F.coalesce("n", F.lit(0)) / F.lit(history_days or None).cast("int")
    return days.groupBy("ward_type").agg(
        F.sum(actual).cast("long").alias("admissions"),
        F.avg(F.abs(flat - actual)).alias("flat_mae"),
        F.avg(F.abs(F.col("predicted_admissions") - actual)).alias("forecast_mae"),
    )


def readmission_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Discharged stays with features and their 30-day readmission label.

    A stay discharged less than 30 days before the run clock has no label yet
    (null): it is scored but not used for training.
    """
    feats = stay_features(spark, root, as_of)
    labels = A.readmissions_30d_from(A.stays(spark, root, as_of)).select("admission_id", "is_readmitted")
    censored = F.timestamp_add("DAY", F.lit(READMISSION_DAYS), F.col("discharge_time")) > as_of_ts(as_of)
    j = feats.join(labels, "admission_id")
    return j.withColumn("label", F.when(~censored, F.col("is_readmitted").cast("double")))


def fit_readmission_model(train: DataFrame) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*_encoder(["length_of_stay_days"]), lr]).fit(train)


def readmission_risk_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Probability of readmission within 30 days for every discharged stay."""
    rows = readmission_rows(spark, root, as_of)
    model = fit_readmission_model(rows.where(F.col("label").isNotNull()))
    pred = model.transform(rows)
    return pred.select(
        "admission_id",
        "patient_id",
        "discharge_time",
        *CATEGORICAL,
        "length_of_stay_days",
        F.col("is_readmitted").alias("readmitted_within_30d"),
        F.col("label").isNull().alias("label_pending"),
        vector_to_array("probability")[1].alias("readmission_probability"),
    )


def readmission_model_holdout(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Holdout log loss of the readmission model against predicting the training rate."""
    rows = readmission_rows(spark, root, as_of).where(F.col("label").isNotNull())
    train, hold = rows.where(~F.col("is_holdout")), rows.where(F.col("is_holdout"))
    model = fit_readmission_model(train)
    rate = min(max(train.agg(F.avg("label")).first()[0], 1e-9), 1 - 1e-9)
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    r = F.lit(rate)
    y = F.col("label")
    scored = model.transform(hold)
    return scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("model_log_loss"),
        F.avg(-(y * F.log(r) + (1 - y) * F.log(1 - r))).alias("baseline_log_loss"),
        F.count(F.lit(1)).alias("holdout_rows"),
    )

