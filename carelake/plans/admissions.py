"""Admissions analytics: bed census, occupancy, readmissions, care episodes and mixes.

All analyses start from ``stays``: the admissions fact with repeated extract lines
counted once (one row per admission id). Occupancy uses the half-open interval
``[admission_time, discharge_time or as_of)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions.times import as_of_ts, hours_between, iso_timestamp
from carelake.operators.dedup import keep_first
from carelake.operators.intervals import daily_peak, midnight_counts, monthly_overlap_hours
from carelake.operators.merge import merge_by_key
from carelake.operators.scans import next_within, running_prior_max, running_sum, time_bucket
from carelake.oracle import AS_OF as _T
from carelake.plans import gold as G
from carelake.session import materialize
from carelake.sources.raw import latest_date, previous_date, read_raw

READMISSION_HORIZON_HOURS = 30 * 24
EPISODE_GAP_HOURS = 24
# Width of the time buckets that split one patient's stays across tasks.
PATIENT_BUCKET_DAYS = 30


def stays_from(fact: DataFrame) -> DataFrame:
    """One row per admission id (repeated lines of an extract are identical)."""
    return keep_first(fact, ["admission_id"], [])


def stays(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return stays_from(G.gold_fact_admissions(spark, root, as_of))


def occupancy(st: DataFrame, as_of: str) -> DataFrame:
    """Stays as intervals ``[start, end)``; empty or reversed intervals are removed."""
    end = F.coalesce(F.col("discharge_time"), as_of_ts(as_of))
    return st.select("admission_id", "patient_id", "ward_id", F.col("admission_time").alias("start"), end.alias("end")).where(
        F.col("start").isNotNull() & (F.col("end") > F.col("start"))
    )


def _ward_capacity(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return G.gold_dim_ward(spark, root, as_of).select("ward_id", "capacity")


def ward_midnight_census(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patients present in each ward at each midnight, with capacity and occupancy rate."""
    occ = occupancy(stays(spark, root, as_of), as_of).where(F.col("ward_id").isNotNull())
    counts = midnight_counts(occ, "ward_id", "start", "end", as_of_ts(as_of), out="patients_present")
    out = counts.join(_ward_capacity(spark, root, as_of), "ward_id", "left")
    return out.select(
        "census_date",
        "ward_id",
        "patients_present",
        "capacity",
        F.when(F.col("capacity") > 0, F.col("patients_present") / F.col("capacity")).alias("occupancy_rate"),
    )


def ward_occupancy_monthly(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Occupied bed-days against available bed-days per ward and month."""
    occ = occupancy(stays(spark, root, as_of), as_of).where(F.col("ward_id").isNotNull())
    hours = monthly_overlap_hours(occ, "ward_id", "start", "end")
    out = hours.join(_ward_capacity(spark, root, as_of), "ward_id", "left")
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    available = (F.col("capacity") * days_in_month).cast("long")
    return out.select(
        "month_start",
        "ward_id",
        (F.col("overlap_hours") / 24).alias("bed_days"),
        "capacity",
        available.alias("available_bed_days"),
        F.when(F.col("capacity") > 0, (F.col("overlap_hours") / 24) / available).alias("utilization"),
    )


def peak_concurrent_stays(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Greatest number of simultaneous stays per ward and day."""
    occ = occupancy(stays(spark, root, as_of), as_of).where(F.col("ward_id").isNotNull())
    return daily_peak(occ, "ward_id", "start", "end", out="peak_stays").select("day", "ward_id", "peak_stays")


def readmissions_30d_from(st: DataFrame) -> DataFrame:
    """For each completed stay, the same patient's next admission within 30 days of discharge."""
    st = materialize(st.select("admission_id", "patient_id", "admission_time", "discharge_time"))
    index = st.where(
        F.col("patient_id").isNotNull()
        & F.col("admission_time").isNotNull()
        & F.col("discharge_time").isNotNull()
        & (F.col("discharge_time") >= F.col("admission_time"))
    ).select("admission_id", "patient_id", "discharge_time")
    later = st.where(F.col("admission_time").isNotNull()).select(
        "patient_id", F.col("admission_time").alias("next_time"), F.col("admission_id").alias("next_id")
    )
    found = next_within(
        index, later, "patient_id", "discharge_time", "next_time", "next_id", READMISSION_HORIZON_HOURS, out="nx"
    )
    return found.select(
        "admission_id",
        "patient_id",
        "discharge_time",
        F.col("nx.id").alias("next_admission_id"),
        F.col("nx").isNotNull().alias("is_readmitted"),
        (hours_between(F.col("discharge_time"), F.col("nx.t")) / 24).alias("days_to_readmission"),
    )


def readmissions_30d(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return readmissions_30d_from(stays(spark, root, as_of))


def care_episodes_from(st: DataFrame, as_of: str) -> DataFrame:
    """Episodes per patient: a stay starting > 24 h after the latest earlier end opens a new one."""
    base = st.where(F.col("patient_id").isNotNull() & F.col("admission_time").isNotNull()).select(
        "admission_id",
        "patient_id",
        "admission_time",
        F.coalesce(F.col("discharge_time"), as_of_ts(as_of)).alias("stay_end"),
        time_bucket(F.col("admission_time"), PATIENT_BUCKET_DAYS).alias("bucket"),
    )
    base = materialize(base)
    order = ["admission_time", "admission_id"]
    prior = running_prior_max(base, "patient_id", "bucket", order, "stay_end", "prior_end")
    gap = F.timestamp_add("HOUR", F.lit(EPISODE_GAP_HOURS), F.col("prior_end"))
    flagged = prior.withColumn(
        "opens", F.when(F.col("prior_end").isNull() | (F.col("admission_time") > gap), 1).otherwise(0)
    )
    numbered = materialize(running_sum(flagged, "patient_id", "bucket", order, "opens", "episode_no"))
    episodes = numbered.groupBy("patient_id", "episode_no").agg(
        F.min("admission_time").alias("episode_start"), F.count(F.lit(1)).cast("int").alias("stays_in_episode")
    )
    return numbered.join(episodes, ["patient_id", "episode_no"]).select(
        "admission_id", "patient_id", F.col("episode_no").cast("int").alias("episode_no"), "episode_start", "stays_in_episode"
    )


def care_episodes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return care_episodes_from(stays(spark, root, as_of), as_of)


def length_of_stay_rollup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Completed stays by ward type and triage colour, with ward-type subtotals and a grand total."""
    st = stays(spark, root, as_of).where(~F.col("is_active"))
    wards = G.gold_dim_ward(spark, root, as_of).select("ward_id", "ward_type")
    joined = st.join(wards, "ward_id", "left").select(
        F.coalesce(F.col("ward_type"), F.lit("UNASSIGNED")).alias("ward_type"), "triage_level", "length_of_stay_days"
    )
    rolled = joined.rollup("ward_type", "triage_level").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("stays"),
        F.avg("length_of_stay_days").alias("avg_stay_days"),
        F.max("length_of_stay_days").alias("max_stay_days"),
    )
    level = F.when(F.col("_g") == 0, "ward_triage").when(F.col("_g") == 1, "ward").otherwise("all")
    return rolled.select(level.alias("level"), "ward_type", "triage_level", "stays", "avg_stay_days", "max_stay_days")


def admissions_by_demographics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly stays by age band and gender, with mean stay of completed stays.

    Stays are first reduced to one row per (patient, month) so the join with the
    patient dimension never sees the hot placeholder patient's individual stays.
    """
    st = stays(spark, root, as_of).where(F.col("admission_date").isNotNull())
    done = ~F.col("is_active")
    per_patient = st.groupBy("patient_id", F.trunc("admission_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(done).alias("n_done"),
        F.sum(F.when(done, F.col("length_of_stay_days"))).alias("days_done"),
    )
    dims = G.gold_dim_patient(spark, root, as_of).where(F.col("patient_id").isNotNull())
    joined = per_patient.join(dims.select("patient_id", "age_group", "gender"), "patient_id", "left")
    grouped = joined.groupBy(
        "month_start",
        F.coalesce(F.col("age_group"), F.lit("UNKNOWN")).alias("age_group"),
        F.coalesce(F.col("gender"), F.lit("UNKNOWN")).alias("gender"),
    ).agg(F.sum("n").alias("stays"), F.sum("n_done").alias("completed_stays"), F.sum("days_done").alias("_d"))
    return grouped.select(
        "month_start",
        "age_group",
        "gender",
        F.col("stays").cast("long").alias("stays"),
        F.col("completed_stays").cast("long").alias("completed_stays"),
        F.when(F.col("completed_stays") > 0, F.col("_d") / F.col("completed_stays")).alias("avg_stay_days"),
    )


def admissions_rolling_7day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily stays and trailing 7-day mean over every day between the first and last admission.

    Each day's count is spread to the 7 days whose window holds it and summed per
    target day, so no single-partition window is needed.
    """
    st = stays(spark, root, as_of).where(F.col("admission_date").isNotNull())
    daily = st.groupBy("admission_date").agg(F.count(F.lit(1)).alias("admissions"))
    bounds = daily.agg(F.min("admission_date").alias("lo"), F.max("admission_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("admission_date"))
    spread = daily.select(
        F.explode(F.sequence(F.col("admission_date"), F.date_add("admission_date", 6))).alias("admission_date"),
        F.col("admissions").alias("_c"),
    ).groupBy("admission_date").agg(F.sum("_c").alias("_w"))
    out = spine.join(daily, "admission_date", "left").join(spread, "admission_date", "left")
    return out.select(
        "admission_date",
        F.coalesce(F.col("admissions"), F.lit(0)).cast("long").alias("admissions"),
        (F.coalesce(F.col("_w"), F.lit(0)) / 7.0).alias("avg_7day"),
    )


def triage_hour_weekday_mix(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stays by weekday (Monday 0), hour of admission and triage colour."""
    st = stays(spark, root, as_of).where(F.col("admission_time").isNotNull())
    return st.groupBy(
        F.weekday("admission_time").alias("weekday"), F.hour("admission_time").alias("hour"), "triage_level"
    ).agg(F.count(F.lit(1)).alias("stays"))


def frequent_patients_top100(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = 100) -> DataFrame:
    """The ``n`` patients with the most stays (ties by id) and their bed-days."""
    st = stays(spark, root, as_of).where(F.col("patient_id").isNotNull())
    per = st.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("length_of_stay_days").alias("bed_days")
    )
    top = per.orderBy(F.col("stays").desc(), F.col("patient_id")).limit(n)
    w = Window.orderBy(F.col("stays").desc(), F.col("patient_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "patient_id", "stays", "bed_days")


# --- change capture between the two latest extracts ---------------------------------------

COMPARED_COLUMNS = ["admission_time", "discharge_time", "patient_id", "triage_level", "ward_id"]


def _extract(raw: DataFrame, d) -> DataFrame:
    one = raw.where(F.col("snapshot_date") == F.lit(d))
    return keep_first(one.select("admission_id", *COMPARED_COLUMNS, "source_file", "line_no"), ["admission_id"], ["source_file", "line_no"])


def admissions_change_capture_from(raw: DataFrame, as_of: str) -> DataFrame:
    newer_d = latest_date(raw, as_of)
    older_d = previous_date(raw, newer_d) if newer_d else None
    newer = _extract(raw, newer_d) if newer_d else raw.where(F.lit(False)).select("admission_id", *COMPARED_COLUMNS)
    older = _extract(raw, older_d) if older_d else raw.where(F.lit(False)).select("admission_id", *COMPARED_COLUMNS)
    n = newer.select("admission_id", *[F.col(c).cast("string").alias(f"n_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_in_n"))
    o = older.select("admission_id", *[F.col(c).cast("string").alias(f"o_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_in_o"))
    both = n.join(o, "admission_id", "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_in_o").isNull(), "inserted")
        .when(F.col("_in_n").isNull(), "deleted")
        .when(F.size(diffs) > 0, "updated")
        .otherwise("unchanged")
    )
    return both.select(
        "admission_id",
        change.alias("change"),
        F.when(change == "updated", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def admissions_change_capture(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each admission id classified inserted, updated, unchanged or deleted between the two latest extracts."""
    return admissions_change_capture_from(read_raw(spark, root, "admissions"), as_of)


def apply_admission_changes(current: DataFrame, raw: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """Merge the newest extract into a current admissions table by admission id.

    Inserted and updated rows replace or add, deleted ids are removed, unchanged
    rows stay as they are; the result is the new current table.
    """
    newer = _extract(raw, latest_date(raw, as_of)).drop("source_file", "line_no")
    upserts = newer.join(changes.where(F.col("change").isin("inserted", "updated")).select("admission_id"), "admission_id", "left_semi")
    deletes = changes.where(F.col("change") == "deleted").select("admission_id")
    return merge_by_key(current, upserts, ["admission_id"], deletes)


def parsed_admission_times(df: DataFrame) -> DataFrame:
    """Raw admissions with ISO-parsed times (for streaming and audits)."""
    return df.withColumns(
        {"admission_ts": iso_timestamp(F.col("admission_time")), "discharge_ts": iso_timestamp(F.col("discharge_time"))}
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_STAYS = f"(SELECT DISTINCT * FROM ({G.GOLD_FACT_ADMISSIONS_SQL}) f)"
_OCC = f"""(SELECT admission_id, patient_id, ward_id, admission_time AS s, coalesce(discharge_time, {_T}) AS e
   FROM {_STAYS} st WHERE admission_time IS NOT NULL AND coalesce(discharge_time, {_T}) > admission_time)"""

WARD_MIDNIGHT_CENSUS_SQL = f"""
WITH occ AS {_OCC},
mids AS (SELECT g.d AS m FROM generate_series((SELECT date_trunc('day', min(s)) FROM occ),
                                              date_trunc('day', {_T}), INTERVAL 1 DAY) g(d)),
c AS (SELECT CAST(m AS DATE) AS census_date, ward_id, count(*) AS patients_present
      FROM occ JOIN mids ON occ.s <= mids.m AND mids.m < occ.e WHERE ward_id IS NOT NULL GROUP BY 1, 2)
SELECT c.census_date, c.ward_id, c.patients_present, w.capacity,
       CASE WHEN w.capacity > 0 THEN c.patients_present / w.capacity END AS occupancy_rate
FROM c LEFT JOIN ({G.GOLD_DIM_WARD_SQL}) w USING (ward_id)
"""

WARD_OCCUPANCY_MONTHLY_SQL = f"""
WITH occ AS (SELECT * FROM {_OCC} o WHERE ward_id IS NOT NULL),
months AS (SELECT g.m AS m0, g.m + INTERVAL 1 MONTH AS m1 FROM generate_series(
             (SELECT date_trunc('month', min(s)) FROM occ), (SELECT date_trunc('month', max(e)) FROM occ), INTERVAL 1 MONTH) g(m)),
h AS (SELECT CAST(m0 AS DATE) AS month_start, ward_id,
             sum((epoch_us(least(e, m1)) - epoch_us(greatest(s, m0))) / 3600000000.0) AS hours
      FROM occ JOIN months ON occ.s < months.m1 AND occ.e > months.m0 GROUP BY 1, 2)
SELECT h.month_start, h.ward_id, h.hours / 24 AS bed_days, w.capacity,
       CAST(w.capacity * day(last_day(h.month_start)) AS BIGINT) AS available_bed_days,
       CASE WHEN w.capacity > 0 THEN (h.hours / 24) / (w.capacity * day(last_day(h.month_start))) END AS utilization
FROM h LEFT JOIN ({G.GOLD_DIM_WARD_SQL}) w USING (ward_id)
WHERE h.hours > 0
"""

PEAK_CONCURRENT_STAYS_SQL = f"""
WITH occ AS (SELECT * FROM {_OCC} o WHERE ward_id IS NOT NULL),
days AS (SELECT DISTINCT ward_id, CAST(g.d AS DATE) AS day FROM occ,
         LATERAL generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY) g(d)),
inst AS (SELECT ward_id, day, CAST(day AS TIMESTAMP) AS t FROM days
         UNION SELECT ward_id, CAST(s AS DATE), s FROM occ),
cnt AS (SELECT i.ward_id, i.day, i.t, count(o.s) AS n FROM inst i
        LEFT JOIN occ o ON o.ward_id = i.ward_id AND o.s <= i.t AND i.t < o.e GROUP BY 1, 2, 3)
SELECT c.day, c.ward_id, max(c.n) AS peak_stays FROM cnt c JOIN days d USING (ward_id, day) GROUP BY 1, 2
"""

READMISSIONS_30D_SQL = f"""
WITH st AS {_STAYS},
idx AS (SELECT admission_id, patient_id, discharge_time FROM st
        WHERE patient_id IS NOT NULL AND admission_time IS NOT NULL AND discharge_time IS NOT NULL
          AND discharge_time >= admission_time),
nx AS (SELECT i.*, (SELECT s.admission_id FROM st s
                    WHERE s.patient_id = i.patient_id AND s.admission_time > i.discharge_time
                      AND s.admission_time <= i.discharge_time + INTERVAL 720 HOUR
                    ORDER BY s.admission_time, s.admission_id LIMIT 1) AS next_admission_id FROM idx i)
SELECT nx.admission_id, nx.patient_id, nx.discharge_time, nx.next_admission_id, nx.next_admission_id IS NOT NULL AS is_readmitted,
       (epoch_us(s.admission_time) - epoch_us(nx.discharge_time)) / 3600000000.0 / 24 AS days_to_readmission
FROM nx LEFT JOIN st s ON s.admission_id = nx.next_admission_id
"""

CARE_EPISODES_SQL = f"""
WITH st AS (SELECT admission_id, patient_id, admission_time, coalesce(discharge_time, {_T}) AS e FROM {_STAYS} x
            WHERE patient_id IS NOT NULL AND admission_time IS NOT NULL),
p AS (SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY admission_time, admission_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM st),
o AS (SELECT *, CASE WHEN prior_end IS NULL OR admission_time > prior_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS opens FROM p),
n AS (SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY admission_time, admission_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM o)
SELECT admission_id, patient_id, CAST(episode_no AS INTEGER) AS episode_no,
       min(admission_time) OVER (PARTITION BY patient_id, episode_no) AS episode_start,
       CAST(count(*) OVER (PARTITION BY patient_id, episode_no) AS INTEGER) AS stays_in_episode
FROM n
"""

LENGTH_OF_STAY_ROLLUP_SQL = f"""
WITH j AS (SELECT coalesce(w.ward_type, 'UNASSIGNED') AS ward_type, st.triage_level, st.length_of_stay_days
           FROM {_STAYS} st LEFT JOIN ({G.GOLD_DIM_WARD_SQL}) w USING (ward_id) WHERE NOT st.is_active)
SELECT CASE grouping(ward_type, triage_level) WHEN 0 THEN 'ward_triage' WHEN 1 THEN 'ward' ELSE 'all' END AS level,
       ward_type, triage_level, count(*) AS stays, avg(length_of_stay_days) AS avg_stay_days,
       max(length_of_stay_days) AS max_stay_days
FROM j GROUP BY ROLLUP (ward_type, triage_level)
"""

ADMISSIONS_BY_DEMOGRAPHICS_SQL = f"""
SELECT CAST(date_trunc('month', st.admission_date) AS DATE) AS month_start,
       coalesce(p.age_group, 'UNKNOWN') AS age_group, coalesce(p.gender, 'UNKNOWN') AS gender,
       count(*) AS stays, count(*) FILTER (WHERE NOT st.is_active) AS completed_stays,
       avg(st.length_of_stay_days) FILTER (WHERE NOT st.is_active) AS avg_stay_days
FROM {_STAYS} st LEFT JOIN ({G.GOLD_DIM_PATIENT_SQL}) p ON p.patient_id = st.patient_id
WHERE st.admission_date IS NOT NULL
GROUP BY 1, 2, 3
"""

ADMISSIONS_ROLLING_7DAY_SQL = f"""
WITH d AS (SELECT admission_date, count(*) AS n FROM {_STAYS} st WHERE admission_date IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(g.x AS DATE) AS admission_date FROM generate_series(
           (SELECT CAST(min(admission_date) AS TIMESTAMP) FROM d), (SELECT CAST(max(admission_date) AS TIMESTAMP) FROM d),
           INTERVAL 1 DAY) g(x)),
f AS (SELECT days.admission_date, coalesce(d.n, 0) AS admissions FROM days LEFT JOIN d USING (admission_date))
SELECT admission_date, CAST(admissions AS BIGINT) AS admissions,
       sum(admissions) OVER (ORDER BY admission_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7day
FROM f
"""

TRIAGE_HOUR_WEEKDAY_MIX_SQL = f"""
SELECT CAST(isodow(admission_time) - 1 AS INTEGER) AS weekday, CAST(hour(admission_time) AS INTEGER) AS hour,
       triage_level, count(*) AS stays
FROM {_STAYS} st WHERE admission_time IS NOT NULL GROUP BY 1, 2, 3
"""

FREQUENT_PATIENTS_TOP100_SQL = f"""
WITH p AS (SELECT patient_id, count(*) AS stays, sum(length_of_stay_days) AS bed_days
           FROM {_STAYS} st WHERE patient_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY stays DESC, patient_id) AS INTEGER) AS rank, * FROM p)
SELECT rank, patient_id, stays, bed_days FROM r WHERE rank <= 100
"""

_EXTRACT = """(SELECT DISTINCT admission_id, CAST(patient_id AS VARCHAR) AS patient_id, CAST(ward_id AS VARCHAR) AS ward_id,
                admission_time, discharge_time, triage_level FROM admissions WHERE snapshot_date = {d})"""
_NEWER = f"(SELECT max(snapshot_date) FROM admissions WHERE snapshot_date <= CAST({_T} AS DATE))"
_OLDER = f"(SELECT max(snapshot_date) FROM admissions WHERE snapshot_date < {_NEWER})"

ADMISSIONS_CHANGE_CAPTURE_SQL = f"""
WITH n AS {_EXTRACT.format(d=_NEWER)}, o AS {_EXTRACT.format(d=_OLDER)},
j AS (SELECT coalesce(n.admission_id, o.admission_id) AS admission_id, n.admission_id IS NOT NULL AS in_n,
             o.admission_id IS NOT NULL AS in_o,
             list_filter([CASE WHEN n.admission_time IS DISTINCT FROM o.admission_time THEN 'admission_time' END,
                          CASE WHEN n.discharge_time IS DISTINCT FROM o.discharge_time THEN 'discharge_time' END,
                          CASE WHEN n.patient_id IS DISTINCT FROM o.patient_id THEN 'patient_id' END,
                          CASE WHEN n.triage_level IS DISTINCT FROM o.triage_level THEN 'triage_level' END,
                          CASE WHEN n.ward_id IS DISTINCT FROM o.ward_id THEN 'ward_id' END], lambda x: x IS NOT NULL) AS d
      FROM n FULL OUTER JOIN o ON n.admission_id = o.admission_id)
SELECT admission_id,
       CASE WHEN NOT in_o THEN 'inserted' WHEN NOT in_n THEN 'deleted' WHEN len(d) > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN in_o AND in_n AND len(d) > 0 THEN d ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
"""

REFERENCE_SQL = {
    "ward_midnight_census": WARD_MIDNIGHT_CENSUS_SQL,
    "ward_occupancy_monthly": WARD_OCCUPANCY_MONTHLY_SQL,
    "peak_concurrent_stays": PEAK_CONCURRENT_STAYS_SQL,
    "readmissions_30d": READMISSIONS_30D_SQL,
    "care_episodes": CARE_EPISODES_SQL,
    "length_of_stay_rollup": LENGTH_OF_STAY_ROLLUP_SQL,
    "admissions_by_demographics": ADMISSIONS_BY_DEMOGRAPHICS_SQL,
    "admissions_rolling_7day": ADMISSIONS_ROLLING_7DAY_SQL,
    "triage_hour_weekday_mix": TRIAGE_HOUR_WEEKDAY_MIX_SQL,
    "frequent_patients_top100": FREQUENT_PATIENTS_TOP100_SQL,
    "admissions_change_capture": ADMISSIONS_CHANGE_CAPTURE_SQL,
}
