"""Lab analytics: current test state, turnaround reports, value statistics and samples.

Layout-A drops carry late updates: a pending test reappears in a later file with
its completion, so "current tests" resolve each test id to the line of the last
applied file. Layout-B values are free text; numeric statistics use only values
that are plain decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.functions import classify as C
from carelake.functions.text import collapse_ws, strip
from carelake.functions.times import file_date, hours_between, iso_timestamp
from carelake.operators.dedup import keep_first
from carelake.operators.topk import top_k
from carelake.operators.upsert import apply_inputs
from carelake.oracle import WS, file_date_sql, hours_sql, iso_ts_sql, strip_sql
from carelake.plans import admissions as A
from carelake.plans import gold as G
from carelake.plans import silver as S
from carelake.session import materialize, work_dir
from carelake.sources.raw import read_raw, spread
from carelake.sources.stored import StoredTable

NUMERIC_TEXT = r"^-?\d+(\.\d+)?$"
OUTLIER_Z = 3.0
# Rank error of the sketch is about 1/accuracy of the count: 0.1%, well inside the 1% allowed.
QUANTILE_ACCURACY = 1_000
DISTINCT_RSD = 0.01

UPSERT_COLUMNS = ["test_id", "patient_id", "test_name", "result", "sample_time", "completed_time", "lab_technician"]


# --- current state of layout-A tests -------------------------------------------------------


def current_tests_from(layout_a: DataFrame) -> DataFrame:
    """One row per test id: the line of the last applied file, and how many files hold it.

    Files apply in order of the date in their name (undated first), then name,
    then line; re-applying a file changes nothing because the result depends
    only on the set of lines. One aggregate gives both the winning line (``max``
    over a struct led by the apply order, combined map-side) and the number of
    files (a set per test id, which holds only the few files that carry it).
    """
    order = F.struct(
        file_date(F.col("source_file")).alias("_fd"),
        F.col("source_file").alias("_sf"),
        F.col("line_no").alias("_ln"),
        *[F.col(c) for c in UPSERT_COLUMNS if c != "test_id"],
    )
    g = layout_a.groupBy("test_id").agg(
        F.max(order).alias("_last"), F.size(F.collect_set("source_file")).cast("int").alias("versions")
    )
    return g.select(
        "test_id",
        *[F.col(f"_last.{c}").alias(c) for c in UPSERT_COLUMNS if c != "test_id"],
        F.col("_last._sf").alias("version_file"),
        "versions",
    )


def file_rank(name: F.Column) -> F.Column:
    """The order in which drop files apply: by the date in their name (undated first), then by name."""
    return F.struct(file_date(name).alias("day"), name.alias("file"))


def tests_table(spark: SparkSession, path: str | None = None) -> StoredTable:
    """The stored current state of layout-A tests, by default a new one under the shared work folder."""
    return StoredTable(spark, path or work_dir(spark, "current-tests"), key="test_id")


def apply_lab_files(table: StoredTable, layout_a: DataFrame) -> DataFrame:
    """Merge all drop files the table hasn't seen yet; a row per new file tells what it changed."""
    lines = layout_a.select(*UPSERT_COLUMNS, F.col("source_file").alias("version_file"), "line_no")
    return apply_inputs(table, lines, "version_file", file_rank, ["line_no"])


def lab_results_upsert(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    """Bring the stored current state of all layout-A tests up to date with the drop files, and return it."""
    table = tests_table(spark, table_path)
    apply_lab_files(table, spread(read_raw(spark, root, "lab_results_a")))
    return table.read().select(*UPSERT_COLUMNS, "version_file", "versions")


def lab_results_upsert_incremental(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    """Apply new layout-A files to the stored current state and report tests inserted and replaced per file.

    A line of a late file that a later file already replaced counts as replaced.
    """
    report = apply_lab_files(tests_table(spark, table_path), spread(read_raw(spark, root, "lab_results_a")))
    replaced = (F.col("rows_replaced") + F.col("rows_outdated")).alias("rows_replaced")
    return report.select(F.col("version_file").alias("source_file"), F.col("keys").alias("tests"), "rows_inserted", replaced, "table_rows")


def parsed_current_tests(spark: SparkSession, root: str) -> DataFrame:
    cur = current_tests_from(spread(read_raw(spark, root, "lab_results_a")))
    return cur.withColumns(
        {"sample_ts": iso_timestamp(F.col("sample_time")), "completed_ts": iso_timestamp(F.col("completed_time"))}
    )


# --- turnaround reports --------------------------------------------------------------------


def lab_turnaround_daily_from(fact: DataFrame) -> DataFrame:
    h = F.col("turnaround_hours")
    return (
        fact.where(F.col("sample_date").isNotNull())
        .groupBy("sample_date", "test_type")
        .agg(
            F.count(F.lit(1)).alias("tests"),
            F.count_if(h >= 0).alias("completed"),
            F.avg(F.when(h >= 0, h)).alias("avg_turnaround_hours"),
            F.count_if(h > 24).alias("over_24h"),
            F.count_if(F.col("is_pending")).alias("pending"),
        )
    )


def lab_turnaround_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per sample day and test family: tests, completed, mean turnaround, over 24 h, pending."""
    return lab_turnaround_daily_from(G.gold_fact_lab_turnaround(spark, root, as_of))


def lab_turnaround_quantiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate p50, p90, p99 of completed turnaround per test family (mergeable sketches)."""
    fact = G.gold_fact_lab_turnaround(spark, root, as_of).where(F.col("turnaround_hours") >= 0)
    q = F.percentile_approx("turnaround_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact.groupBy("test_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "test_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def lab_workload_by_technician(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per technician and sample day: tests, completed tests and their mean turnaround."""
    t = parsed_current_tests(spark, root).where(F.col("sample_ts").isNotNull())
    tech = strip(F.col("lab_technician"))
    done = F.col("completed_ts").isNotNull() & (F.col("completed_ts") >= F.col("sample_ts"))
    return (
        t.select(
            F.when(tech.isNull() | (tech == ""), F.lit("UNASSIGNED")).otherwise(tech).alias("technician"),
            F.to_date("sample_ts").alias("sample_date"),
            done.alias("_done"),
            hours_between(F.col("sample_ts"), F.col("completed_ts")).alias("_h"),
        )
        .groupBy("technician", "sample_date")
        .agg(
            F.count(F.lit(1)).alias("tests"),
            F.count_if("_done").alias("completed"),
            F.avg(F.when(F.col("_done"), F.col("_h"))).alias("avg_turnaround_hours"),
        )
    )


def pending_lab_backlog(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per day between the first and last sample day: tests open at the next midnight, and new samples.

    A test is open at midnight ``M`` when sample ≤ M < completion (or no completion).
    Each test adds +1 at the first such midnight and -1 after the last one; the
    per-day deltas (one row per day, however many tests) are then summed in order.
    """
    t = parsed_current_tests(spark, root).where(F.col("sample_ts").isNotNull())
    s, c = F.col("sample_ts"), F.col("completed_ts")
    first_m = F.when(F.to_date(s).cast("timestamp_ntz") == s, F.to_date(s)).otherwise(F.date_add(F.to_date(s), 1))
    last_m = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), c))
    ev = t.select(first_m.alias("_m0"), last_m.alias("_m1"), F.to_date(s).alias("_sd"))
    plus = ev.select(F.date_sub("_m0", 1).alias("day"), F.lit(1).alias("d"))
    minus = ev.where(F.col("_m1").isNotNull() & (F.col("_m1") >= F.col("_m0"))).select(
        F.col("_m1").alias("day"), F.lit(-1).alias("d")
    )
    never = ev.where(F.col("_m1").isNotNull() & (F.col("_m1") < F.col("_m0"))).select(
        F.date_sub("_m0", 1).alias("day"), F.lit(-1).alias("d")
    )
    deltas = plus.unionByName(minus).unionByName(never).groupBy("day").agg(F.sum("d").alias("delta"))
    new = ev.groupBy(F.col("_sd").alias("day")).agg(F.count(F.lit(1)).alias("new_samples"))
    bounds = ev.agg(F.min("_sd").alias("lo"), F.max("_sd").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # The running balance is taken over every day that has a delta or is reported
    # (one row per calendar day, independent of the number of tests).
    all_days = spine.unionByName(deltas.select("day")).distinct().join(deltas, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = all_days.select("day", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("long").alias("backlog"))
    return spine.join(balance, "day").join(new, "day", "left").select(
        "day", "backlog", F.coalesce(F.col("new_samples"), F.lit(0)).cast("long").alias("new_samples")
    )


def patient_lab_history_latest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per patient and test family: tests, latest sample time, result category at that time."""
    fact = G.gold_fact_lab_turnaround(spark, root, as_of).where(
        F.col("patient_id").isNotNull() & F.col("sample_time").isNotNull()
    )
    neg_micros = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("sample_time"))
    best = F.min(F.struct(neg_micros.alias("k"), F.col("sample_time").alias("t"), F.col("result_category").alias("c")))
    return fact.groupBy("patient_id", "test_type").agg(F.count(F.lit(1)).alias("tests"), best.alias("_b")).select(
        "patient_id", "test_type", "tests", F.col("_b.t").alias("last_sample_time"), F.col("_b.c").alias("last_result_category")
    )


def distinct_patients_tested_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """HyperLogLog estimate of distinct patients tested per month and test family."""
    fact = G.gold_fact_lab_turnaround(spark, root, as_of).where(
        F.col("patient_id").isNotNull() & F.col("sample_date").isNotNull()
    )
    return fact.groupBy(F.trunc("sample_date", "month").alias("month_start"), "test_type").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("patients_estimate")
    )


# --- layout-B values -------------------------------------------------------------------------


def layout_b_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct layout-B lines with normalised type and unit and the numeric value (if any)."""
    b = keep_first(spread(read_raw(spark, root, "lab_results_b")), ["source_file", "lab_result_id"], [])
    v = strip(F.col("result_value"))
    return b.select(
        "source_file",
        "lab_result_id",
        "patient_id",
        collapse_ws(F.col("test_type")).alias("test_type"),
        collapse_ws(F.col("unit")).alias("unit"),
        F.col("result_value"),
        F.when(v.rlike(NUMERIC_TEXT), v.try_cast("double")).alias("value"),
    )


def value_stats_from(vals: DataFrame) -> DataFrame:
    numeric = F.col("value").isNotNull()
    return vals.groupBy("test_type", "unit").agg(
        F.count("value").alias("numeric_values"),
        F.count_if(F.col("result_value").isNotNull() & ~numeric).alias("non_numeric"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def lab_value_stats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean, sample stddev and range of numeric layout-B values per test type and unit."""
    return value_stats_from(layout_b_values(spark, root))


def lab_value_outliers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Layout-B lines whose value lies more than 3 sample deviations from its group mean.

    The group statistics are one row per (test type, unit) and are joined back
    with null-safe keys (null type or unit form groups of their own).
    """
    vals = layout_b_values(spark, root).where(F.col("value").isNotNull())
    stats = value_stats_from(vals).where(F.col("stddev") > 0).select(
        F.col("test_type").alias("_tt"), F.col("unit").alias("_u"), "mean", "stddev"
    )
    cond = vals["test_type"].eqNullSafe(stats["_tt"]) & vals["unit"].eqNullSafe(stats["_u"])
    j = vals.join(stats, cond, "inner")
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return j.where(F.abs(z) > OUTLIER_Z).select(
        "source_file", "lab_result_id", "patient_id", "test_type", "unit", "value", z.alias("z_score")
    )


# --- stays and wards -------------------------------------------------------------------------


def lab_results_during_stay(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each current layout-A test with the stay of its patient that contains the sample time.

    With overlapping stays the latest admission wins (then the smallest id). The
    lookup is a sweep per (patient, day): stays are expanded to the days they
    meet, and within each (patient, day) the running latest-started stay is found
    by a window; a test whose latest-started stay has already ended (nested
    overlapping stays) is resolved by a second, exact match against the stays of
    its (patient, day) only.
    """
    tests = parsed_current_tests(spark, root).where(
        F.col("patient_id").isNotNull() & F.col("sample_ts").isNotNull()
    ).select("test_id", "patient_id", F.col("sample_ts").alias("sample_time"))
    occ = A.occupancy(A.stays(spark, root, as_of), as_of).where(F.col("patient_id").isNotNull())
    stay_days = materialize(occ).select(
        "patient_id",
        "admission_id",
        "ward_id",
        "start",
        "end",
        F.explode(F.sequence(F.to_date("start"), F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))))).alias("day"),
    )
    t_ev = tests.select(
        "patient_id",
        F.to_date("sample_time").alias("day"),
        F.col("sample_time").alias("_t"),
        F.lit(1).alias("_k"),
        "test_id",
        F.lit(None).cast("struct<start:timestamp_ntz,neg_id:bigint,end:timestamp_ntz,id:bigint,ward:bigint>").alias("_s"),
        F.lit(None).cast("timestamp_ntz").alias("_end"),
    )
    s_ev = stay_days.select(
        "patient_id",
        "day",
        F.col("start").alias("_t"),
        F.lit(0).alias("_k"),
        F.lit(None).cast("long").alias("test_id"),
        F.struct(
            F.col("start").alias("start"),
            (-F.col("admission_id")).alias("neg_id"),
            F.col("end").alias("end"),
            F.col("admission_id").alias("id"),
            F.col("ward_id").alias("ward"),
        ).alias("_s"),
        F.col("end").alias("_end"),
    )
    w = (
        Window.partitionBy("patient_id", "day")
        .orderBy("_t", "_k", F.col("_s.neg_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    swept = materialize(
        t_ev.unionByName(s_ev)
        .withColumns({"_ls": F.last("_s", ignorenulls=True).over(w), "_me": F.max("_end").over(w)})
        .where(F.col("_k") == 1)
    )
    # Resolved: no stay contains the sample, or the latest-started stay still runs.
    resolved = swept.where(F.col("_me").isNull() | (F.col("_me") <= F.col("_t")) | (F.col("_ls.end") > F.col("_t")))
    hit = F.when(F.col("_ls.end") > F.col("_t"), F.col("_ls"))
    first = resolved.select("test_id", "patient_id", F.col("_t").alias("sample_time"), hit.alias("_stay"))
    nested = swept.where(~(F.col("_me").isNull() | (F.col("_me") <= F.col("_t")) | (F.col("_ls.end") > F.col("_t")))).select(
        "test_id", "patient_id", "day", F.col("_t").alias("sample_time")
    )
    cands = nested.join(stay_days, ["patient_id", "day"]).where(
        (F.col("start") <= F.col("sample_time")) & (F.col("end") > F.col("sample_time"))
    )
    second = cands.groupBy("test_id", "patient_id", "sample_time").agg(
        F.max(
            F.struct(
                F.col("start").alias("start"),
                (-F.col("admission_id")).alias("neg_id"),
                F.col("end").alias("end"),
                F.col("admission_id").alias("id"),
                F.col("ward_id").alias("ward"),
            )
        ).alias("_stay")
    )
    out = first.unionByName(second)
    return out.select(
        "test_id",
        "patient_id",
        "sample_time",
        F.col("_stay.id").alias("admission_id"),
        F.col("_stay.ward").alias("ward_id"),
        hours_between(F.col("_stay.start"), F.col("sample_time")).alias("hours_since_admission"),
    )


def lab_turnaround_by_ward(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Completed layout-B turnaround per ward type of the sample's admission and test name.

    Lines are reduced to one row per (admission, test name) before the join to the
    stays, so the join input is already aggregated.
    """
    labs = S.silver_lab_results(spark, root, as_of).where(
        F.col("lab_result_id").isNotNull() & (F.col("turnaround_hours") >= 0)
    )
    labs = keep_first(labs.select("source_file", "lab_result_id", "admission_id", "test_name", "turnaround_hours"), ["source_file", "lab_result_id"], [])
    per_adm = labs.groupBy("admission_id", "test_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("turnaround_hours").alias("s"), F.max("turnaround_hours").alias("m")
    )
    st = A.stays(spark, root, as_of).select("admission_id", "ward_id")
    wards = G.gold_dim_ward(spark, root, as_of).select("ward_id", "ward_type")
    j = per_adm.join(st, "admission_id", "left").join(wards, "ward_id", "left")
    wt = F.when(F.col("admission_id").isNull(), "OUTPATIENT").otherwise(F.coalesce(F.col("ward_type"), F.lit("UNASSIGNED")))
    g = j.groupBy(wt.alias("ward_type"), "test_name").agg(
        F.sum("n").alias("tests"), F.sum("s").alias("_s"), F.max("m").alias("max_turnaround_hours")
    )
    return g.select(
        "ward_type",
        "test_name",
        F.col("tests").cast("long").alias("tests"),
        (F.col("_s") / F.col("tests")).alias("avg_turnaround_hours"),
        "max_turnaround_hours",
    )


# --- audit sample and arrival checks ---------------------------------------------------------


def lab_audit_sample(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = 17, k: int = 50) -> DataFrame:
    """Up to ``k`` distinct lab lines per test family, uniformly at random for a given seed.

    Each line gets a seeded hash of its identity as a random key; the k smallest
    keys per family form the sample (salted two-level top-k, exact).
    """
    labs = S.silver_lab_results(spark, root, as_of)
    layout = F.when(F.col("test_id").isNotNull(), F.lit("A")).otherwise(F.lit("B"))
    ref = F.when(F.col("test_id").isNotNull(), F.col("line_no").cast("long")).otherwise(F.col("lab_result_id"))
    lines = labs.select(
        layout.alias("layout"),
        "source_file",
        ref.alias("line_ref"),
        "patient_id",
        C.test_type(F.col("test_name")).alias("test_type"),
        C.turnaround_category(F.col("turnaround_hours")).alias("turnaround_category"),
    )
    lines = keep_first(lines, ["layout", "source_file", "line_ref"], [])
    keyed = lines.withColumn("_key", F.xxhash64(F.lit(seed), "layout", "source_file", "line_ref"))
    picked = top_k(keyed, ["test_type"], [F.col("_key"), F.col("layout"), F.col("source_file"), F.col("line_ref")], k, salt_by=["_key"])
    return picked.select("test_type", "source_file", "line_ref", "patient_id", "turnaround_category")


def late_lab_arrivals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per drop file: rows, rows sampled more than a day before the file date, greatest lag."""
    a = spread(read_raw(spark, root, "lab_results_a")).select(F.lit("A").alias("layout"), "source_file", F.col("sample_time").alias("_st"))
    b = spread(read_raw(spark, root, "lab_results_b")).select(F.lit("B").alias("layout"), "source_file", F.col("collected_time").alias("_st"))
    rows = a.unionByName(b).select(
        "layout", "source_file", file_date(F.col("source_file")).alias("file_date"), F.to_date(iso_timestamp(F.col("_st"))).alias("_sd")
    )
    lag = F.datediff("file_date", "_sd")
    return rows.groupBy("layout", "source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_CURRENT_TESTS = f"""(
  SELECT test_id, patient_id, test_name, result, sample_time, completed_time, lab_technician,
         source_file AS version_file, CAST(versions AS INTEGER) AS versions
  FROM (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY {file_date_sql('source_file')} DESC NULLS LAST,
                                     source_file DESC, line_no DESC) AS rn,
               count(DISTINCT source_file) OVER (PARTITION BY test_id) AS versions
        FROM lab_results_a) x
  WHERE rn = 1)"""

LAB_RESULTS_UPSERT_SQL = f"SELECT * FROM {_CURRENT_TESTS} c"

_PARSED_TESTS = f"""(SELECT *, {iso_ts_sql('sample_time')} AS s, {iso_ts_sql('completed_time')} AS c FROM {_CURRENT_TESTS} ct)"""

LAB_TURNAROUND_DAILY_SQL = f"""
SELECT sample_date, test_type, count(*) AS tests, count(*) FILTER (WHERE turnaround_hours >= 0) AS completed,
       avg(turnaround_hours) FILTER (WHERE turnaround_hours >= 0) AS avg_turnaround_hours,
       count(*) FILTER (WHERE turnaround_hours > 24) AS over_24h, count(*) FILTER (WHERE is_pending) AS pending
FROM ({G.GOLD_FACT_LAB_TURNAROUND_SQL}) f WHERE sample_date IS NOT NULL GROUP BY 1, 2
"""

LAB_WORKLOAD_BY_TECHNICIAN_SQL = f"""
WITH t AS (SELECT CASE WHEN {strip_sql('lab_technician')} IS NULL OR {strip_sql('lab_technician')} = '' THEN 'UNASSIGNED'
                       ELSE {strip_sql('lab_technician')} END AS technician,
                  CAST(s AS DATE) AS sample_date, c IS NOT NULL AND c >= s AS done, {hours_sql('s', 'c')} AS h
           FROM {_PARSED_TESTS} p WHERE s IS NOT NULL)
SELECT technician, sample_date, count(*) AS tests, count(*) FILTER (WHERE done) AS completed,
       avg(h) FILTER (WHERE done) AS avg_turnaround_hours
FROM t GROUP BY 1, 2
"""

PENDING_LAB_BACKLOG_SQL = f"""
WITH t AS (SELECT s, c FROM {_PARSED_TESTS} p WHERE s IS NOT NULL),
days AS (SELECT CAST(g.d AS DATE) AS day FROM generate_series((SELECT date_trunc('day', min(s)) FROM t),
                                                              (SELECT date_trunc('day', max(s)) FROM t), INTERVAL 1 DAY) g(d))
SELECT day,
       (SELECT count(*) FROM t WHERE t.s <= CAST(day + 1 AS TIMESTAMP) AND (t.c IS NULL OR t.c > CAST(day + 1 AS TIMESTAMP))) AS backlog,
       (SELECT count(*) FROM t WHERE CAST(t.s AS DATE) = day) AS new_samples
FROM days
"""

PATIENT_LAB_HISTORY_LATEST_SQL = f"""
WITH f AS (SELECT * FROM ({G.GOLD_FACT_LAB_TURNAROUND_SQL}) x WHERE patient_id IS NOT NULL AND sample_time IS NOT NULL),
m AS (SELECT patient_id, test_type, count(*) AS tests, max(sample_time) AS last_sample_time FROM f GROUP BY 1, 2)
SELECT m.patient_id, m.test_type, m.tests, m.last_sample_time,
       (SELECT min(result_category) FROM f WHERE f.patient_id = m.patient_id AND f.test_type = m.test_type
          AND f.sample_time = m.last_sample_time) AS last_result_category
FROM m
"""



def _norm_sql(c: str) -> str:
    return f"lower(regexp_replace({strip_sql(c)}, '{WS}+', ' ', 'g'))"


_VALUES = f"""(SELECT source_file, lab_result_id, patient_id, {_norm_sql('test_type')} AS test_type, {_norm_sql('unit')} AS unit,
       result_value, CASE WHEN regexp_full_match({strip_sql('result_value')}, '-?\\d+(\\.\\d+)?')
                          THEN CAST({strip_sql('result_value')} AS DOUBLE) END AS value
  FROM (SELECT DISTINCT * FROM lab_results_b) b)"""

LAB_VALUE_STATS_SQL = f"""
SELECT test_type, unit, count(value) AS numeric_values,
       count(*) FILTER (WHERE result_value IS NOT NULL AND value IS NULL) AS non_numeric,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM {_VALUES} v GROUP BY 1, 2
"""

LAB_VALUE_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM {_VALUES} x WHERE value IS NOT NULL),
g AS (SELECT test_type, unit, avg(value) AS mean, stddev_samp(value) AS sd FROM v GROUP BY 1, 2)
SELECT v.source_file, v.lab_result_id, v.patient_id, v.test_type, v.unit, v.value, (v.value - g.mean) / g.sd AS z_score
FROM v JOIN g ON v.test_type IS NOT DISTINCT FROM g.test_type AND v.unit IS NOT DISTINCT FROM g.unit
WHERE g.sd > 0 AND abs((v.value - g.mean) / g.sd) > 3
"""

LAB_RESULTS_DURING_STAY_SQL = f"""
WITH t AS (SELECT test_id, patient_id, s AS sample_time FROM {_PARSED_TESTS} p WHERE patient_id IS NOT NULL AND s IS NOT NULL),
occ AS {A._OCC},
m AS (SELECT t.*, (SELECT o.admission_id FROM occ o WHERE o.patient_id = t.patient_id AND o.s <= t.sample_time
                   AND t.sample_time < o.e ORDER BY o.s DESC, o.admission_id LIMIT 1) AS admission_id FROM t)
SELECT m.test_id, m.patient_id, m.sample_time, m.admission_id, o.ward_id,
       CASE WHEN o.s IS NOT NULL THEN {hours_sql('o.s', 'm.sample_time')} END AS hours_since_admission
FROM m LEFT JOIN occ o ON o.admission_id = m.admission_id
"""

LAB_TURNAROUND_BY_WARD_SQL = f"""
WITH l AS (SELECT DISTINCT source_file, lab_result_id, admission_id, test_name, turnaround_hours
           FROM ({S.SILVER_LAB_RESULTS_SQL}) s WHERE lab_result_id IS NOT NULL AND turnaround_hours >= 0),
st AS (SELECT DISTINCT admission_id, ward_id FROM ({G.GOLD_FACT_ADMISSIONS_SQL}) f)
SELECT CASE WHEN l.admission_id IS NULL THEN 'OUTPATIENT' ELSE coalesce(w.ward_type, 'UNASSIGNED') END AS ward_type,
       l.test_name, count(*) AS tests, avg(l.turnaround_hours) AS avg_turnaround_hours,
       max(l.turnaround_hours) AS max_turnaround_hours
FROM l LEFT JOIN st USING (admission_id) LEFT JOIN ({G.GOLD_DIM_WARD_SQL}) w ON w.ward_id = st.ward_id
GROUP BY 1, 2
"""

LATE_LAB_ARRIVALS_SQL = f"""
WITH r AS (SELECT 'A' AS layout, source_file, sample_time AS st FROM lab_results_a
           UNION ALL SELECT 'B', source_file, collected_time FROM lab_results_b),
p AS (SELECT layout, source_file, {file_date_sql('source_file')} AS file_date, CAST({iso_ts_sql('st')} AS DATE) AS sd FROM r)
SELECT layout, source_file, file_date, count(*) AS rows, count(*) FILTER (WHERE date_diff('day', sd, file_date) > 1) AS late_rows,
       CAST(max(date_diff('day', sd, file_date)) AS INTEGER) AS max_lag_days
FROM p GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {
    "lab_results_upsert": LAB_RESULTS_UPSERT_SQL,
    "lab_turnaround_daily": LAB_TURNAROUND_DAILY_SQL,
    "lab_workload_by_technician": LAB_WORKLOAD_BY_TECHNICIAN_SQL,
    "pending_lab_backlog": PENDING_LAB_BACKLOG_SQL,
    "patient_lab_history_latest": PATIENT_LAB_HISTORY_LATEST_SQL,
    "lab_value_stats": LAB_VALUE_STATS_SQL,
    "lab_value_outliers": LAB_VALUE_OUTLIERS_SQL,
    "lab_results_during_stay": LAB_RESULTS_DURING_STAY_SQL,
    "lab_turnaround_by_ward": LAB_TURNAROUND_BY_WARD_SQL,
    "late_lab_arrivals": LATE_LAB_ARRIVALS_SQL,
}
