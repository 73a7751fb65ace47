"""Patient master-data jobs: duplicate report, type-2 history and record linkage."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import DEFAULT_AS_OF
from carelake.operators.dedup import keep_first
from carelake.oracle import AS_OF as _T
from carelake.oracle import WS, strip_sql, title_sql
from carelake.plans import silver as S
from carelake.session import materialize, work_dir
from carelake.sources.raw import latest_snapshot, read_raw
from carelake.sources.stored import StoredTable

VERSIONED = ["first_name", "last_name", "gender", "date_of_birth", "contact_number"]
RAW_ATTRIBUTES = ["first_name", "last_name", "gender", "dob", "contact_number"]


def patient_duplicate_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ids on several lines of the latest extract: lines, distinct versions and the kept line."""
    latest = latest_snapshot(read_raw(spark, root, "patients"), as_of)
    g = latest.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.struct(*RAW_ATTRIBUTES)).alias("versions"),
        F.min(F.struct("source_file", "line_no")).alias("_k"),
    )
    return g.where(F.col("line_count") > 1).select(
        "patient_id", "line_count", "versions", F.col("_k.source_file").alias("kept_file"), F.col("_k.line_no").alias("kept_line")
    )


def cleaned_extracts(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every extract cleaned as silver patients are: one row per (snapshot date, patient id)."""
    first = keep_first(raw.where(F.col("patient_id").isNotNull()), ["snapshot_date", "patient_id"], ["source_file", "line_no"])
    return S.clean_patient_rows(first, as_of).select("patient_id", *VERSIONED, "snapshot_date")


def versions_from(cleaned: DataFrame) -> DataFrame:
    """Type-2 versions: a new version wherever attributes differ from the previous extract."""
    w = Window.partitionBy("patient_id").orderBy("snapshot_date")
    prev = F.lag(F.struct(*VERSIONED)).over(w)
    changed = prev.isNull() | ~F.struct(*VERSIONED).eqNullSafe(prev)
    starts = cleaned.withColumn("_new", changed).where(F.col("_new"))
    w2 = Window.partitionBy("patient_id").orderBy("snapshot_date")
    out = starts.withColumn("valid_to", F.lead("snapshot_date").over(w2))
    return out.select(
        "patient_id",
        *VERSIONED,
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


HISTORY_COLUMNS = ["patient_id", *VERSIONED, "valid_from", "valid_to", "is_current"]


def history_table(spark: SparkSession, path: str | None = None) -> StoredTable:
    """The stored type-2 history: open versions in buckets, closed ones beside them, never written again."""
    return StoredTable(spark, path or work_dir(spark, "patient-history"), key="patient_id")


def merge_extract(table: StoredTable, extract: DataFrame, day: datetime.date) -> None:
    """Merge one cleaned extract, newer than all merged so far, into the stored history.

    An open version whose attributes differ is closed at the extract's date and a new one
    opened; patients the extract lacks keep theirs.
    """
    new = extract.select("patient_id", F.struct(*VERSIONED).alias("_new"))
    touched = [row[0] for row in new.select(table.bucket()).distinct().collect()]
    if table.state().version:
        old = table.read(touched, added=False).select("patient_id", F.struct(*VERSIONED).alias("_old"), "valid_from")
        both = new.join(old, "patient_id", "full")
    else:
        both = new.withColumns({"_old": F.lit(None).cast(new.schema["_new"].dataType), "valid_from": F.lit(None).cast("date")})
    stays = F.col("_old").isNotNull() & (F.col("_new").isNull() | F.col("_new").eqNullSafe(F.col("_old")))
    both = materialize(both.withColumn("_stays", stays))

    def versions(attributes: F.Column, start: F.Column, end: F.Column) -> list[F.Column]:
        return ["patient_id", *[attributes[c].alias(c) for c in VERSIONED], start.alias("valid_from"), end.cast("date").alias("valid_to"), end.isNull().alias("is_current")]

    kept = F.when(F.col("_stays"), F.col("_old")).otherwise(F.col("_new"))
    still_open = both.select(*versions(kept, F.when(F.col("_stays"), F.col("valid_from")).otherwise(F.lit(day)), F.lit(None)))
    closed = both.where(F.col("_old").isNotNull() & ~F.col("_stays")).select(*versions(F.col("_old"), F.col("valid_from"), F.lit(day)))
    table.change(still_open, touched, [str(day)], added=closed)


def merge_new_extracts(table: StoredTable, patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> list[datetime.date]:
    """Merge the extracts the history hasn't seen yet, one after the other, and return their dates.

    The history can't take in an extract older than one it holds, because closed versions are final.
    """
    applied = table.state().applied
    days = sorted(row[0] for row in patients.select("snapshot_date").distinct().collect())
    new = [day for day in days if str(day) not in applied]
    if new and applied and str(new[0]) < max(applied):
        raise ValueError(f"The extract of {new[0]} is older than that of {max(applied)}, which is merged already.")
    for day in new:
        merge_extract(table, cleaned_extracts(patients.where(F.col("snapshot_date") == F.lit(day)), as_of), day)
    return new


def patient_history_scd2(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    """Bring the stored type-2 history of patient attributes up to date with the extracts, and return it."""
    table = history_table(spark, table_path)
    merge_new_extracts(table, read_raw(spark, root, "patients"), as_of)
    return table.read().select(*HISTORY_COLUMNS)


def patient_history_scd2_merge(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    """Merge new patient extracts into the stored history and report versions opened and closed per extract."""
    table, patients = history_table(spark, table_path), read_raw(spark, root, "patients")
    merged = spark.createDataFrame([(day,) for day in merge_new_extracts(table, patients, as_of)], "snapshot_date date")
    extracts = patients.groupBy("snapshot_date").agg(F.count_distinct("patient_id").alias("patients"))
    opened = table.read().groupBy(F.col("valid_from").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("versions_opened"))
    closed = table.read().groupBy(F.col("valid_to").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("versions_closed"))
    # One row per extract, so a single ordered pass is cheap.
    report = extracts.join(opened, "snapshot_date", "left").join(closed, "snapshot_date", "left").fillna(0)
    still_open = F.sum(F.col("versions_opened") - F.col("versions_closed")).over(Window.orderBy("snapshot_date"))
    report = report.select("*", (F.col("patients") - F.col("versions_opened")).alias("versions_kept"), still_open.alias("open_versions"))
    return report.join(F.broadcast(merged), "snapshot_date", "left_semi").select(
        "snapshot_date", "patients", "versions_opened", "versions_closed", "versions_kept", "open_versions"
    )


def linked_ids(patients: DataFrame) -> DataFrame:
    """Clusters of ids sharing normalised first name, last name and birth date.

    Silver holds one row per id, so each id carries exactly one (name, birth date)
    key and the transitive closure of "equal key" is the group of that key: one
    aggregate gives every cluster, with no iterative graph search. Ids with an
    incomplete key stay alone.
    """

    def norm(c: str) -> F.Column:
        return F.lower(F.regexp_replace(F.col(c), r"(?U)\s+", ""))

    fn, ln, dob = norm("first_name"), norm("last_name"), F.col("date_of_birth")
    linkable = fn.isNotNull() & (fn != "") & ln.isNotNull() & (ln != "") & dob.isNotNull()
    keyed = patients.select("patient_id", F.when(linkable, F.struct(fn.alias("f"), ln.alias("l"), dob.alias("d"))).alias("_key"))
    clusters = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.min("patient_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    j = keyed.join(clusters, "_key", "left")
    return j.select(
        "patient_id",
        F.coalesce(F.col("cluster_id"), F.col("patient_id")).alias("cluster_id"),
        F.coalesce(F.col("cluster_size"), F.lit(1)).cast("long").alias("cluster_size"),
    )


def patient_record_linkage(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patient ids that denote one person: the cluster of each id, named by its smallest, and its size."""
    return linked_ids(S.silver_patients(spark, root, as_of, report=False).where(F.col("patient_id").isNotNull()))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

PATIENT_DUPLICATE_REPORT_SQL = f"""
WITH l AS (SELECT * FROM patients WHERE snapshot_date =
             (SELECT max(snapshot_date) FROM patients WHERE snapshot_date <= CAST({_T} AS DATE)))
SELECT patient_id, count(*) AS line_count,
       count(DISTINCT (first_name, last_name, gender, dob, contact_number)) AS versions,
       arg_min(source_file, (source_file, line_no)) AS kept_file, arg_min(line_no, (source_file, line_no)) AS kept_line
FROM l GROUP BY patient_id HAVING count(*) > 1
"""

PATIENT_RECORD_LINKAGE_SQL = f"""
WITH p AS (SELECT patient_id, lower(regexp_replace(first_name, '{WS}+', '', 'g')) AS f,
                  lower(regexp_replace(last_name, '{WS}+', '', 'g')) AS l, date_of_birth AS d
           FROM ({S.SILVER_PATIENTS_SQL}) s WHERE patient_id IS NOT NULL),
k AS (SELECT *, f IS NOT NULL AND f <> '' AND l IS NOT NULL AND l <> '' AND d IS NOT NULL AS linkable FROM p)
SELECT patient_id,
       CASE WHEN linkable THEN min(patient_id) OVER (PARTITION BY f, l, d, linkable) ELSE patient_id END AS cluster_id,
       CASE WHEN linkable THEN count(*) OVER (PARTITION BY f, l, d, linkable) ELSE 1 END AS cluster_size
FROM k
"""

_ALL_EXTRACTS = f"""(
  SELECT patient_id, {title_sql(strip_sql('first_name'))} AS first_name, {title_sql(strip_sql('last_name'))} AS last_name,
         CASE WHEN upper({strip_sql('gender')}) IN ('M', 'F', 'OTHER') THEN upper({strip_sql('gender')}) ELSE 'OTHER' END AS gender,
         CASE WHEN regexp_full_match(dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T00:00:00)?') THEN try_cast(dob[1:10] AS DATE) END AS date_of_birth,
         contact_number, snapshot_date
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, patient_id ORDER BY source_file, line_no) AS rn
        FROM patients WHERE patient_id IS NOT NULL) x WHERE rn = 1)"""

PATIENT_HISTORY_SCD2_SQL = f"""
WITH e AS (SELECT *, lag((first_name, last_name, gender, date_of_birth, contact_number))
                       OVER (PARTITION BY patient_id ORDER BY snapshot_date) AS prev FROM {_ALL_EXTRACTS} a),
v AS (SELECT * FROM e WHERE prev IS NULL OR prev IS DISTINCT FROM (first_name, last_name, gender, date_of_birth, contact_number))
SELECT patient_id, first_name, last_name, gender, date_of_birth, contact_number, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY patient_id ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY patient_id ORDER BY snapshot_date) IS NULL AS is_current
FROM v
"""

REFERENCE_SQL = {
    "patient_duplicate_report": PATIENT_DUPLICATE_REPORT_SQL,
    "patient_record_linkage": PATIENT_RECORD_LINKAGE_SQL,
    "patient_history_scd2": PATIENT_HISTORY_SCD2_SQL,
}
