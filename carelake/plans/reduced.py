"""Build the gold tables from extracts that lack optional columns.

``DERIVED`` says which columns each computed column comes from. What an absent column feeds, directly or
through others, is missing from gold, instead of holding nulls and defaults that look like data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake import DEFAULT_AS_OF
from carelake.operators.columns import normalise_columns, select_present
from carelake.plans import gold as G
from carelake.plans import lake as K
from carelake.plans import silver as S
from carelake.session import work_dir
from carelake.sources.raw import RAW_SCHEMAS, latest_snapshot

# Needed to tell rows apart and to choose among repeated ones.
REQUIRED = {"patient_id", "ward_id", "admission_id", "drug_id", "test_id", "lab_result_id", "snapshot_date", "source_file", "line_no"}

DERIVED = {
    "patients": {"date_of_birth": ["dob"], "age": ["date_of_birth"], "age_group": ["age"]},
    "wards": {"ward_type": ["ward_name"], "capacity_category": ["capacity"]},
    "pharmacy_stock": {
        "drug_category": ["category"],
        "reorder_level": ["threshold"],
        "stockout_risk": ["current_stock", "threshold"],
        "stock_percentage": ["current_stock", "threshold"],
        "days_of_supply": ["current_stock", "threshold"],
        "stock_level_category": ["stock_percentage"],
        "days_until_expiry": ["expiry_date"],
        "expiry_risk": ["days_until_expiry"],
        "expiry_date_id": ["expiry_date"],
        "last_updated_date": ["last_updated"],
        "last_updated_date_id": ["last_updated_date"],
    },
    "admissions": {
        "length_of_stay_hours": ["admission_time", "discharge_time"],
        "length_of_stay_days": ["length_of_stay_hours"],
        "stay_category": ["length_of_stay_days"],
        "is_active": ["discharge_time"],
        "admission_date": ["admission_time"],
        "admission_date_id": ["admission_date"],
        "discharge_date": ["discharge_time"],
        "discharge_date_id": ["discharge_date"],
    },
    "lab_results": {
        "turnaround_hours": ["sample_time", "completed_time"],
        "turnaround_category": ["turnaround_hours"],
        "is_pending": ["completed_time"],
        "result_category": ["result"],
        "test_type": ["test_name"],
        "sample_date": ["sample_time"],
        "sample_date_id": ["sample_date"],
        "completed_date": ["completed_time"],
        "completed_date_id": ["completed_date"],
    },
}

GOLD = {
    "dim_patient": ("patients", G.dim_patient_from),
    "dim_ward": ("wards", G.dim_ward_from),
    "dim_drug": ("pharmacy_stock", G.dim_drug_from),
    "fact_admissions": ("admissions", G.fact_admissions_from),
    "fact_lab_turnaround": ("lab_results", G.fact_lab_turnaround_from),
    "fact_pharmacy_stock": ("pharmacy_stock", G.fact_pharmacy_stock_from),
}


def lost_columns(absent: set[str], derived: dict[str, list[str]]) -> set[str]:
    """The absent columns and all that derive from any of them."""
    lost, before = set(absent), set()
    while lost != before:
        before = set(lost)
        lost |= {column for column, sources in derived.items() if lost & set(sources)}
    return lost


def _completed(table: str, df: DataFrame) -> tuple[DataFrame, set[str]]:
    """The extract with its absent columns as nulls, and the names of these."""
    df = normalise_columns(df)
    absent = {f.name: f.dataType for f in StructType.fromDDL(RAW_SCHEMAS[table]) if f.name not in df.columns}
    if table == "patients" and "date_of_birth" in df.columns:
        absent.pop("dob", None)
    if REQUIRED & set(absent):
        raise ValueError(f"{table} can't do without {', '.join(sorted(REQUIRED & set(absent)))}")
    return df.withColumns({name: F.lit(None).cast(kind) for name, kind in absent.items()}), set(absent)


def gold_from_extracts(tables: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF, lake_root: str | None = None) -> DataFrame:
    """Publish the six gold tables without the columns whose sources the extracts lack, and report these.

    ``tables`` holds the raw tables by name. If either lab layout lacks a column, what it feeds is missing for both. Rows and
    all other columns are those of the full tables. They go to ``lake_root``, by default a new folder, apart from the full ones.
    """
    spark = tables["patients"].sparkSession
    lake_root = lake_root or work_dir(spark, "lake-reduced")
    full, absent = {}, {}
    for name, df in tables.items():
        if name in RAW_SCHEMAS:
            full[name], absent[name] = _completed(name, df)
    silver = {
        "patients": S.clean_patients(latest_snapshot(full["patients"], as_of), as_of),
        "wards": S.clean_wards(latest_snapshot(full["wards"], as_of), as_of),
        "admissions": S.clean_admissions(latest_snapshot(full["admissions"], as_of), as_of),
        "pharmacy_stock": S.clean_pharmacy(latest_snapshot(full["pharmacy_stock"], as_of), as_of),
        "lab_results": S.clean_lab_results(S.union_lab_layouts(full["lab_results_a"], full["lab_results_b"]), as_of),
    }
    absent["lab_results"] = absent["lab_results_a"] | {S.LAB_B_RENAMES.get(c, c) for c in absent["lab_results_b"]}
    report = []
    for name, (source, build) in GOLD.items():
        gold = build(silver[source], as_of)
        lost = lost_columns(absent[source], DERIVED[source])
        stored = K.publish_gold(select_present(gold, [c for c in gold.columns if c not in lost]), lake_root, f"gold_{name}")
        report.append((name, stored.count(), sorted(lost & set(gold.columns))))
    return spark.createDataFrame(report, "table_name string, row_count long, missing_columns array<string>")
