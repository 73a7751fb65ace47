"""Each query against its independent DuckDB formulation on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from carelake.oracle import reference_sql
from carelake.plans import admissions, dashboard, labs, lake, pathways, patients, pharmacy, quality, refresh, reports, warehouse
from carelake.sources import landing

RAW = ["patients", "wards", "admissions", "pharmacy_stock", "pharmacy_feed", "lab_results_a", "lab_results_b"]

QUERIES = {
    **{n: getattr(lake, n) for n in dir(lake) if n.startswith(("silver_", "gold_"))},
    **{n: getattr(reports, n) for n in dir(reports) if not n.startswith("_")},
    **{n: getattr(admissions, n) for n in dir(admissions) if not n.startswith("_")},
    **{n: getattr(labs, n) for n in dir(labs) if not n.startswith("_")},
    **{n: getattr(pharmacy, n) for n in dir(pharmacy) if not n.startswith("_")},
    **{n: getattr(patients, n) for n in dir(patients) if not n.startswith("_")},
    **{n: getattr(quality, n) for n in dir(quality) if not n.startswith("_")},
    **{n: getattr(landing, n) for n in ["land_relational_extract", "land_lab_drops", "land_pharmacy_feed"]},
    "warehouse_full_reload": warehouse.warehouse_full_reload,
    "warehouse_load_rejects": warehouse.warehouse_load_rejects,
    "daily_refresh": refresh.daily_refresh,
    "patient_timeline": pathways.patient_timeline,
    "diagnostic_waiting_times": pathways.diagnostic_waiting_times,
    "operations_dashboard_daily": dashboard.operations_dashboard_daily,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(f"{v:.3g}" if isinstance(v, float) else v for v in row))


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf01, duck, name):
    sql = reference_sql()[name]
    want = _rows(duck.execute(sql).fetchall())
    got = _rows(tuple(r) for r in QUERIES[name](spark, sf01).collect())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]
