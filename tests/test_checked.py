"""Damaged files among good ones, exact archives and the inventory of a mixed lake."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from carelake.plans.inventory import inventory
from carelake.plans.refresh import daily_refresh
from carelake.sources.checked import archive_files, check_csv_files
from carelake.sources.csv_drops import read_csv_by_header

# Made-up deliveries, most of them damaged on purpose.
GOOD = 'test_id,result\n1,"a, ""b"" and a long text, with, many, commas"\n2,ok'.encode()
FILES = {
    "lab_results_2025-11-01_01.csv": GOOD,
    "lab_results_2025-11-01_02.csv.gz": gzip.compress(GOOD),
    "lab_results_2025-11-02_01.csv.gz": gzip.compress(GOOD * 50)[:-12],
    "lab_results_2025-11-02_02.csv": GOOD[:30],
    "lab_results_2025-11-02_03.csv": b"test_id,result\n1,ok\n2",
    "lab_results_2025-11-02_04.csv": "test_id,result\n1,é".encode("latin-1"),
    "no_date.csv": b"\n",
}


@pytest.fixture
def drops(scratch):
    os.makedirs(scratch + "/drops/later")
    for i, (name, content) in enumerate(FILES.items()):
        with open(f"{scratch}/drops/{'later/' if i % 2 else ''}{name}", "wb") as f:
            f.write(content)
    return scratch + "/drops"


def test_damaged_files_are_reported_and_the_others_read(spark, drops):
    found = {os.path.basename(r.path): r for r in check_csv_files(spark, drops).collect()}
    assert [found[name].problem is None for name in FILES] == [True, True, False, False, False, False, False]
    assert found["lab_results_2025-11-01_01.csv"].header == ["test_id", "result"]
    rows = read_csv_by_header(spark, drops)
    assert rows.columns == ["test_id", "result", "source_file", "line_no"]
    assert sorted(tuple(r) for r in rows.collect()) == sorted(
        (i, text, name, n) for name in list(FILES)[:2] for n, (i, text) in enumerate([("1", 'a, "b" and a long text, with, many, commas'), ("2", "ok")], 1)
    )


def test_the_archive_holds_the_same_bytes(spark, drops, scratch):
    for _ in range(2):
        copies = {r.source_file: r for r in archive_files(spark, drops, scratch + "/archive").collect()}
        assert {n: r.sha256 for n, r in copies.items()} == {n: hashlib.sha256(c).hexdigest() for n, c in FILES.items()}
    assert copies["no_date.csv"].delivered == "undated" and copies["no_date.csv"].bytes == 1


def test_inventory_counts_every_format(spark, sf001, scratch):
    report = {(r.layer, r.table_name): r.row_count for r in daily_refresh(spark, sf001, lake_root=scratch + "/lake").collect()}
    got = {(r.layer, r.dataset): r for r in inventory(spark, scratch + "/lake").collect()}
    # Relational extracts are landed twice, as Parquet and as CSV.
    landed = sum(got["bronze", t].records for t in ("patients", "admissions", "wards"))
    assert landed == 2 * report["bronze", "land_relational_extract"]
    assert got["bronze", "lab_results"].records == 2 * report["bronze", "land_lab_drops"]
    for layer, table in report:
        if layer in ("silver", "gold"):
            assert got[layer, table].records == report[layer, table], table
    size = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(scratch + "/lake") for f in files if not f.startswith((".", "_")))
    assert got["TOTAL", "TOTAL"].bytes == size
