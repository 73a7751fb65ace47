"""Reference SQL for DuckDB, gathered from the plan modules.

Each plan module states, as top-level ``*_SQL`` constants collected in its
``REFERENCE_SQL`` mapping, an independent SQL formulation of what some of its
queries return, over the raw tables registered as views under their own names.
The helpers below spell the shared column rules in DuckDB's dialect so that each
statement stays self-contained text.
"""

from __future__ import annotations

import importlib

PLAN_MODULES = ["silver", "gold", "reports", "admissions", "labs", "pharmacy", "patients", "quality", "warehouse", "refresh", "dashboard", "pathways"]

AS_OF = "TIMESTAMP '2025-12-31 06:00:00'"

# White space as Unicode defines it, spelled for RE2.
WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
ISO_RE = r"^(\d{4}-\d{2}-\d{2})(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?))?(Z|[+-]\d{2}:\d{2})?$"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def title_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform("
        rf"regexp_extract_all({col}, '(\p{{L}}+|\P{{L}}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') END"
    )


def iso_ts_sql(col: str) -> str:
    """ISO text to UTC wall-clock TIMESTAMP, null outside the grammar."""
    local = (
        f"try_cast(regexp_extract({col}, '{ISO_RE}', 1) || "
        f"CASE WHEN regexp_extract({col}, '{ISO_RE}', 2) <> '' THEN ' ' || regexp_extract({col}, '{ISO_RE}', 2) ELSE '' END"
        " AS TIMESTAMP)"
    )
    zone = f"regexp_extract({col}, '{ISO_RE}', 3)"
    minutes = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({zone}[2:3] AS INTEGER) * 60 + CAST({zone}[5:6] AS INTEGER)) END"
    )
    return f"CASE WHEN regexp_full_match({col}, '{ISO_RE}') THEN {local} - to_minutes(CAST({minutes} AS BIGINT)) END"


def hours_sql(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a})) / 3600000000.0"


def half_even_sql(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def date_key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def file_date_sql(col: str) -> str:
    return rf"try_cast(regexp_extract({col}, '(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE)"


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"carelake.plans.{name}")
        out.update(getattr(mod, "REFERENCE_SQL", {}))
    out.update(importlib.import_module("carelake.sources.landing").REFERENCE_SQL)
    return out
