"""Column-level rules: text cleaning, time parsing, rounding and classification.

Every function maps Columns to a Column and stays inside the JVM, so the rules
run under whole-stage code generation with no Python worker.
"""

from carelake.functions.classify import (
    age_group,
    capacity_category,
    drug_category,
    gender_code,
    result_category,
    stay_category,
    stock_level_category,
    test_type,
    triage_colour,
    turnaround_category,
    ward_type,
)
from carelake.functions.numeric import clamp, half_even, safe_ratio, text_to_number
from carelake.functions.text import collapse_ws, strip, title_case
from carelake.functions.times import (
    as_of_date,
    as_of_ts,
    date_key,
    hours_between,
    iso_date,
    iso_timestamp,
    utc_instant,
)

__all__ = [
    "age_group",
    "as_of_date",
    "as_of_ts",
    "capacity_category",
    "clamp",
    "collapse_ws",
    "date_key",
    "drug_category",
    "gender_code",
    "half_even",
    "hours_between",
    "iso_date",
    "iso_timestamp",
    "result_category",
    "safe_ratio",
    "stay_category",
    "stock_level_category",
    "strip",
    "test_type",
    "text_to_number",
    "title_case",
    "triage_colour",
    "turnaround_category",
    "utc_instant",
    "ward_type",
]
