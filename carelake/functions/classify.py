"""Classification rules as data, applied by four generic operators.

``lookup`` maps exact keys, ``keyword_match`` applies an ordered list of
substring rules (first match wins), ``band`` applies ordered thresholds (first
match wins). All compile to a ``CASE WHEN`` chain inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import strip

# Triage codes 1-5 and their colours.
TRIAGE_COLOURS = {"1": "RED", "2": "ORANGE", "3": "YELLOW", "4": "GREEN", "5": "BLUE"}

# Lab result words and their categories.
RESULT_CATEGORIES = {
    "normal": "NORMAL",
    "abnormal": "ABNORMAL",
    "critical": "CRITICAL",
    "pending": "PENDING",
    "positive": "POSITIVE",
    "negative": "NEGATIVE",
}

# Raw drug categories (lower case) and their therapeutic groups.
DRUG_GROUPS = {
    "analgesic": "PAIN_RELIEF",
    "antibiotic": "ANTIBIOTIC",
    "antidiabetic": "DIABETES",
    "antihypertensive": "BLOOD_PRESSURE",
    "antidepressant": "MENTAL_HEALTH",
    "vitamin": "SUPPLEMENT",
}

# Ward-type keywords, in rule order; matched as substrings of the lower-cased name.
WARD_TYPE_RULES = [
    ("ICU", ["icu", "intensive", "critical"]),
    ("SURGICAL", ["surgical", "surgery"]),
    ("MEDICAL", ["medical", "medicine"]),
    ("PEDIATRIC", ["pediatric", "children", "child"]),
    ("MATERNITY", ["maternity", "obgyn", "labor"]),
    ("EMERGENCY", ["emergency", "er", "a&e"]),
]

# Test-family keywords, in rule order; matched as substrings of the lower-cased test name.
TEST_TYPE_RULES = [
    ("BLOOD_TEST", ["blood", "cbc", "hemoglobin"]),
    ("URINE_TEST", ["urine", "urinalysis"]),
    ("IMAGING", ["x-ray", "xray", "radiography"]),
    ("ADVANCED_IMAGING", ["mri", "ct", "scan"]),
    ("MICROBIOLOGY", ["culture", "microbiology"]),
]

# Triage words and their colours, used by the case-insensitive lookup.
TRIAGE_WORDS = {
    "red": "RED",
    "orange": "ORANGE",
    "yellow": "YELLOW",
    "green": "GREEN",
    "blue": "BLUE",
    "critical": "RED",
    "urgent": "ORANGE",
    "semi-urgent": "YELLOW",
    "non-urgent": "GREEN",
}

# Genders kept as they are after upper-casing; everything else is OTHER.
GENDERS = ["M", "F", "OTHER"]


def lookup(c: Column, mapping: dict[str, str], default: str | None) -> Column:
    """Exact-key lookup with a default for unknown keys and null."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value))) if expr is None else expr.when(c == key, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def keyword_match(c: Column, rules: Sequence[tuple[str, Iterable[str]]], default: str) -> Column:
    """First rule with a keyword occurring in ``c`` wins; null or no match gives ``default``."""
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = c.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def band(c: Column, bands: Sequence[tuple[str, object]], default: str | None) -> Column:
    """Ordered banding: ``bands`` is a list of (predicate builder or Column, label)."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def gender_code(c: Column) -> Column:
    """Strip and upper-case; ``M``, ``F`` and ``OTHER`` stay, anything else (null too) is ``OTHER``."""
    g = F.upper(strip(c))
    return F.when(g.isin(*GENDERS), g).otherwise(F.lit("OTHER"))


def triage_colour(c: Column, lenient: bool = False) -> Column:
    """Exactly ``1``..``5`` map to colours; words, padded digits, ``3.0`` and null are UNKNOWN.

    With ``lenient`` the text is stripped and lower-cased first, a whole number
    such as ``3.0`` counts as its digit, and the colour and urgency words map too.
    """
    if not lenient:
        return lookup(F.upper(c), TRIAGE_COLOURS, "UNKNOWN")
    t = F.lower(strip(c))
    digit = F.when(t.rlike(r"^[1-5](\.0+)?$"), F.substring(t, 1, 1))
    return F.coalesce(lookup(digit, TRIAGE_COLOURS, None), lookup(t, TRIAGE_WORDS, None), F.lit("UNKNOWN"))


def result_category(result_lower: Column) -> Column:
    """Category of a stripped, lower-cased lab result; unknown and null give OTHER."""
    return lookup(result_lower, RESULT_CATEGORIES, "OTHER")


def drug_category(category: Column) -> Column:
    """Therapeutic group of a raw drug category, compared in lower case; else OTHER."""
    return lookup(F.lower(category), DRUG_GROUPS, "OTHER")


def keyword_match_words(c: Column, rules, default: str, whole_words: set[str]) -> Column:
    """As ``keyword_match``, but the keywords in ``whole_words`` must stand alone, with no letter or digit beside them."""
    expr = None
    for label, kws in rules:
        cond = None
        for w in kws:
            hit = c.rlike(r"(^|[^\p{L}\p{Nd}])" + w + r"([^\p{L}\p{Nd}]|$)") if w in whole_words else c.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def ward_type(ward_name: Column, whole_word_er: bool = False) -> Column:
    """Ward type inferred from keywords in the lower-cased name; else GENERAL.

    By default every keyword matches anywhere, so ``General Ward`` is EMERGENCY;
    with ``whole_word_er`` the keyword ``er`` must stand as a word.
    """
    if whole_word_er:
        return keyword_match_words(F.lower(ward_name), WARD_TYPE_RULES, "GENERAL", {"er"})
    return keyword_match(F.lower(ward_name), WARD_TYPE_RULES, "GENERAL")


def test_type(test_name: Column, whole_word_ct: bool = False) -> Column:
    """Test family from keywords in the lower-cased test name; else OTHER.

    By default ``ct`` matches inside words (``Electrolytes``); with ``whole_word_ct``
    it must stand as a word.
    """
    if whole_word_ct:
        return keyword_match_words(F.lower(test_name), TEST_TYPE_RULES, "OTHER", {"ct"})
    return keyword_match(F.lower(test_name), TEST_TYPE_RULES, "OTHER")


def age_group(age: Column, match_labels: bool = False) -> Column:
    """Age bands, left-closed; ages 100 and over and null have no band.

    With ``match_labels`` the bands follow their labels (18 is ``0-18``, 19 starts
    ``19-30``) and every age from 76 up is ``75+``.
    """
    if match_labels:
        return band(
            age,
            [
                ((age >= 0) & (age <= 18), "0-18"),
                ((age >= 19) & (age <= 30), "19-30"),
                ((age >= 31) & (age <= 45), "31-45"),
                ((age >= 46) & (age <= 60), "46-60"),
                ((age >= 61) & (age <= 75), "61-75"),
                (age > 75, "75+"),
            ],
            None,
        )
    return band(
        age,
        [
            ((age >= 0) & (age < 18), "0-18"),
            ((age >= 18) & (age < 30), "19-30"),
            ((age >= 30) & (age < 45), "31-45"),
            ((age >= 45) & (age < 60), "46-60"),
            ((age >= 60) & (age < 75), "61-75"),
            ((age >= 75) & (age < 100), "75+"),
        ],
        None,
    )


def capacity_category(capacity: Column) -> Column:
    """Ward size band: ≤ 10 SMALL, ≤ 30 MEDIUM, else LARGE."""
    return band(capacity, [(capacity <= 10, "SMALL"), (capacity <= 30, "MEDIUM")], "LARGE")


def stay_category(days: Column) -> Column:
    """Stay band on the rounded days."""
    return band(
        days,
        [
            (days < 1, "LESS_THAN_1_DAY"),
            (days <= 3, "1-3_DAYS"),
            (days <= 7, "4-7_DAYS"),
            (days <= 14, "8-14_DAYS"),
        ],
        "OVER_14_DAYS",
    )


def turnaround_category(hours: Column) -> Column:
    """Lab turnaround band; negative (pending or unparsed) is PENDING."""
    return band(
        hours,
        [
            (hours < 0, "PENDING"),
            (hours <= 1, "UNDER_1_HOUR"),
            (hours <= 4, "1-4_HOURS"),
            (hours <= 12, "4-12_HOURS"),
            (hours <= 24, "12-24_HOURS"),
        ],
        "OVER_24_HOURS",
    )


def stock_level_category(pct: Column) -> Column:
    """Stock band on the rounded percentage; null falls through to HIGH."""
    return band(pct, [(pct < 50, "CRITICAL"), (pct < 80, "LOW"), (pct < 120, "NORMAL")], "HIGH")
