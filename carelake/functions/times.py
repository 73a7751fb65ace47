"""Time parsing and date arithmetic, independent of the session time zone.

Raw times arrive as text in several layouts. The accepted grammar is ISO only:
``yyyy-MM-dd``, optionally a time after a space or ``T`` (``HH:mm``, optional
seconds and fraction), optionally ``Z`` or ``±hh:mm``. Zoned text is converted to
UTC wall-clock time. Everything else (``dd/MM/yyyy``, junk, month 13, 31 February,
empty) gives null, row by row; nothing is inferred from other rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(Z|[+-]\d{2}:\d{2})?\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ZONE_SIGN = "[Z+-]"
MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0
_EPOCH = "1970-01-01 00:00:00"


def as_of_ts(as_of: str | _dt.datetime) -> Column:
    """The run clock as a ``timestamp_ntz`` literal."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(as_of, _dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def as_of_date(as_of: str | _dt.datetime) -> Column:
    """Calendar date of the run clock."""
    return F.to_date(as_of_ts(as_of))


def iso_timestamp(c: Column) -> Column:
    """Parse ISO text to a ``timestamp_ntz`` in UTC; anything outside the grammar is null.

    One pattern check gates the grammar; text without a zone is cast straight to
    ``timestamp_ntz``, zoned text is cast to an instant and turned into UTC wall
    time through its epoch microseconds (independent of the session time zone).
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    zoned = F.timestamp_add("MICROSECOND", F.unix_micros(c.try_cast("timestamp")), epoch)
    # After the date, which takes ten characters, only a zone has one of these signs.
    has_zone = F.substring(c, 11, 30).rlike(ZONE_SIGN)
    return F.when(c.rlike(ISO_TIMESTAMP), F.when(has_zone, zoned).otherwise(c.try_cast("timestamp_ntz")))


def first_format(c: Column, formats: Sequence[str]) -> Column:
    """Text as a ``timestamp_ntz`` by the first of Spark's datetime patterns that fits all of it, else null.

    Impossible dates such as 31 February fit no pattern.
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    # Read as UTC, so that the session's time zone can't shift or refuse a time.
    instants = [F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(f"{f}X")) for f in formats]
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.coalesce(*instants, F.lit(None).cast("timestamp"))), epoch)


def iso_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; other text or impossible dates give null."""
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def utc_instant(c: Column) -> Column:
    """Parse ISO text to an instant (``timestamp``); text without a zone is read as UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), iso_timestamp(c))
    return F.timestamp_micros(micros)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / MICROS_PER_HOUR


def date_key(d: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date; null in, null out."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def file_date(name: Column) -> Column:
    """The ``yyyy-MM-dd`` date written inside a file name, or null if absent or impossible."""
    return F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
