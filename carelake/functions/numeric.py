"""Numeric rules that must survive ANSI mode, NaN and ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import strip


def half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even on the binary product ``x * 10^digits``.

    ``round`` and ``bround`` work on the decimal value and give 1.02 for 1.015;
    scaling first and rounding with ``rint`` gives 1.01, as array libraries do.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clamp(c: Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; null stays null (``least``/``greatest`` would skip it)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when either is null or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def text_to_number(c: Column) -> Column:
    """Stripped decimal text read as a double; anything else, and infinities, give null.

    The pattern keeps out what a cast would accept too, such as ``12d`` or ``0x1p3``.
    """
    text = strip(c)
    v = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
