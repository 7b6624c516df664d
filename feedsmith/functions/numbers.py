"""Numeric expressions: exact decimal reads, rounding, coercion and clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.schemas import FEED_DECIMAL

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: Column | str) -> Column:
    """Numeric value of feed text, exact to nine decimals; null when not a number."""
    return _col(c).try_cast(FEED_DECIMAL)


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero (Spark's HALF_UP on decimals)."""
    return F.round(_col(c), 0)


def non_negative_rounded(c: Column | str) -> Column:
    """Reporting rule for ids and play times: null or negative gives 0, otherwise
    the value rounded half away from zero (still a decimal)."""
    c = _col(c)
    return F.when(c.isNull() | (c < 0), F.lit(0)).otherwise(round_half_away(c))


def coerce_int(c: Column | str, default: int = 0) -> Column:
    """Tolerant rule: a decimal number truncated toward zero, anything else
    (junk, units, packed records, null, numbers beyond the bigint range) gives
    ``default``."""
    c = _col(c)
    whole, fraction, power = (F.regexp_extract(c, r"^[+-]?0*([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", i) for i in (1, 2, 3))
    # The exponent moves the point; what then stands before it is the truncated number.
    far = F.when(power.startswith("-"), -1_000_000).otherwise(1_000_000)
    shift = F.coalesce(power.try_cast("int"), far)
    point = F.length(whole) + F.when(power == "", 0).when(F.abs(shift) > 1_000_000, far).otherwise(shift)
    digits = F.concat(whole, fraction)
    moved = F.when(point <= 0, "0").when((point > 400) & (F.ltrim(digits, F.lit("0")) != ""), None).otherwise(
        F.rpad(digits, F.least(point, F.lit(400)), "0"))
    number = F.when(c.startswith("-"), F.concat(F.lit("-"), moved)).otherwise(moved).try_cast("bigint")
    return F.coalesce(F.when(c.rlike(DECIMAL_TEXT), number), F.lit(default).cast("bigint"))


def clamp(c: Column | str, lo=None, hi=None) -> Column:
    """Clip into ``[lo, hi]``; null stays null (unlike ``greatest``/``least``)."""
    c = _col(c)
    out = F.when(c.isNull(), c)
    if lo is not None:
        out = out.when(c < lo, F.lit(lo))
    if hi is not None:
        out = out.when(c > hi, F.lit(hi))
    return out.otherwise(c)
