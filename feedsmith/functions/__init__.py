"""Column expressions used by the cleaning steps; all are built-in Spark
expressions, so they run inside whole-stage code generation."""

from feedsmith.functions.numbers import (
    clamp, coerce_int, non_negative_rounded, round_half_away, to_decimal,
)
from feedsmith.functions.text import location, null_if_token, title_case
from feedsmith.functions.times import (
    DAY_FIRST, MONTH_FIRST, parse_timestamp, parse_timestamp_or_epoch,
)

__all__ = [
    "DAY_FIRST", "MONTH_FIRST", "clamp", "coerce_int", "location", "non_negative_rounded",
    "null_if_token", "parse_timestamp", "parse_timestamp_or_epoch",
    "round_half_away", "title_case", "to_decimal",
]
