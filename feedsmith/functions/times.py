"""Parsing of start times, by default in the feed's ``M/d/yyyy H:mm`` form."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.schemas import EPOCH

MONTH_FIRST, DAY_FIRST = "M/d/yyyy H:mm", "d/M/yyyy H:mm"
# Parts of a format in the order in which a timestamp is built from them.
_PARTS = ["y", "M", "d", "H", "m", "s"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(c: Column, time_format: str) -> Column:
    parts = re.findall("y+|M+|d+|H+|m+|s+", time_format)
    # A single letter stands for one or two digits, more letters for as many digits.
    pattern = "".join(f"[0-9]{{{'1,2' if len(part) == 1 else len(part)}}}" if part in parts else re.escape(part)
                      for part in re.split("(y+|M+|d+|H+|m+|s+)", time_format))
    place, values = {part[0]: i for i, part in enumerate(parts)}, F.split(c, "[^0-9]+")
    made = F.try_make_timestamp_ntz(*[values[place[part]].cast("int") if part in place else F.lit(0) for part in _PARTS])
    return F.when(c.rlike(rf"^{pattern}\z"), made)


def parse_timestamp(c: Column | str, *formats: str) -> Column:
    """Naive timestamp of text in the first of the ``formats`` that fits
    (``M/d/yyyy H:mm`` if none is given); null for any other text and for impossible
    dates or times.  Built from its parts, so the session time zone and daylight
    saving never shift the value."""
    return F.coalesce(*[_parse(_col(c), time_format) for time_format in formats or (MONTH_FIRST,)])


def parse_timestamp_or_epoch(c: Column | str) -> Column:
    """Tolerant rule: as :func:`parse_timestamp`, with 1970-01-01 00:00 instead of null."""
    return F.coalesce(parse_timestamp(c), F.lit(EPOCH).cast("timestamp_ntz"))
