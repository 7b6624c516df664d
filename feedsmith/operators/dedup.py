"""Duplicate removal and one-row-per-key selection.

Keep-latest and keep-earliest rank rows inside each key with ``row_number``
and keep rank 1.  Spark plans this as a ``WindowGroupLimit`` that keeps only
the best row per key in every partition *before* the shuffle, so a key
holding a large share of the rows is cut down map-side, and again after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.keys import number_within_groups
from feedsmith.schemas import DEDUP_KEY


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows distinct over ``columns`` (all by default); nulls compare equal.
    Duplicates are collapsed by a partial aggregate before the shuffle."""
    cols = columns or df.columns
    return df.select(*cols).distinct()


def _order(df: DataFrame, keys: list[str], time: str, newest_first: bool) -> list[Column]:
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != time]
    if newest_first:
        lead = F.col(time).desc_nulls_first()
    else:
        lead = F.col(time).asc_nulls_last()
    return [lead, *rest]


def rank_rows(df: DataFrame, keys: list[str] = DEDUP_KEY, time: str = "event_time",
              newest_first: bool = True, name: str = "row_num") -> DataFrame:
    """Add ``name``: the row's position within its key.  Newest first puts a
    null time first (a null time beats every real time), then later times;
    ties go to the row smallest in the other columns, ascending, nulls last."""
    window = Window.partitionBy(*keys).orderBy(*_order(df, keys, time, newest_first))
    return df.withColumn(name, F.row_number().over(window))


def keep_latest(df: DataFrame, keys: list[str] = DEDUP_KEY, time: str = "event_time") -> DataFrame:
    """One row per key: the latest time, a null time winning over real ones."""
    return rank_rows(df, keys, time, True, "_rank").where(F.col("_rank") == 1).drop("_rank")


def keep_earliest(df: DataFrame, keys: list[str] = DEDUP_KEY, time: str = "event_time") -> DataFrame:
    """One row per key: the earliest time; a null time is kept only when the key
    has no real one."""
    return rank_rows(df, keys, time, False, "_rank").where(F.col("_rank") == 1).drop("_rank")


def rank_keep_all(df: DataFrame, keys: list[str] = DEDUP_KEY, time: str = "event_time") -> DataFrame:
    """Every row, with ``row_num`` in keep-latest order (rank 1 is the kept row).

    Every row of a key must be numbered, so no map-side limit applies; the
    numbering is split over range partitions instead of one window task per
    key, so a key holding a large share of the rows spreads over many tasks."""
    return number_within_groups(df, keys, _order(df, keys, time, True), "row_num")
