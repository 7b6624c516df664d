"""The regular viewing feed: one row per CSV data row, bound by header name.

Delivered feed rows arrive as text exactly as read.  :func:`nullify_feed` turns
empty values and missing-value tokens into nulls, and :func:`typed_feed` gives
the typed read used by every later step: ids and play times as exact decimals,
the other columns under their loaded names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions import null_if_token, to_decimal
from feedsmith.schemas import FEED_COLUMNS, LOADED_NAMES

TYPED_COLUMNS = [
    "user_id", "start_watching", "session_id", "province", "city", "event_type",
    "play_time_ms", "content_type", "device_type",
]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed extract (Parquet) with its nine text columns plus
    ``source_file`` and ``loaded_at``."""
    return spark.read.parquet(path)


def nullify_feed(df: DataFrame) -> DataFrame:
    """Empty values and missing-value tokens become null in the nine feed columns."""
    return df.withColumns({c: null_if_token(c) for c in FEED_COLUMNS if c in df.columns})


def typed_feed(df: DataFrame) -> DataFrame:
    """Typed read: nulls for tokens, decimal ``user_id``/``play_time_ms``, loaded
    names for the text columns; ``source_file`` and ``loaded_at`` unchanged."""
    raw = nullify_feed(df)
    cols = []
    for raw_name in FEED_COLUMNS:
        loaded = LOADED_NAMES[raw_name]
        value = F.col(raw_name)
        if loaded in ("user_id", "play_time_ms"):
            value = to_decimal(value)
        cols.append(value.alias(loaded))
    extra = [c for c in ("source_file", "loaded_at") if c in df.columns]
    return raw.select(*cols, *extra)
