"""Cleaning rules of the four load profiles.

* basic - every missing value becomes 0 (text ``'0'``), ids clipped into
  0..1,200,000,000, rows with bad start times dropped.
* enriched / reporting - missing text becomes ``'unknown'``, ids and play
  times below 0 or missing become 0, places title-cased, bad times null.
* tolerant - malformed files: numbers coerced (junk gives 0), bad times give
  the epoch, missing text stays missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.functions import (
    clamp, coerce_int, location, non_negative_rounded, null_if_token,
    parse_timestamp, parse_timestamp_or_epoch, round_half_away, title_case,
    to_decimal,
)
from feedsmith.schemas import (
    FEED_COLUMNS, INT_MAX, INT_MIN, REPORTING_COLUMNS, TEXT_LIMIT, USER_ID_MAX,
)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by exact name; unmapped columns stay and names absent
    from ``df`` are ignored.  (Spark's own renaming matches names without
    regard to case, so columns are renamed by position instead.)"""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes null, as a database expects."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floats}) if floats else df


def fill_constant(df: DataFrame, value: str = "0") -> DataFrame:
    """Basic fill: in each raw feed column a missing value (null, empty or a
    null token) becomes ``value``; every other value stays as it is."""
    return df.withColumns({c: F.coalesce(null_if_token(c), F.lit(value))
                           for c in FEED_COLUMNS if c in df.columns})


def fill_by_type(df: DataFrame, text: str = "unknown", number=0) -> DataFrame:
    """Enriched fill chosen by column type: null text becomes ``text``, null
    numbers become ``number``.  Timestamp columns would take the epoch, but the
    start time is still text at this point, as in the enriched profile."""
    fills = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(text))
        elif isinstance(field.dataType, T.NumericType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(number).cast(field.dataType))
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            fills[field.name] = F.coalesce(F.col(field.name),
                                           F.lit("1970-01-01 00:00:00").cast(field.dataType))
    return df.withColumns(fills)


def drop_invalid_timestamps(df: DataFrame, column: str = "start_watching",
                            parsed: str = "event_time") -> DataFrame:
    """Keep rows whose start time parses, adding the parsed time as ``parsed``."""
    return df.withColumn(parsed, parse_timestamp(null_if_token(column))).where(F.col(parsed).isNotNull())


_TYPED_FEED = {"user_id", "start_watching", "session_id", "province", "city", "event_type",
               "play_time_ms", "content_type", "device_type"}


def reporting_clean_exact(typed: DataFrame) -> DataFrame:
    """Reporting rules over the typed feed, ids and play times kept as exact
    (rounded) decimals and other columns (``source_file``, ...) carried
    along, so conformance to the target's integer columns can be checked
    before any cast."""
    unknown = F.lit("unknown")
    province = title_case(F.coalesce("province", unknown))
    city = title_case(F.coalesce("city", unknown))
    return typed.select(
        non_negative_rounded("user_id").alias("user_id"),
        F.coalesce("session_id", unknown).alias("session_id"),
        F.coalesce("event_type", unknown).alias("event_type"),
        parse_timestamp("start_watching").alias("event_time"),
        F.coalesce("content_type", unknown).alias("content_type"),
        F.coalesce("device_type", unknown).alias("device_type"),
        province.alias("province"),
        city.alias("city"),
        non_negative_rounded("play_time_ms").alias("play_time_ms"),
        *[c for c in typed.columns if c not in _TYPED_FEED],
    ).withColumn("location", location("province", "city"))


def to_reporting_types(df: DataFrame, keep: list[str] | tuple = (), safe: bool = False) -> DataFrame:
    """Reporting column order and types.  The int casts fail on overflow
    (ANSI); with ``safe`` an overflow gives null instead, for callers that
    reject such rows through their own check."""
    def to_int(c):
        return F.col(c).try_cast("int") if safe else F.col(c).cast("int")
    cols = [to_int(c).alias(c) if c in ("user_id", "play_time_ms") else F.col(c)
            for c in REPORTING_COLUMNS]
    return df.select(*cols, *keep)


def reporting_clean(typed: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Every typed feed row cleaned and typed by the reporting rules, before
    deduplication.  ``keep`` names extra input columns to carry along."""
    return to_reporting_types(reporting_clean_exact(typed), keep)


TEXT_TARGET_COLUMNS = ["session_id", "event_type", "content_type", "device_type",
                       "province", "city", "location"]


def conformance_problems(exact: DataFrame) -> DataFrame:
    """Values of :func:`reporting_clean_exact` rows the reporting target would
    reject: text over 255 characters (``too_long``) or ids and play times
    outside the int range (``out_of_range``).  One row per row and column."""
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.when(F.length(c) > TEXT_LIMIT, F.lit("too_long")).alias("problem"))
        for c in TEXT_TARGET_COLUMNS
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.when((F.col(c) < INT_MIN) | (F.col(c) > INT_MAX), F.lit("out_of_range")).alias("problem"))
        for c in ("user_id", "play_time_ms")
    ]
    any_problem = F.lit(False)
    for check in checks:
        any_problem = any_problem | check["problem"].isNotNull()
    return (exact.where(any_problem)
            .select("source_file", F.explode(F.filter(F.array(*checks), lambda s: s["problem"].isNotNull())).alias("p"))
            .select("source_file", "p.column_name", "p.value", "p.problem"))


def basic_clean(raw: DataFrame) -> DataFrame:
    """Basic profile after repeats are removed: fill with 0, read ids (rounded,
    clipped into 0..1,200,000,000) and times, drop rows whose time is bad."""
    filled = fill_constant(raw)
    user_id = clamp(round_half_away(to_decimal("iduser")), 0, USER_ID_MAX).cast("int")
    return (filled.select(
        user_id.alias("user_id"),
        F.col("device_id").alias("session_id"),
        F.col("content_name").alias("event_type"),
        parse_timestamp("start_watching").alias("event_time"))
        .where(F.col("event_time").isNotNull()))


def tolerant_clean(rows: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Tolerant rules over parsed lines: ids and play times coerced (junk and
    missing give 0, fractions truncate), bad times give the epoch, missing text
    stays missing, places title-cased.  Every row is kept, so a number that the
    table's int columns can't hold counts as junk."""
    def whole(column: str) -> Column:
        return F.coalesce(coerce_int(column).try_cast("int"), F.lit(0))

    province = title_case("province")
    city = title_case("city")
    return rows.select(
        whole("iduser").alias("user_id"),
        F.col("device_id").alias("session_id"),
        F.col("content_name").alias("event_type"),
        parse_timestamp_or_epoch("start_watching").alias("event_time"),
        F.col("content_type"),
        F.col("device_type"),
        province.alias("province"),
        city.alias("city"),
        location(province, city).alias("location"),
        whole("playing_time_ms").alias("play_time_ms"),
        *keep,
    )
