"""The four load profiles, each from raw input to a written fact table.

* :func:`reporting_load` - the main job: clean, keep the latest view per user,
  device and title, number rows, write the fact table and both distinct-viewer
  summaries.
* :func:`enriched_load` - as reporting, without province and city columns.
* :func:`basic_load` - quality checks, repeats and bad times dropped, earliest
  view kept, four columns.
* :func:`tolerant_load` - malformed files: every row kept, numbers coerced.

Every job validates before it replaces anything, and returns a
:class:`LoadResult` with the written table read back and the figures it
reports, which it also writes as the one-row table ``target/load_report``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions import null_if_token, parse_timestamp
from feedsmith.operators.cleaning import (
    TEXT_TARGET_COLUMNS, basic_clean, conformance_problems, reporting_clean_exact,
    tolerant_clean, to_reporting_types,
)
from feedsmith.operators.dedup import keep_earliest, keep_latest
from feedsmith.operators.keys import dense_ids
from feedsmith.operators.packed import SPLIT_NAMES, split_tokens
from feedsmith.operators.quality import feed_quality_counts, lines_profile
from feedsmith.operators.summaries import users_by_content_type, users_by_province
from feedsmith.schemas import (
    BASIC_COLUMNS, ENRICHED_COLUMNS, FEED_COLUMNS, INT_MAX, INT_MIN,
    REPORTING_COLUMNS, TEXT_LIMIT,
)
from feedsmith.sources.feed import typed_feed
from feedsmith.sources.tables import replace_table, table_scan


class ConformanceError(ValueError):
    """Rows hold values the target table would reject."""


@dataclass
class LoadResult:
    """A written fact table and the figures its load reports."""

    fact: DataFrame
    metrics: dict = field(default_factory=dict)
    summaries: dict = field(default_factory=dict)


def _problem_flag(exact: DataFrame, columns: list[str]):
    text = [F.length(c) > TEXT_LIMIT for c in TEXT_TARGET_COLUMNS if c in columns]
    ints = [(F.col(c) < INT_MIN) | (F.col(c) > INT_MAX) for c in ("user_id", "play_time_ms") if c in columns]
    flag = F.lit(False)
    for cond in text + ints:
        flag = flag | F.coalesce(cond, F.lit(False))
    return flag


def _raise_on_problems(exact: DataFrame, problems: int) -> None:
    if problems:
        sample = [r.asDict() for r in conformance_problems(exact).limit(10).collect()]
        raise ConformanceError(f"{problems} rows violate the target definition, e.g. {sample}")


def watch_conformance(exact: DataFrame, columns: list[str] = REPORTING_COLUMNS) -> tuple[DataFrame, Observation]:
    """Attach a count of rows the target would reject to ``exact``.

    The count is collected while the rows are cleaned for the load itself,
    so no separate pass over the feed is needed; it is read with
    :func:`raise_if_rejected` before anything is written.  (A task run twice
    after a lost executor may add its rows twice, which can only make a
    non-zero count larger, never hide a rejected value.)"""
    obs = Observation(f"conformance-{uuid.uuid4().hex}")
    watched = exact.observe(obs, F.count_if(_problem_flag(exact, columns)).alias("problems"))
    return watched, obs


def raise_if_rejected(exact: DataFrame, obs: Observation) -> None:
    """Raise :class:`ConformanceError` when the watched rows held rejected values."""
    _raise_on_problems(exact, obs.get["problems"])


def feed_time_counts(feed: DataFrame) -> dict:
    """Rows of a raw feed and rows whose start time is missing or unparsable
    (reads only the start-time column)."""
    stats = feed.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(parse_timestamp(null_if_token("start_watching")).isNull())
                     .alias("invalid_times")).first()
    return stats.asDict()


def reporting_fact(clean: DataFrame, columns: list[str] = REPORTING_COLUMNS) -> DataFrame:
    """Latest row per user, device and title, numbered 1..N by all columns.
    The numbering materialises the rows in the checkpoint folder, so the
    returned frame is computed once."""
    kept = keep_latest(clean.select(*columns))
    return dense_ids(kept, columns).withColumn("id", F.col("id").cast("int"))


def _write_fact(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    replace_table(fact, f"{target}/fact")
    return table_scan(spark, f"{target}/fact")


def write_report(spark: SparkSession, metrics: dict, target: str) -> None:
    """Write a load's figures as the one-row table ``target/load_report``."""
    row = spark.range(1).select(*[F.lit(count).cast("long").alias(name) for name, count in metrics.items()])
    replace_table(row, f"{target}/load_report")


def write_summaries(spark: SparkSession, fact: DataFrame, target: str) -> dict:
    """Write both distinct-viewer summaries from the written fact table."""
    out = {}
    for name, build in (("users_by_province", users_by_province),
                        ("users_by_content_type", users_by_content_type)):
        replace_table(build(fact), f"{target}/{name}")
        out[name] = table_scan(spark, f"{target}/{name}")
    return out


def reporting_load(spark: SparkSession, feed: DataFrame, target: str,
                   summaries: bool = True) -> LoadResult:
    """Main job over the raw feed: check, clean, keep latest, number, write
    ``target/fact`` and, from it, ``target/users_by_province`` and
    ``target/users_by_content_type``."""
    exact = reporting_clean_exact(typed_feed(feed))
    watched, obs = watch_conformance(exact)
    numbered = reporting_fact(to_reporting_types(watched, safe=True))
    raise_if_rejected(exact, obs)
    fact = _write_fact(spark, numbered, target)
    metrics = feed_time_counts(feed)
    metrics["loaded_rows"] = fact.count()
    write_report(spark, metrics, target)
    sums = write_summaries(spark, fact, target) if summaries else {}
    return LoadResult(fact, metrics, sums)


def enriched_load(spark: SparkSession, feed: DataFrame, target: str) -> LoadResult:
    """Enriched profile: reporting cleaning with location but without province
    and city columns; keep-latest, ties and ids over these columns."""
    exact = reporting_clean_exact(typed_feed(feed))
    watched, obs = watch_conformance(exact, ENRICHED_COLUMNS)
    numbered = reporting_fact(to_reporting_types(watched, safe=True), ENRICHED_COLUMNS)
    raise_if_rejected(exact, obs)
    fact = _write_fact(spark, numbered, target)
    metrics = feed_time_counts(feed)
    metrics["loaded_rows"] = fact.count()
    write_report(spark, metrics, target)
    return LoadResult(fact, metrics)


def basic_fact(feed: DataFrame) -> DataFrame:
    """Basic fact rows: zero fill, bad times dropped, earliest view per user,
    device and title, numbered by the key.

    Repeated rows count once, but removing them first would change nothing
    here: a repeat yields the same key and time as its original, and only the
    earliest time per key is kept.  So the rows go straight to the
    keep-earliest shuffle, and the repeat count comes from the quality pass."""
    kept = keep_earliest(basic_clean(feed))
    return dense_ids(kept, ["user_id", "session_id", "event_type"]).withColumn(
        "id", F.col("id").cast("int")).select("id", *BASIC_COLUMNS)


def basic_load(spark: SparkSession, feed: DataFrame, target: str) -> LoadResult:
    """Basic profile with its quality report; fails on an empty feed.  The
    report's pass over the feed also counts its rows, so an empty feed fails
    before anything is written without a pass of its own."""
    metrics = feed_quality_counts(typed_feed(feed).drop("source_file", "loaded_at"))
    if not metrics["rows"]:
        raise ValueError("the feed has no rows")
    fact = _write_fact(spark, basic_fact(feed), target)
    metrics["loaded_rows"] = fact.count()
    write_report(spark, metrics, target)
    return LoadResult(fact, metrics)


TOLERANT_ORDER = REPORTING_COLUMNS


def tolerant_fact(rows: DataFrame) -> DataFrame:
    """Tolerant fact rows: every parsed row kept, numbered by all columns, equal
    rows consecutively (file and line break ties so equal rows spread)."""
    clean = tolerant_clean(rows, keep=["file_name", "line_no"])
    return dense_ids(clean, TOLERANT_ORDER, tiebreak=["file_name", "line_no"]).withColumn(
        "id", F.col("id").cast("int")).select("id", *TOLERANT_ORDER)


def tolerant_load(spark: SparkSession, rows: DataFrame, target: str) -> LoadResult:
    """Tolerant profile over parsed malformed-file rows; writes the fact table
    and both summaries (missing places and types as one null group).  Reports
    nulls per column, rows holding a null, ids holding a quote and rows whose
    id field splits into nine or more tokens, then the loaded row count."""
    profile = lines_profile(split_tokens(rows), FEED_COLUMNS, F.col("n_tokens") >= len(SPLIT_NAMES),
                            per_column=True)
    metrics = profile.first().asDict()
    fact = _write_fact(spark, tolerant_fact(rows), target)
    metrics["loaded_rows"] = fact.count()
    write_report(spark, metrics, target)
    return LoadResult(fact, metrics, write_summaries(spark, fact, target))


def conform_fact(df: DataFrame) -> DataFrame:
    """Reporting column names and types with a long id; ints cast with ANSI
    checks (overflow fails)."""
    return df.select(F.col("id").cast("long").alias("id"),
                     *[F.col(c).cast("int").alias(c) if c in ("user_id", "play_time_ms")
                       else F.col(c).cast("timestamp_ntz").alias(c) if c == "event_time"
                       else F.col(c).cast("string").alias(c) for c in REPORTING_COLUMNS])


def overwrite_fact(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` with ``df`` conformed to the reporting
    types, after checking that no text exceeds 255 characters; a failed check
    leaves the old content in place.  Returns the table read back."""
    too_long = F.lit(False)
    for c in TEXT_TARGET_COLUMNS:
        too_long = too_long | F.coalesce(F.length(c) > TEXT_LIMIT, F.lit(False))
    bad = df.where(too_long).limit(1).count()
    if bad:
        raise ConformanceError("text longer than 255 characters")
    replace_table(conform_fact(df), target)
    return table_scan(spark, target)
