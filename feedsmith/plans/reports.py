"""Delivery reports over the regular feed: late rows, resent files and rows
set aside for failing the basic checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions import null_if_token, parse_timestamp, to_decimal
from feedsmith.schemas import FEED_COLUMNS, USER_ID_MAX
from feedsmith.sources.tables import replace_table

FILE_DATE_PATTERN = r"views/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def file_date(source_file: Column | str = "source_file") -> Column:
    """The date in a delivered file's path (``views/YYYY-MM-DD/...``)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_to_date(F.regexp_extract(c, FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def late_rows_report(feed: DataFrame) -> DataFrame:
    """Per file with late rows: ``file_date``, ``late_rows`` and ``earliest``.

    A row is late when its start time is before the day before the file's
    date, 00:00; rows whose time does not parse are never late."""
    started = parse_timestamp(null_if_token("start_watching"))
    fdate = file_date()
    late = (feed.select("source_file", fdate.alias("file_date"), started.alias("_start"))
            .where(F.col("_start") < F.date_sub(F.col("file_date"), 1).cast("timestamp_ntz")))
    return late.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("_start").alias("earliest"))


def _row_hash(columns: list[str], salt: str) -> Column:
    """64-bit hash of a row that tells a null from any text (Spark's hashes
    skip nulls, so each value is tagged first)."""
    tagged = [F.when(F.col(c).isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("\u0001"), F.col(c)))
              for c in columns]
    return F.xxhash64(F.lit(salt), *tagged, F.col("_n"))


def resent_files(feed: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Files whose rows repeat an earlier file exactly.

    Files are equal when their multisets of rows over ``columns`` (raw text,
    nulls equal) are equal.  Each file gets a fingerprint - row count,
    distinct-row count and two sums of 64-bit row hashes - computed from its
    distinct rows with their multiplicities; files sharing a fingerprint are
    candidates, ordered by ``loaded_at`` then name, the first being the
    original.  The candidates (a few rows per resent file) are checkpointed,
    and only the rows of candidate and original files are read again to
    verify each candidate row for row, so a hash collision cannot produce a
    false match.
    """
    per_row = _distinct_rows_per_file(feed, columns)
    per_row = per_row.withColumn("_h1", _row_hash(columns, "a")).withColumn("_h2", _row_hash(columns, "b"))
    prints = per_row.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"),
        F.min("_loaded").alias("_loaded"))
    group = ["rows", "_distinct", "_s1", "_s2"]
    first = F.first("source_file").over(
        Window.partitionBy(*group).orderBy(F.col("_loaded").asc_nulls_last(), F.col("source_file").asc()))
    candidates = (prints.withColumn("same_as", first)
                  .where(F.col("source_file") != F.col("same_as"))
                  .select("source_file", "same_as", "rows", "_distinct")
                  .checkpoint(eager=True))

    involved = (candidates.select("source_file")
                .unionByName(candidates.select(F.col("same_as").alias("source_file"))).distinct())
    subset = _distinct_rows_per_file(feed.join(involved, "source_file", "left_semi"), columns)
    mine = subset.select("source_file", *columns, "_n").join(candidates.select("source_file", "same_as"), "source_file")
    theirs = subset.select(F.col("source_file").alias("_orig"), *[F.col(c).alias(f"_o_{c}") for c in columns],
                           F.col("_n").alias("_o_n"))
    cond = [mine["same_as"] == theirs["_orig"], mine["_n"] == theirs["_o_n"]]
    cond += [mine[c].eqNullSafe(theirs[f"_o_{c}"]) for c in columns]
    matched = mine.join(theirs, cond, "left_semi").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_matched"))
    return (candidates.join(matched, "source_file")
            .where(F.col("_matched") == F.col("_distinct"))
            .select("source_file", "same_as", F.col("rows").cast("long").alias("rows")))


def _distinct_rows_per_file(feed: DataFrame, columns: list[str]) -> DataFrame:
    return feed.groupBy("source_file", *columns).agg(
        F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_loaded"))


QUARANTINE_REASONS = ["missing_id", "id_out_of_range", "bad_time", "negative_play_time"]


def quarantine_reason() -> Column:
    """First failed basic check of a raw feed row, or null when it passes."""
    uid = to_decimal(null_if_token("iduser"))
    play = to_decimal(null_if_token("playing_time_ms"))
    started = parse_timestamp(null_if_token("start_watching"))
    return (F.when(uid.isNull(), F.lit("missing_id"))
            .when((uid < 0) | (uid > USER_ID_MAX), F.lit("id_out_of_range"))
            .when(started.isNull(), F.lit("bad_time"))
            .when(play < 0, F.lit("negative_play_time")))


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: raw rows passing the basic checks, and the
    others with their first failed check as ``reason``."""
    flagged = feed.withColumn("reason", quarantine_reason())
    passed = flagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = flagged.where(F.col("reason").isNotNull())
    return passed, quarantined


def write_quarantine(feed: DataFrame, quarantine_path: str, passed_path: str) -> None:
    """Write quarantined rows (with ``reason``) and passing rows to their own
    tables.  Each write scans the feed and evaluates the cheap checks again,
    which costs less than materialising a flagged copy of the whole feed."""
    flagged = feed.withColumn("reason", quarantine_reason())
    replace_table(flagged.where(F.col("reason").isNotNull()), quarantine_path)
    replace_table(flagged.where(F.col("reason").isNull()).drop("reason"), passed_path)


def load_log_audit(feed: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per file, what was delivered beside what the load log says of it: attempts,
    commits, the last status, and how many rows the last commit reported."""
    delivered = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("delivered_rows"))
    latest, committed = F.struct("started_at", "attempt_id"), F.col("status") == "committed"
    logged = load_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(committed).alias("commits"),
        F.max_by("status", latest).alias("last_status"),
        F.max_by(F.struct("rows_read"), F.when(committed, latest))["rows_read"].alias("reported_rows"))
    return delivered.join(logged, "source_file", "full_outer").na.fill(0, ["delivered_rows", "attempts", "commits"]).select(
        "source_file", "delivered_rows", "attempts", "commits", "last_status", "reported_rows",
        (F.col("delivered_rows") - F.col("reported_rows")).alias("row_gap"))
