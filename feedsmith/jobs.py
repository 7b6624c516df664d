"""Runnable jobs, one per report or load, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as Parquet: ``view_feed`` (regular feed
rows), ``feed_lines`` (raw lines of malformed files), ``view_fact`` (the fact
table as loaded before) and ``load_log`` (load attempts).  Jobs that write
put their tables under :func:`feedsmith.session.output_root` and return what
they wrote, read back.  Every job returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith import session
from feedsmith.functions import (
    clamp, coerce_int, location, parse_timestamp, parse_timestamp_or_epoch, title_case,
)
from feedsmith.operators import cleaning, dedup, graph, imputation, packed, quality, summaries, titles
from feedsmith.operators.keys import dense_ids
from feedsmith.plans import deliveries, history, incremental, loads, reconcile, reports, viewing
from feedsmith.schemas import FEED_COLUMNS, REPORTING_COLUMNS, USER_ID_MAX
from feedsmith.sources.feed import nullify_feed, read_feed, typed_feed
from feedsmith.sources.lines import over_long, parse_lines
from feedsmith.sources.tables import replace_table, table_scan


def _spark(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(_spark(spark), session.data_path(data_dir, "view_feed"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spark(spark).read.parquet(session.data_path(data_dir, "feed_lines"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _spark(spark).read.parquet(session.data_path(data_dir, name))


def _escaped_rows(spark: SparkSession, data_dir: str, keep_positions: bool = False) -> DataFrame:
    return parse_lines(_lines(spark, data_dir), "escaped", keep_positions)[0]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reporting_clean(typed_feed(_feed(spark, data_dir)))


# ----------------------------------------------------------------- typed feed

def feed_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular feed typed by header name: tokens null, ids and play times decimal."""
    return typed_feed(_feed(spark, data_dir))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic fill: every missing value of the nine feed columns becomes '0'."""
    return cleaning.fill_constant(_feed(spark, data_dir))


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched fill: missing text 'unknown', missing numbers 0, by column type."""
    return cleaning.fill_by_type(typed_feed(_feed(spark, data_dir)))


def parse_timestamp_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct start time text of the feed and its parsed time."""
    feed = _feed(spark, data_dir)
    values = feed.where(F.col("start_watching").isNotNull()).select("start_watching").distinct()
    return values.withColumn("event_time", parse_timestamp("start_watching"))


def parse_timestamp_or_epoch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct start time of parsed malformed files; bad or missing -> epoch."""
    values = _escaped_rows(spark, data_dir).select("start_watching").distinct()
    return values.withColumn("event_time", parse_timestamp_or_epoch("start_watching"))


def coerce_int_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct id or play time text of malformed files and its coerced integer."""
    rows = _escaped_rows(spark, data_dir)
    values = rows.select(F.explode(F.array("iduser", "playing_time_ms")).alias("value")).distinct()
    return values.withColumn("number", coerce_int("value"))


def clamp_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids clipped into 0..1,200,000,000 and play times raised to 0; null stays null."""
    typed = typed_feed(_feed(spark, data_dir))
    dec = "decimal(38,9)"
    return typed.select(
        "source_file", "user_id",
        clamp("user_id", 0, USER_ID_MAX).cast(dec).alias("user_id_clipped"),
        "play_time_ms",
        clamp("play_time_ms", 0).cast(dec).alias("play_time_clipped"))


def title_case_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct province or city text and its title-cased form."""
    feed = _feed(spark, data_dir)
    values = (feed.select(F.explode(F.array("province", "city")).alias("value"))
              .where(F.col("value").isNotNull()).distinct())
    return values.withColumn("titled", title_case("value"))


def build_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (province, city) pair and its 'Province, City' label."""
    feed = nullify_feed(_feed(spark, data_dir))
    pairs = feed.select("province", "city").distinct()
    return pairs.withColumn("location", location(title_case("province"), title_case("city")))


def drop_invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose start time parses, with the parsed time."""
    return cleaning.drop_invalid_timestamps(_feed(spark, data_dir))


# ------------------------------------------------------------ reporting rules

def reporting_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row cleaned and typed by the reporting rules."""
    return _clean(spark, data_dir)


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cleaned view per user, device and title."""
    return dedup.keep_latest(_clean(spark, data_dir))


def keep_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest cleaned view per user, device and title."""
    return dedup.keep_earliest(_clean(spark, data_dir))


def rank_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with its newest-first rank inside its key."""
    return dedup.rank_keep_all(_clean(spark, data_dir))


def target_conformance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values the reporting target would reject (empty: load may proceed)."""
    exact = cleaning.reporting_clean_exact(typed_feed(_feed(spark, data_dir)))
    return cleaning.conformance_problems(exact)


def reporting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: write the reporting fact table and both summaries; return the fact."""
    out = session.table_path(_spark(spark), "reporting")
    return loads.reporting_load(spark, _feed(spark, data_dir), out).fact


def reporting_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per province over the rows the reporting fact keeps."""
    return summaries.users_by_province(_latest(spark, data_dir))


def reporting_users_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per content type over the rows the reporting fact keeps."""
    return summaries.users_by_content_type(_latest(spark, data_dir))


def enriched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched profile: write and return the enriched fact table."""
    out = session.table_path(_spark(spark), "enriched")
    return loads.enriched_load(spark, _feed(spark, data_dir), out).fact


def basic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic profile: write and return the basic fact table."""
    out = session.table_path(_spark(spark), "basic")
    return loads.basic_load(spark, _feed(spark, data_dir), out).fact


# ------------------------------------------------------------ approximations

def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.keep_latest(_clean(spark, data_dir))


def approx_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per province of the reporting rows."""
    return summaries.approx_users_by(_latest(spark, data_dir), "province")


def approx_users_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per content type of the reporting rows."""
    return summaries.approx_users_by(_latest(spark, data_dir), "content_type")


def approx_play_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate p50/p90/p99 play time per content type."""
    return summaries.play_time_quantiles(_latest(spark, data_dir))


# ------------------------------------------------------------ quality checks

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per typed feed column and in total."""
    return quality.null_profile(typed_feed(_feed(spark, data_dir)))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows repeating an earlier identical row (nine columns, nulls equal)."""
    return quality.duplicate_count(nullify_feed(_feed(spark, data_dir)), FEED_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows distinct over the nine feed columns, before any fill."""
    return dedup.distinct_rows(nullify_feed(_feed(spark, data_dir)), FEED_COLUMNS)


def duplicate_row_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows occurring more than once, with copies and files."""
    return quality.duplicate_row_listing(_feed(spark, data_dir), FEED_COLUMNS)


def invalid_timestamp_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows whose start time is missing or does not parse."""
    return quality.invalid_timestamp_count(_feed(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids outside 0..1,200,000,000, missing ids, and whether the check passed."""
    return quality.range_check(typed_feed(_feed(spark, data_dir)))


def quality_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic-profile quality report as one row, with the basic load's row count."""
    feed = _feed(spark, data_dir)
    metrics = quality.feed_quality_counts(typed_feed(feed).drop("source_file", "loaded_at"))
    metrics["loaded_rows"] = dedup.keep_earliest(cleaning.basic_clean(feed)).count()
    names = ["rows", "repeated_rows", "null_cells", "invalid_times", "out_of_range_ids", "loaded_rows"]
    return spark.createDataFrame([tuple(int(metrics[n]) for n in names)],
                                 ", ".join(f"{n} bigint" for n in names))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, repeats, nulls, bad times, negative numbers."""
    return quality.file_quality(typed_feed(_feed(spark, data_dir)))


# ------------------------------------------------------- malformed files

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed by plain CSV rules, bound by each file's header.
    Lines giving more than nine fields are written to the
    ``csv_scan_rejects`` table instead."""
    rows, rejected = parse_lines(_lines(spark, data_dir), "plain")
    replace_table(rejected, session.table_path(_spark(spark), "csv_scan_rejects"))
    return rows


def csv_scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that give more than nine fields under plain CSV rules, set aside
    with their file, line number, text and field count."""
    return parse_lines(_lines(spark, data_dir), "plain")[1]


def csv_scan_escaped_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of regular CSV files that give more than nine fields even when
    backslashes escape."""
    return over_long(_table(spark, data_dir, "csv_lines"), "escaped")


def csv_scan_escaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed with doubled-quote and backslash escapes."""
    return _escaped_rows(spark, data_dir)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed malformed-file rows missing any field."""
    return quality.rows_with_nulls(_escaped_rows(spark, data_dir), FEED_COLUMNS)


def rows_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed malformed-file rows whose id field holds a double quote."""
    return quality.rows_with_quotes(_escaped_rows(spark, data_dir))


def split_packed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and the first nine named tokens of each row's id field."""
    return packed.split_packed_rows(_escaped_rows(spark, data_dir))


def attach_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows with the nine split fields attached as ``_new`` columns."""
    return packed.attach_split_fields(_escaped_rows(spark, data_dir))


def repair_packed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows with packed records unpacked into their real columns."""
    return packed.repair_packed_rows(_escaped_rows(spark, data_dir, keep_positions=True))


def malformed_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of parsed malformed files."""
    rows = packed.split_tokens(_escaped_rows(spark, data_dir))
    return quality.lines_profile(rows, FEED_COLUMNS, F.col("n_tokens") >= 9)


def tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant profile: write and return the tolerant fact table."""
    out = session.table_path(_spark(spark), "tolerant")
    return loads.tolerant_load(spark, _escaped_rows(spark, data_dir), out).fact


def tolerant_load_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant profile after packed records are unpacked."""
    out = session.table_path(_spark(spark), "tolerant_repaired")
    rows = packed.repair_packed_rows(_escaped_rows(spark, data_dir, keep_positions=True))
    return loads.tolerant_load(spark, rows, out).fact


def tolerant_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per province of the tolerant rows, missing ones as one group."""
    return summaries.users_by_province(cleaning.tolerant_clean(_escaped_rows(spark, data_dir)))


def tolerant_users_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per content type of the tolerant rows, missing ones as one group."""
    return summaries.users_by_content_type(cleaning.tolerant_clean(_escaped_rows(spark, data_dir)))


# ------------------------------------------------------- folders of CSV files

def csv_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The main job on a folder of delivered CSV files: write the reporting fact
    table and both summaries; return the fact."""
    return deliveries.load_files(spark, folder, session.table_path(_spark(spark), "csv_feed")).fact


def export_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`csv_feed_load`, for files whose records may span lines and whose
    dates may be day-first; files that leave this open are set aside."""
    return deliveries.load_files(spark, folder, session.table_path(_spark(spark), "export_feed"), exports=True).fact


def time_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file, whether its dates are day-first or month-first."""
    return deliveries.time_order_report(_table(spark, data_dir, "export_lines"))


# ------------------------------------------------------------ delivery reports

def load_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, delivered rows beside the attempts that the load log has."""
    return reports.load_log_audit(_feed(spark, data_dir), _table(spark, data_dir, "load_log"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, views that started before the day before the file's date."""
    return reports.late_rows_report(_feed(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose rows repeat an earlier file exactly."""
    return reports.resent_files(_feed(spark, data_dir))


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside feed rows failing the basic checks, with the first reason.

    Quarantined rows go to their own table and the passing rows to the
    table the load reads, so loading and fixing proceed separately.  Returns
    the quarantine table."""
    spark = _spark(spark)
    target = session.table_path(spark, "quarantine")
    reports.write_quarantine(_feed(spark, data_dir), f"{target}/rows", f"{target}/passed")
    return table_scan(spark, f"{target}/rows")


# ------------------------------------------------------- stored fact tables

def _stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "view_fact")


def table_scan_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table, unordered, with naive times."""
    return table_scan(_spark(spark), session.data_path(data_dir, "view_fact"))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a target table with the stored fact rows, conformed to the
    reporting types, and read it back."""
    spark = _spark(spark)
    target = session.table_path(spark, "table_overwrite")
    return loads.overwrite_fact(spark, _stored_fact(spark, data_dir), target)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense numbering 1..N of the stored fact rows by all their columns."""
    fact = _stored_fact(spark, data_dir)
    return dense_ids(fact, REPORTING_COLUMNS, id_col="new_id", tiebreak=["id"]).select("id", "new_id")


def fact_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into a copy of the stored fact table."""
    spark = _spark(spark)
    fact = incremental.create_fact(_stored_fact(spark, data_dir), f"{session.fresh_folder(spark, 'upsert')}/fact")
    incremental.upsert_latest(fact, incremental.latest_rows(_feed(spark, data_dir)))
    return incremental.fact_rows(fact)


def daily_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting fact per file date, written partitioned by date into a new
    table for this data (a scheduled run passes its own target and date to
    :func:`feedsmith.plans.incremental.daily_partition_load`)."""
    spark = _spark(spark)
    target = f"{session.fresh_folder(spark, 'daily')}/fact"
    return incremental.daily_partition_load(spark, _feed(spark, data_dir), target)


def resume_unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files without a committed attempt, starting from the given
    load log and fact table, and return this run's rows."""
    spark = _spark(spark)
    work = session.fresh_folder(spark, "resume")
    replace_table(_table(spark, data_dir, "load_log"), f"{work}/load_log")
    incremental.create_fact(_stored_fact(spark, data_dir), f"{work}/fact")
    return incremental.resume_unloaded_files(
        spark, _feed(spark, data_dir), f"{work}/load_log", f"{work}/fact", f"{work}/batch")


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored fact row is not what a fresh load of the feed gives."""
    session.checkpoint_dir(_spark(spark))
    return reconcile.fact_differences(_stored_fact(spark, data_dir), _latest(spark, data_dir).checkpoint())


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the fact table ever held as files arrived, and when."""
    return history.fact_history(_feed(spark, data_dir))


def users_by_province_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per province as of each date on which files arrived."""
    return history.users_by_province_trend(_feed(spark, data_dir))


def fact_version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one version of the fact table per month of files, keep the newest
    three, and report these as stored."""
    spark = _spark(spark)
    return history.publish_monthly(spark, _feed(spark, data_dir), f"{session.fresh_folder(spark, 'published')}/fact")


# ------------------------------------------------------------ viewing behaviour

def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title the ten others whose viewers overlap most with its own."""
    return titles.related_titles(_clean(spark, data_dir).where("user_id != 0 and event_type != 'unknown'"))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's sessions of continuous watching."""
    return viewing.viewing_sessions(_clean(spark, data_dir))


def simultaneous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that play on several devices at the same time."""
    return viewing.simultaneous_devices(_clean(spark, data_dir))


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most views that played at the same time."""
    return viewing.peak_concurrent_views(_clean(spark, data_dir))


# ------------------------------------------------------------ graph and model

def device_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed with missing device types filled from the same device."""
    return imputation.fill_device_types(typed_feed(_feed(spark, data_dir)))


def shared_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers linked through shared devices: smallest user and size of each group."""
    clean = _clean(spark, data_dir)
    edges = clean.where((F.col("user_id") != 0) & (F.col("session_id") != "unknown"))
    return graph.connected_users(edges)


def content_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted content type of every feed row that lacks one, learnt from
    the rows that have one."""
    typed = typed_feed(_feed(spark, data_dir))
    model = imputation.train(typed)
    missing = typed.where(F.col("content_type").isNull()).select(
        "source_file", "user_id", "session_id", "event_type", "device_type")
    return imputation.predict(model, missing)
