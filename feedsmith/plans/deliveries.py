"""Loads straight from folders of delivered CSV files.

A file may hold its dates month-first or day-first.  Both read most dates without
complaint, so a file is judged by all of its values, and one that they don't decide
is set aside and reported instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions import DAY_FIRST, MONTH_FIRST, parse_timestamp
from feedsmith.plans.loads import LoadResult, reporting_load
from feedsmith.schemas import FEED_COLUMNS
from feedsmith.sources.csv_files import read_lines
from feedsmith.sources.lines import MAX_FIELDS, parse_all
from feedsmith.sources.records import join_records
from feedsmith.sources.tables import replace_table, table_scan

UNDECIDED = ("ambiguous", "conflicting")


def time_orders(files: DataFrame, rows: DataFrame) -> DataFrame:
    """For each of the ``files`` how its dates are written, by the start times of
    its ``rows``: ``month_first``, ``day_first``, ``any`` if that makes no
    difference, ``conflicting`` if both occur, else ``ambiguous``."""
    month, day = (parse_timestamp("start_watching", order) for order in (MONTH_FIRST, DAY_FIRST))
    counted = rows.select("file_name", month.alias("m"), day.alias("d")).groupBy("file_name").agg(
        F.count_if(F.expr("m is not null and d is null")).alias("month_first_only"),
        F.count_if(F.expr("m is null and d is not null")).alias("day_first_only"),
        F.count_if(F.expr("m != d")).alias("unclear"))
    counts = ["month_first_only", "day_first_only", "unclear"]
    months, days, unclear = map(F.col, counts)
    order = (F.when((months > 0) & (days > 0), "conflicting").when(months > 0, "month_first").when(days > 0, "day_first")
             .when(unclear > 0, "ambiguous").otherwise("any"))
    return files.select("file_name").distinct().join(counted, "file_name", "left").na.fill(0, counts).select(
        "file_name", order.alias("time_order"), *counts)


def time_order_report(lines: DataFrame) -> DataFrame:
    """:func:`time_orders` of files given as raw lines."""
    return time_orders(lines, parse_all(join_records(lines)).where(F.col("n_fields") <= MAX_FIELDS))


def month_first(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of decided files, with all start times written month-first."""
    decided = orders.where(~F.col("time_order").isin(*UNDECIDED)).select("file_name", "time_order")
    swapped = F.regexp_replace("start_watching", r"^([0-9]{1,2})/([0-9]{1,2})/", "$2/$1/")
    start = F.when(F.col("time_order") == "day_first", swapped).otherwise(F.col("start_watching"))
    return rows.join(decided, "file_name").withColumn("start_watching", start)


def load_files(spark: SparkSession, folder: str | list[str], target: str, exports: bool = False) -> LoadResult:
    """The reporting load of all CSV files in a folder.

    The files are parsed once, into ``target/delivered``.  Lines with more than nine
    fields go to ``target/rejected_lines`` with file, line number and text.  With
    ``exports``, quoted fields may hold line breaks, and files are judged by
    :func:`time_orders`; the judgement is written to ``target/time_orders``."""
    lines = read_lines(spark, folder)
    parsed = parse_all(join_records(lines) if exports else lines)
    kept_text = F.when(F.col("n_fields") > MAX_FIELDS, F.col("line"))
    replace_table(parsed.withColumn("line", kept_text), f"{target}/delivered")
    delivered = table_scan(spark, f"{target}/delivered")
    replace_table(delivered.where(F.col("n_fields") > MAX_FIELDS).select("file_name", "line_no", "line", "n_fields"), f"{target}/rejected_lines")
    rows = delivered.where(F.col("n_fields") <= MAX_FIELDS)
    if exports:
        replace_table(time_orders(lines, rows), f"{target}/time_orders")
        rows = month_first(rows, table_scan(spark, f"{target}/time_orders"))
    return reporting_load(spark, rows.select(*FEED_COLUMNS, F.col("file_name").alias("source_file")), target)
