"""Delivered CSV files read straight from storage.

Files are read as text in ordinary splits, so a very large file is spread
over many tasks, and each line gets its exact 1-based number within its
file: its position inside its split plus the number of lines in the file's
earlier splits.  The result has the same ``(file_name, line_no, line)`` rows
as the raw-lines table, so both dialects of :mod:`feedsmith.sources.lines`
apply, headers bind per file and a file listing its columns in another order
still loads correctly.  :func:`feedsmith.sources.records.join_records` joins
lines whose quoted fields hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.schemas import FEED_COLUMNS
from feedsmith.sources.lines import parse_lines


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file_name``, ``line_no`` (1-based), ``line`` and ``loaded_at`` (the
    file's modification time) for every line of the CSV files at ``path``.

    Spark numbers the rows of a task in reading order, so a line's place in its
    split is its number less that of the split's first line.  That and the lines
    in the file's earlier splits come from a table of one row per split; the
    lines themselves are not moved or sorted."""
    paths = [path] if isinstance(path, str) else list(path)
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_seq"))
    blocks = text.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (text.join(offsets, ["file_name", "_block"])
            .select("file_name", (F.col("_seq") + F.col("_shift")).cast("long").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line"), "loaded_at"))


def read_feed_csv(spark: SparkSession, path: str | list[str], dialect: str = "plain") -> tuple[DataFrame, DataFrame]:
    """Feed rows of delivered CSV files in the shape of the typed-feed input:
    the nine feed columns as text (empty values and null tokens null),
    ``source_file`` and ``loaded_at``.  Returns ``(rows, rejected)``, the
    second holding lines with more than nine fields."""
    lines = read_lines(spark, path)
    rows, rejected = parse_lines(lines.drop("loaded_at"), dialect)
    arrived = lines.where(F.col("line_no") == 1).select("file_name", "loaded_at")
    feed = rows.join(arrived, "file_name").select(
        *FEED_COLUMNS, F.col("file_name").alias("source_file"), "loaded_at")
    return feed, rejected
