"""Joins the lines of CSV files to records, whose quoted fields may hold line breaks.

Whether a line goes on with the record before it depends on all quotes before it.
But each line can tell by itself how it ends in either case: inside a quoted field
or not, if it begins inside one or not.  So files are read in blocks of lines.
Every block works out both cases at once, the few rows of one per block settle which
holds, and only lines of records that span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 100_000

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# Whole fields, each with its comma, then a quoted field that isn't closed.
_ENDS_OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+{_QUOTED}\z'


def _states(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``closed`` and ``opened``: whether each row begins inside a quoted field,
    if its group does not and if it does.  ``if_closed`` and ``if_open`` tell how a
    row ends.

    A row that ends alike in both cases settles what follows; every other row
    either passes the state on or turns it round."""
    until = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = until.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.when(F.col("if_closed") & ~F.col("if_open"), 1).otherwise(0)
    counted = rows.withColumn("_turns", F.sum(turns).over(until))
    settled = F.when(F.col("if_closed") == F.col("if_open"), F.struct(F.col("if_closed").alias("open"), F.col("_turns").alias("turns")))
    counted = (counted.withColumn("_settled", F.last(settled, ignorenulls=True).over(before))
               .withColumn("_earlier", F.coalesce(F.lag("_turns").over(Window.partitionBy(*group).orderBy(order)), F.lit(0))))
    turned = (F.col("_earlier") - F.coalesce("_settled.turns", F.lit(0))) % 2 == 1
    return counted.withColumns({name: F.coalesce("_settled.open", F.lit(start)) != turned for name, start in (("closed", False), ("opened", True))}
                               ).drop("_turns", "_settled", "_earlier")


def join_records(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` of the first line, and ``line``, the record's
    whole text with its line breaks.  A quoted field that is never closed runs to
    the end of its file."""
    line, quoted = F.col("line"), F.col("line").contains('"')
    rows = lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"),
                        (quoted & line.rlike(_ENDS_OPEN)).alias("if_closed"),
                        (~quoted | F.concat(F.lit('"'), line).rlike(_ENDS_OPEN)).alias("if_open"))
    until = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)

    def last_start(state: str) -> Column:
        return F.max(F.when(~F.col(state), F.col("line_no"))).over(until)

    rows = _states(rows, ["file_name", "block"], "line_no").withColumns(
        {"start_closed": last_start("closed"), "start_opened": last_start("opened")})

    def end(state: str) -> Column:
        return F.when(F.col(state), F.col("if_open")).otherwise(F.col("if_closed"))

    blocks = rows.groupBy("file_name", "block").agg(
        F.max_by(end("closed"), "line_no").alias("if_closed"), F.max_by(end("opened"), "line_no").alias("if_open"),
        F.max("start_closed").alias("start_closed"), F.max("start_opened").alias("start_opened"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = _states(blocks, ["file_name"], "block").select(
        "file_name", "block", F.col("closed").alias("begins_open"),
        F.max(F.when(F.col("closed"), F.col("start_opened")).otherwise(F.col("start_closed"))).over(earlier).alias("carried"))

    def either(name: str) -> Column:
        return F.when(F.col("begins_open"), F.col(f"{name}opened")).otherwise(F.col(f"{name}closed"))

    placed = rows.join(begins, ["file_name", "block"]).select(
        "file_name", "line_no", "line", F.coalesce(either("start_"), "carried").alias("start"),
        (either("") | F.when(either(""), F.col("if_open")).otherwise(F.col("if_closed"))).alias("spans"))
    joined = placed.where("spans").groupBy("file_name", "start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    return placed.where("not spans").select("file_name", "line_no", "line").unionByName(joined.select(
        "file_name", F.col("start").alias("line_no"), F.array_join(F.transform("parts", lambda part: part["line"]), "\n").alias("line")))
