"""The states a fact table went through as files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.operators.cleaning import reporting_clean
from feedsmith.operators.dedup import keep_latest
from feedsmith.operators.keys import dense_ids
from feedsmith.plans.incremental import comes_first
from feedsmith.plans.reports import file_date
from feedsmith.schemas import DEDUP_KEY, REPORTING_COLUMNS
from feedsmith.sources.feed import typed_feed
from feedsmith.sources.versions import PublishedTable


def fact_history(feed: DataFrame) -> DataFrame:
    """Every row that the fact table ever held, with ``valid_from``, the arrival from
    which it was kept, and ``valid_to``, the arrival of the row that took its place.

    Of rows that arrive together only the best one can be kept, so these are cut down
    before they are moved; a key then has one row per arrival at most."""
    clean = reporting_clean(typed_feed(feed), keep=["loaded_at"])
    best = clean.withColumn("place", comes_first(F.struct(*REPORTING_COLUMNS))).groupBy(*DEDUP_KEY, "loaded_at").agg(
        F.min(F.struct("place", F.struct(*REPORTING_COLUMNS).alias("row"))).alias("best")).select(*DEDUP_KEY, "loaded_at", "best.*")
    arrivals = Window.partitionBy(*DEDUP_KEY).orderBy("loaded_at")
    earlier = F.min("place").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    kept = best.withColumn("earlier", earlier).where("earlier is null or place < earlier")
    return kept.withColumn("valid_to", F.lead("loaded_at").over(arrivals)).select(
        "row.*", F.col("loaded_at").alias("valid_from"), "valid_to")


def users_by_province_trend(feed: DataFrame) -> DataFrame:
    """``as_of, province, user_count``: the distinct viewers per province at the end
    of each date on which files arrived.

    A date's summary differs from the last one by the viewers whose rows came or went,
    so these are added up instead of counting every date anew."""
    history, pair = fact_history(feed), ["province", "user_id"]
    moves = history.select(*pair, F.explode(F.array(F.struct(F.to_date("valid_from").alias("date"), F.lit(1).alias("by")),
                                                    F.struct(F.to_date("valid_to").alias("date"), F.lit(-1).alias("by")))).alias("e")).where("e.date is not null")
    rows = moves.groupBy(*pair, "e.date").agg(F.sum("e.by").alias("change")).where("change != 0")
    n = F.sum("change").over(Window.partitionBy(*pair).orderBy("date"))
    seen = rows.withColumn("n", n).select("province", "date", ((F.col("n") > 0).cast("int") - (F.col("n") - F.col("change") > 0).cast("int")).alias("by"))
    changes = seen.groupBy("province", "date").agg(F.sum("by").alias("by"))
    dated = Window.partitionBy("province").orderBy("date")
    counts = changes.select("province", "date", F.sum("by").over(dated).alias("user_count"), F.lead("date").over(dated).alias("until")).where("user_count > 0")
    # One row with all dates; each count holds until the next one.
    dates = F.broadcast(feed.agg(F.array_sort(F.collect_set(F.to_date("loaded_at"))).alias("dates")))
    held = F.filter("dates", lambda d: (d >= F.col("date")) & (F.col("until").isNull() | (d < F.col("until"))))
    return counts.join(dates).select(F.explode(held).alias("as_of"), "province", F.col("user_count").cast("long"))


def publish_monthly(spark: SparkSession, feed: DataFrame, path: str, keep: int = 3) -> DataFrame:
    """Load the files month by month, each load publishing a new version of the fact
    table at ``path``, and report the versions that stay stored.

    A version is made from the one before it and the month's own files."""
    table = PublishedTable(spark, path, keep)
    dated = feed.withColumn("month", F.trunc(file_date(), "month"))
    months = [row.month for row in dated.select("month").where("month is not null").distinct().orderBy("month").collect()]
    stored = {}
    for month in months:
        rows = reporting_clean(typed_feed(dated.where(F.col("month") == F.lit(month))))
        if stored:
            rows = rows.unionByName(table.version(max(stored)).select(*REPORTING_COLUMNS))
        stored[table.publish(dense_ids(keep_latest(rows), REPORTING_COLUMNS).withColumn("id", F.col("id").cast("int")))] = month
    report = spark.createDataFrame([], "version int, month date, rows long, viewers long")
    for number in table.versions():
        report = report.unionByName(table.version(number).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("viewers")).select(
            F.lit(number).alias("version"), F.lit(stored[number]).alias("month"), "rows", "viewers"))
    return report
