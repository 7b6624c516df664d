"""Titles with the same viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.graph import look_up
from feedsmith.operators.keys import dense_ids

BLOCK_TITLES = 250  # of one viewer, paired with another block by one task


def related_titles(views: DataFrame, top: int = 10) -> DataFrame:
    """For each title the ``top`` others whose viewers overlap most with its own:
    ``event_type``, ``related_title``, ``rank``, ``shared_viewers`` and
    ``similarity``, the shared viewers as a part of all viewers of the two.

    Titles are paired viewer by viewer, and pairs are counted where they arise, so
    that only counts are shuffled.  A viewer of very many titles would pair them all
    in one task; the titles are cut into blocks, and every two blocks are paired on
    their own."""
    watched = views.select("user_id", "event_type").distinct()
    titles = dense_ids(watched.groupBy("event_type").agg(F.count(F.lit(1)).alias("viewers")), ["event_type"], id_col="title")
    seen = watched.join(titles.select("event_type", "title"), "event_type").select("user_id", "title")
    blocks = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TITLES).alias("blocks"))
    held = (look_up(seen, blocks, "user_id").groupBy("user_id", F.pmod(F.xxhash64("title"), "blocks").alias("block"))
            .agg(F.collect_list("title").alias("titles")))
    other = held.select("user_id", F.col("block").alias("other"), F.col("titles").alias("others"))
    paired = held.join(other, "user_id").where("block <= other").repartition("user_id", "block", "other")
    pairs = paired.select(F.explode("titles").alias("a"), "others", (F.col("block") == F.col("other")).alias("same")).select(
        "a", F.explode("others").alias("b"), "same").where("a < b or (a > b and not same)")
    counts = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    both = counts.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("t"), "shared").select("t.*", "shared")
    own = titles.select(F.col("title").alias("a"), "event_type", "viewers")
    related = titles.select(F.col("title").alias("b"), F.col("event_type").alias("related_title"), F.col("viewers").alias("others"))
    scored = both.join(own, "a").join(related, "b").withColumn(
        "similarity", F.col("shared") / (F.col("viewers") + F.col("others") - F.col("shared")))
    order = Window.partitionBy("event_type").orderBy(F.desc("similarity"), "related_title")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "event_type", "related_title", "rank", F.col("shared").alias("shared_viewers"), "similarity")
