"""Filling missing content types from the title and the device type.

The feed promises that a title has one content type, so the model is a
lookup learnt with two aggregations: for every title the content type it
was most often seen with, and for every device type likewise as a fallback,
then the most common type overall.  Content types are compared in their
usual capitalisation (``series`` and ``SERIES`` count as ``Series``).
Training and prediction are joins and aggregations; the title table is
broadcast only when its row count is proven small, else shuffle-joined
(adaptive execution splits popular titles), and the overall type is one
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.graph import look_up


def canonical_type(c: Column | str) -> Column:
    """``Series``/``Movie``/``Clip``/``Live`` whatever the letter case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.lower(c))


def _majority(df: DataFrame, key: str, label: str) -> DataFrame:
    counts = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(label).asc())
    return (counts.withColumn("_r", F.row_number().over(best)).where("_r = 1")
            .select(key, F.col(label).alias(f"{key}_{label}"), F.col("_n").alias(f"{key}_support")))


def train(rows: DataFrame, title: str = "event_type", device: str = "device_type",
          label: str = "content_type") -> dict[str, DataFrame]:
    """Learn title, device-type and overall majority content types from rows
    whose ``label`` is known (not null).  The learnt tables are checkpointed,
    so predicting reads them instead of aggregating the rows again."""
    known = rows.where(F.col(label).isNotNull()).select(
        title, device, canonical_type(label).alias("label"))
    overall = known.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.col("_n").desc(), F.col("label").asc()).limit(1).select(F.col("label").alias("overall_label"))
    return {"title": _majority(known, title, "label").checkpoint(eager=True),
            "device": _majority(known, device, "label").checkpoint(eager=True),
            "overall": overall.checkpoint(eager=True)}


def predict(model: dict[str, DataFrame], rows: DataFrame, title: str = "event_type",
            device: str = "device_type") -> DataFrame:
    """Add ``predicted_content_type`` and ``basis`` (``title``, ``device_type``
    or ``overall``) to ``rows``."""
    by_title = rows.join(model["title"], title, "left")
    by_device = by_title.join(model["device"], device, "left")
    top = model["overall"].first()
    overall = F.lit(top["overall_label"] if top else None).cast("string")
    t, d = F.col(f"{title}_label"), F.col(f"{device}_label")
    return (by_device
            .withColumn("predicted_content_type", F.coalesce(t, d, overall))
            .withColumn("basis", F.when(t.isNotNull(), F.lit("title"))
                        .when(d.isNotNull(), F.lit("device_type")).otherwise(F.lit("overall")))
            .select(*rows.columns, "predicted_content_type", "basis"))


def fill_device_types(typed: DataFrame) -> DataFrame:
    """Fill missing device types with the one that most rows of the same device have,
    ties by the smallest.  A type that is present never changes."""
    counts = typed.where("session_id is not null and device_type is not null").groupBy("session_id", "device_type").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("session_id").agg(F.min_by("device_type", F.struct(-F.col("n"), "device_type")).alias("usual"))
    # Only rows that lack a type are joined.
    open_rows = typed.where("device_type is null and session_id is not null")
    filled = look_up(open_rows, usual, "session_id", "left").withColumn("device_type", F.col("usual"))
    return typed.where("device_type is not null or session_id is null").unionByName(filled.select(*typed.columns))
