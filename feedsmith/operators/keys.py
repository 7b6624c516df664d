"""Dense row numbers 1..N in a fixed order, without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead rows are
range-partitioned on the sort order and sorted inside each partition; the
partitioned result is checkpointed to the shared checkpoint folder so its
partitions are fixed, every partition's row count is taken (one small row per
partition), and each row's number is its partition's offset plus its
position.  Only the per-partition offsets - as many rows as partitions - are
broadcast.  :func:`number_within_groups` numbers rows inside groups the same
way, so no group, however large, lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.session import checkpoint_dir


def _sort_order(columns: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in columns]


def dense_ids(df: DataFrame, order: list[str | Column], id_col: str = "id",
              start: int | Column = 1, tiebreak: list[str | Column] | None = None,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start``, ``start + 1``, ... ascending by
    ``order`` (nulls last).  ``tiebreak`` columns refine the order where rows
    may be equal in ``order`` (equal rows then take consecutive ids in that
    order) and let the range partitioner split a heavily repeated value.
    ``partitions`` fixes the number of range partitions (by default the
    session's shuffle partitions, coalesced by adaptive execution)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort = _sort_order(list(order) + list(tiebreak or []))
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data; the checkpoint then fixes them.
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ranged = (ranged.sortWithinPartitions(*sort)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
    return numbered.select(id_col, *[c for c in df.columns])


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                         name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's position 1, 2, ... inside its ``keys`` group in
    ``order``, without putting a whole group into one task.

    Rows are range-partitioned on (keys, order, a per-row tie-break), so a
    group holding a large share of the rows - even of identical rows - is
    split over several partitions, sorted and checkpointed.  Each row's
    position is its place inside its (partition, group) run plus the number of
    the group's rows in earlier partitions, taken from a table with one row
    per (partition, group)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = df.withColumn("_tb", F.monotonically_increasing_id())
    sort = [F.col(k).asc_nulls_last() for k in keys] + list(order) + [F.col("_tb").asc()]
    ranged = tagged.repartitionByRange(partitions, *sort) if partitions else tagged.repartitionByRange(*sort)
    ranged = (ranged.sortWithinPartitions(*sort)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    runs = ranged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_part").alias("_run_part"), *[F.col(k).alias(f"_run_{k}") for k in keys], "_first",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = [F.col("_part") == F.col("_run_part")] + [F.col(k).eqNullSafe(F.col(f"_run_{k}")) for k in keys]
    return ranged.join(runs, cond).select(
        *df.columns, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias(name))
