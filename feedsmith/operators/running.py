"""Running totals and maxima over groups of any size.

A window function keeps a whole group in one task.  Here a group is cut into chunks,
such as days.  Windows run inside chunks, and what a chunk inherits from the ones
before it comes from a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: list[str], chunk: str, order: str, value: Column, name: str,
            total: Callable[[Column], Column] = F.sum, with_own: bool = True) -> DataFrame:
    """Add ``name``, the sum or maximum of ``value`` over the group's rows up to and
    with each row's ``order``, a whole number; without those of equal ``order`` if
    not ``with_own``.  ``chunk`` must rise with ``order``.  Rows without a key or
    chunk are left out."""
    # The join below would drop them too, but on one of its sides only: the two would
    # then differ and what gives the rows would be computed for each.
    for column in [*keys, chunk]:
        rows = rows.where(F.col(column).isNotNull())
    rows = rows.withColumn("_value", value)
    inside = Window.partitionBy(*keys, chunk).orderBy(order).rangeBetween(Window.unboundedPreceding, 0 if with_own else -1)
    chunks = rows.groupBy(*keys, chunk).agg(total(F.col("_value")).alias("_chunk"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inherited = chunks.select(*keys, chunk, total(F.col("_chunk")).over(earlier).alias("_inherited"))
    own = F.col("_own")
    joined = (F.coalesce(own, F.lit(0)) + F.coalesce("_inherited", F.lit(0))) if total is F.sum else F.greatest(own, "_inherited")
    return (rows.withColumn("_own", total(F.col("_value")).over(inside)).join(inherited, [*keys, chunk])
            .withColumn(name, joined).drop("_value", "_own", "_inherited"))
