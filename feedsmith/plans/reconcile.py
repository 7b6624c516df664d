"""Compare two fact tables and list the keys that differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.schemas import DEDUP_KEY, REPORTING_COLUMNS

BUCKETS = 4096


def _checksums(rows: DataFrame, side: str) -> DataFrame:
    """For each bucket of keys, the number of rows and two sums of row hashes."""
    nulls = [F.isnull(c) for c in REPORTING_COLUMNS]  # a hash alone skips them

    def total(*columns: str | Column) -> Column:
        return F.sum(F.xxhash64(*columns, *nulls).cast("decimal(38,0)"))

    return rows.groupBy("bucket").agg(F.struct(
        F.count(F.lit(1)), total(*REPORTING_COLUMNS), total(F.lit(1), *reversed(REPORTING_COLUMNS))).alias(side))


def fact_differences(stored: DataFrame, fresh: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``stored_rows``, ``fresh_rows`` and ``changed_columns`` of every key whose rows
    are not one and the same on both sides.  Keys may repeat.

    Each side adds up row hashes per bucket of keys.  Only rows of buckets whose
    sums differ are shuffled and compared, so equal tables cost one scan each.
    ``fresh`` is read twice and should be a stored or checkpointed table."""
    bucket = F.pmod(F.xxhash64(*DEDUP_KEY), F.lit(buckets)).alias("bucket")
    stored, fresh = (side.select(*REPORTING_COLUMNS, bucket) for side in (stored, fresh))
    sums = _checksums(stored, "stored").join(_checksums(fresh, "fresh"), "bucket", "full_outer")
    differ = [row.bucket for row in sums.where(~F.col("stored").eqNullSafe(F.col("fresh"))).select("bucket").collect()]
    values = [c for c in REPORTING_COLUMNS if c not in DEDUP_KEY]
    rows = reduce(DataFrame.unionByName, [
        side.where(F.col("bucket").isin(differ)).select(*DEDUP_KEY, F.struct(*values).alias("row"), F.lit(name).alias("side"))
        for name, side in (("stored", stored), ("fresh", fresh))])

    def of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("row"))).alias(side)

    keys = rows.groupBy(*DEDUP_KEY).agg(
        F.count_if(F.col("side") == "stored").alias("stored_rows"), F.count_if(F.col("side") == "fresh").alias("fresh_rows"), of("stored"), of("fresh"))
    single = (F.col("stored_rows") == 1) & (F.col("fresh_rows") == 1)
    changed = F.concat_ws(",", *[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}")), c) for c in values])
    return keys.where(~(single & F.col("stored").eqNullSafe(F.col("fresh")))).select(
        *DEDUP_KEY, "stored_rows", "fresh_rows", F.when(single, changed).alias("changed_columns"))
