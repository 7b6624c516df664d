"""Connected components with DataFrame joins.

Members that share a group (viewers of a device, say) are linked to the
group's smallest member, which keeps them connected with one edge each instead
of one per pair.  :func:`components` then shrinks any graph to stars around
each component's smallest node by alternating two steps: every node links its
larger neighbours, then its smaller ones, to its smallest neighbour.  A chain
of n nodes takes on the order of log n rounds, whatever its order.

Every step aggregates minima on the map side and joins them back, so adaptive
execution can split a node with very many neighbours.  Edges are checkpointed
each step: lineage stays short and a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import checkpoint_dir


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join an aggregate of ``rows``, one row per ``key``, back to them.  The second join column makes
    Spark shuffle both sides anew for the join, which lets adaptive execution
    split a key with very many rows; it could not split the aggregate's own
    partitions."""
    both = F.xxhash64(key)
    return rows.withColumn("_hash", both).join(table.withColumn("_hash", both), [key, "_hash"], how).drop("_hash")


def star_edges(rows: DataFrame, member: str, group: str) -> DataFrame:
    """Edges ``(a, b)``, ``a > b``, from each member to the smallest member of
    each of its groups."""
    smallest = rows.groupBy(group).agg(F.min(member).alias("b"), F.max(member).alias("_last")).where("b < _last")
    return (look_up(rows, smallest.drop("_last"), group)
            .select(F.col(member).alias("a"), "b").where("a > b").distinct())


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest neighbour."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        linked = look_up(both, smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        linked = (look_up(edges, smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .unionByName(smallest.withColumnRenamed("m", "b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(a, b)``: each node that is not its component's smallest, with that
    smallest node.  ``edges`` has columns ``a > b``."""
    checkpoint_dir(edges.sparkSession)
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    edges = edges.checkpoint()
    before, after = None, edges.agg(*mark).first()
    while after != before:
        edges = _relink(edges, larger=True).checkpoint()
        edges = _relink(edges, larger=False).checkpoint()
        before, after = after, edges.agg(*mark).first()
    return edges


def connected_users(edges: DataFrame, user: str = "user_id", item: str = "session_id") -> DataFrame:
    """``(user, cluster_id, cluster_size)``: the smallest user in each user's
    component and the component's number of distinct users."""
    rows = edges.select(F.col(user).alias("u"), F.col(item).alias("d")).distinct()
    linked = components(star_edges(rows, "u", "d")).withColumnsRenamed({"a": "u", "b": "label"})
    labels = rows.select("u").distinct().join(linked, "u", "left").select("u", F.coalesce("label", "u").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("u").alias(user), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long"))
