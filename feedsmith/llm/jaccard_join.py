"""Link documents whose sets of word n-grams are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; the result is each document's connected component.

1. Documents with equal sets are one class, compared once.
2. Classes that agree on one of several min-hash keys fall into one cluster.
   Keys only choose what to compare: there are enough of them that a pair at
   the threshold shares none with a probability under ``MISSED``, less than
   that of two different shingles having the same 64-bit hash in a large corpus.
3. A cluster is cut by set size into bands, so that only neighbouring bands can
   link, and each band into blocks of bounded size.  A tile is a pair of blocks.
4. Inside a tile each set has a hashed bitmap.  The bits one set has and the
   other lacks bound their overlap from above; only pairs that pass are
   intersected exactly.  A set already linked to the component being grown is
   not compared again, so a group of near copies costs one link per copy.

No group is held whole by a task, and no pairs are listed: links leave a tile
as one edge per set.

Defined results: a null, empty or blank text has an empty set and links with
nothing; a text with fewer words than a shingle is one shingle; a row without
an id has no component; repeated rows get the same component; an empty table
gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.words import MIX, hashed
from feedsmith.operators.graph import components, star_edges
from feedsmith.session import checkpoint_dir

MISSED = 1e-9
BLOCK_SHINGLES = 100_000  # total set size of a block
BITS = 2048               # of a bitmap


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams.  A-Z count as a-z."""
    hashes = hashed((text or "").encode().lower().split())
    if not len(hashes):
        return hashes
    size, combined = min(words, len(hashes)), np.uint64(len(hashes) if len(hashes) < words else words)
    for i in range(size):
        combined = (combined ^ hashes[i:len(hashes) - size + 1 + i]) * MIX
        combined ^= combined >> np.uint64(29)
    return np.unique(combined)


def key_shape(threshold: float) -> tuple[int, int]:
    """Min-hashes per key and number of keys for a similarity threshold."""
    rows = max(1, int(math.log(0.4) / math.log(threshold)))
    return rows, math.ceil(math.log(MISSED) / math.log(1 - threshold ** rows))


def class_keys(found: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    """The keys of a set: hashes of its minima under ``len(factors)`` orders."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(least, (short[i:i + 256, None] * factors).min(axis=0), out=least)
    keys = np.arange(1, len(factors) // rows + 1, dtype=np.uint64)
    for part in least.reshape(-1, rows).T:
        keys = (keys ^ part) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``doc_id, text_hash, n_shingles, class_id, keys`` of each document."""
    rows, count = key_shape(threshold)
    smallest = math.floor(threshold / (1 - threshold) + 1e-9)  # sets under this size only link when equal

    @F.pandas_udf("n_shingles long, class_id string, keys array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        factors = np.random.default_rng(7).integers(0, 1 << 31, rows * count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        out = []
        for text in texts:
            found = shingles(text, words)
            keys = class_keys(found, factors, rows) if len(found) >= smallest else np.zeros(0, np.int64)
            out.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None, keys))
        return pd.DataFrame(out, columns=["n_shingles", "class_id", "keys"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("_s")).select("doc_id", "text_hash", "_s.*")


def link_tile(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Edges from each set to the smallest id of its component within a tile."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), BITS), dtype=bool)
    for row, found in zip(bits, sets):
        row[found % np.uint64(BITS)] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    apart, edges = np.ones(len(sets), dtype=bool), []
    for root in range(len(sets)):
        if not apart[root]:
            continue
        apart[root] = False
        reached = [root]
        for at in reached:
            rest = np.flatnonzero(apart)
            needed = np.ceil(threshold / (1 + threshold) * (sizes[rest] + sizes[at]) - 1e-6)
            rest, needed = (x[needed <= np.minimum(sizes[rest], sizes[at])] for x in (rest, needed))
            if not len(rest):
                continue
            missing = np.bitwise_count(bitmaps[at] & ~bitmaps[rest]).sum(axis=1)
            extra = np.bitwise_count(~bitmaps[at] & bitmaps[rest]).sum(axis=1)
            rest = rest[(sizes[at] - missing >= needed) & (sizes[rest] - extra >= needed)]
            for i in range(0, len(rest), 256):
                part = rest[i:i + 256]
                joined = np.concatenate([sets[k] for k in part])
                place = np.minimum(np.searchsorted(sets[at], joined), sizes[at] - 1)
                starts = np.cumsum(sizes[part]) - sizes[part]
                common = np.add.reduceat((sets[at][place] == joined).astype(np.int64), starts)
                # Whole numbers, so that a similarity right at the threshold links.
                linked = part[common * 1000 >= round(threshold * 1000) * (sizes[part] + sizes[at] - common)]
                apart[linked] = False
                reached.extend(linked.tolist())
                edges.extend((int(ids[k]), int(ids[root])) for k in linked)
    return edges


def tiles_of(clusters: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, text_hash, tile``: each class with every tile it belongs to."""
    banded = clusters.withColumn("band", F.floor(F.log("n_shingles") / -math.log(threshold * 0.999)))
    blocks = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    around = (blocks.select("cluster", F.explode(F.array(*[F.struct((F.col("band") + i).alias("band"), F.lit(-i).alias("step"), "blocks")
                                                          for i in (-1, 0, 1)])).alias("n")).select("cluster", "n.*")
              .groupBy("cluster", "band").agg(*[F.coalesce(F.max(F.when(F.col("step") == i, F.col("blocks"))), F.lit(0)).alias(name)
                                                for i, name in ((-1, "below"), (0, "same"), (1, "above"))]))
    own = F.pmod(F.xxhash64("doc_id"), F.col("same"))

    def pairs(count: str, key) -> F.Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), key)).otherwise(F.array())

    tile = F.concat(
        pairs("same", lambda i: F.xxhash64("cluster", "band", F.lit(0), F.least(i, own), F.greatest(i, own))),
        pairs("above", lambda i: F.xxhash64("cluster", "band", F.lit(1), own, i)),
        pairs("below", lambda i: F.xxhash64("cluster", F.col("band") - 1, F.lit(1), i, own)))
    # With a further join column both sides are dealt anew, so a large cluster can be split.
    again = F.xxhash64("cluster", "band")
    found = banded.withColumn("again", again).join(around.withColumn("again", again), ["cluster", "band", "again"])
    return found.select("doc_id", "text_hash", F.explode(tile).alias("tile"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document; the component is named
    by its smallest document id."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = signatures(docs, words, threshold).checkpoint()
    classes = (signed.where("doc_id is not null and class_id is not null").groupBy("class_id")
               .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "keys")).alias("c")).select("class_id", "c.*").checkpoint())
    clusters = components(star_edges(classes.select("doc_id", F.explode("keys").alias("key")), "doc_id", "key"))
    clusters = clusters.unionByName(clusters.select(F.col("b").alias("a"), "b").distinct())
    members = classes.drop("keys", "class_id").join(clusters.withColumnsRenamed({"a": "doc_id", "b": "cluster"}), "doc_id")

    @F.pandas_udf("binary")
    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda one: shingles(one, words).tobytes())

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        edges = link_tile(ids, [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()], threshold)
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})

    compared = (docs.withColumn("text_hash", F.xxhash64("text"))
                .join(members.select("doc_id", "text_hash").hint("shuffle_hash"), ["doc_id", "text_hash"])
                .select("doc_id", "text_hash", sets("text").alias("shingles")))
    tiled = compared.join(tiles_of(members, threshold), ["doc_id", "text_hash"]).select("tile", "doc_id", "shingles")
    links = tiled.groupBy("tile").applyInArrow(link, "a long, b long").where("a > b").distinct()
    found = components(links).withColumnsRenamed({"a": "doc_id", "b": "component_id"})
    named = classes.select("class_id", "doc_id").join(found, "doc_id", "left").select(
        "class_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return signed.join(named, "class_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
