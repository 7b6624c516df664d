"""Link embeddings of the same label whose cosine reaches a threshold.

1. Equal vectors are one class, compared once.
2. Under a random rotation, a vector's largest coordinate and its sign name a
   cell.  Near vectors mostly share it.  There are so many rotations that a pair
   at the threshold shares no cell with a probability under ``MISSED``; larger
   inputs combine more rotations to a cell, so that cells stay small.
3. Cells with many vectors are cut into blocks; a tile is a pair of blocks.
4. In a tile, each vector has a code, the signs of its rotated coordinates, and a
   correction factor, its inner product with that code.  Code times vector,
   divided by the factor, estimates the cosine of a pair without bias.  The error
   is bounded by the pair's angle and the factor, so an estimate below the bound
   settles that a pair doesn't link.  Only the others are computed exactly.

A pair that meets in several cells counts in the first.  No pairs are listed:
a tile returns each vector's number of links and one edge.

Defined results: a vector that is null, without length or with a null or
non-finite component links with nothing, as does one without a label; a shorter
vector counts as filled up with zeros; repeated rows are linked with each other;
a row without an id has no component and is not kept; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.hard_negatives import matrix, usable
from feedsmith.operators.graph import components
from feedsmith.session import checkpoint_dir

MISSED = 1e-7
CELL_ROWS = 10_000  # a cell's aim; likely more where vectors crowd
BLOCK_ROWS = 1_024


@lru_cache(maxsize=64)
def rotation(width: int, number: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    turned, upper = np.linalg.qr(np.random.default_rng([width, number]).normal(size=(width, width)))
    return turned * np.sign(np.diag(upper))


def cells(units: np.ndarray, number: int) -> np.ndarray:
    """The largest coordinate after a rotation, with its sign."""
    turned = units @ rotation(units.shape[1], number + 1)
    largest = np.abs(turned).argmax(axis=1)
    return 2 * largest + (turned[np.arange(len(units)), largest] > 0)


def cell_shape(width: int, rows: int, threshold: float) -> tuple[int, int]:
    """Rotations per cell and number of cells for each vector.  How often a pair
    at the threshold shares a largest coordinate is measured on random pairs."""
    first, other = np.random.default_rng(5).normal(size=(2, 20_000, width))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    near = threshold * first + math.sqrt(1 - threshold ** 2) * other
    shared = min(float((cells(first, 0) == cells(near, 0)).mean()), 1 - 1e-6)
    depth = max(1, math.ceil(math.log(max(rows, 1) / CELL_ROWS) / math.log(2 * width)))
    return depth, math.ceil(math.log(MISSED) / math.log(1 - shared ** depth))


def may_link(units: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs the codes of ``units`` can't rule out."""
    turn = rotation(units.shape[1], 0)
    turned, width = units @ turn, units.shape[1]
    codes = np.where(turned >= 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(width))
    factors = np.abs(turned).sum(axis=1) / math.sqrt(width)
    estimates = codes @ (others @ turn).T.astype(np.float32) / factors[:, None].astype(np.float32)
    # What a pair at the threshold adds to its estimate lies across the vector,
    # where the code's own part has the length sqrt(1 - factor^2).
    widest = math.sqrt(1 - threshold ** 2) * np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors
    return estimates >= (threshold - widest - 1e-4)[:, None]


def link_tile(units: np.ndarray, keys: np.ndarray, blocks: np.ndarray, table: int, threshold: float) -> np.ndarray:
    """Which vectors of a tile link, without pairs that share a cell of an
    earlier table or, in a tile of two blocks, lie in the same one."""
    linked = np.zeros((len(units), len(units)), dtype=bool)
    for i in range(0, len(units), 256):
        part = slice(i, i + 256)
        open_pairs = may_link(units[part], units, threshold)
        if len(np.unique(blocks)) > 1:
            open_pairs &= blocks[part, None] != blocks
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        for earlier in range(table):
            open_pairs[np.ix_(rows, columns)] &= keys[part][rows, earlier][:, None] != keys[columns, earlier]
        exact = units[part][rows] @ units[columns].T
        linked[np.ix_(rows + i, columns)] = open_pairs[np.ix_(rows, columns)] & (exact >= threshold)
    np.fill_diagonal(linked, False)
    return linked | linked.T


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each vector's component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        new = np.array([start]) if root[start] < 0 else np.zeros(0, dtype=int)
        while len(new):
            root[new] = start
            new = np.flatnonzero(linked[new].any(axis=0) & (root < 0))
    return root


def with_cells(classes: DataFrame, width: int, depth: int, count: int) -> DataFrame:
    """Add ``keys``, the numbers of each vector's cells."""
    def name_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, keys = unit_vectors(batch["vector"], width), np.zeros((len(batch), count), dtype=np.int64)
            for i in range(count * depth):
                keys[:, i // depth] = keys[:, i // depth] * 2 * width + cells(units, i)
            yield batch.append_column("keys", pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * count, keys.ravel()))

    return classes.mapInArrow(name_cells, f"{', '.join(f'{c} {kind}' for c, kind in classes.dtypes)}, keys array<long>")


def unit_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = matrix(column, width)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # lengths of tiny or huge components stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def tiles_of(classes: DataFrame) -> DataFrame:
    """``class, tile, nth, block``: each class in the tiles of its cells, with
    which of its cells that is and which block of the cell it belongs to."""
    held = classes.select("class", "label", F.posexplode("keys").alias("nth", "key")).select(
        "class", "nth", F.xxhash64("label", "nth", "key").alias("cell"))
    sizes = held.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # With a second join column both sides are dealt anew, so a crowded cell can be split.
    again = F.xxhash64("cell")
    crowded = held.withColumn("again", again).join(sizes.withColumn("again", again), ["cell", "again"])
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("class"), blocks)
    tiles = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.xxhash64("cell", F.least(i, own), F.greatest(i, own)))
    return crowded.select("class", "nth", own.alias("block"), F.explode(tiles).alias("tile"))


def near_vectors(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each vector; a component is
    named by its smallest id, and the vector with this id is kept."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    links = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
             & F.exists("vector", lambda x: x != 0))
    # Two hashes make 128 bits: different vectors never share them.
    rows = rows.withColumn("class", F.when(links, F.array(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))))
    classes = (rows.where("class is not null").groupBy("class")
               .agg(F.min("vec_id").alias("name"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                    F.first("vector").alias("vector")).checkpoint())
    n, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    celled = with_cells(classes, width, *cell_shape(width, n, threshold)).checkpoint()

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("name")
        keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        linked = link_tile(unit_vectors(tile["vector"], width), keys, tile["block"].to_numpy(), tile["nth"][0].as_py(), threshold)
        some, names = linked.any(axis=1), tile["name"].to_numpy()
        found = pa.table({"class": tile["class"], "links": linked @ tile["copies"].to_numpy(), "a": names, "b": names[roots(linked)]})
        return found.filter(pa.array(some))

    tiled = tiles_of(celled).join(celled.drop("label"), "class")
    found = tiled.groupBy("tile").applyInArrow(link, "class array<long>, links long, a long, b long").checkpoint()
    linked = components(found.where("a > b").select("a", "b").distinct()).withColumnsRenamed({"a": "name", "b": "root"})
    counted = (classes.select("class", "name", "copies")
               .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").join(linked, "name", "left")
               .select("class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "name").alias("root")))
    component = F.coalesce("root", "vec_id")
    return rows.select("vec_id", "class").join(counted, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
