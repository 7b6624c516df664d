"""Find hard negatives: for each anchor vector and each of its nearest rows of the
same label, the rows of other labels that score nearly as high.

Scores are inner products of vectors whose components became whole numbers, so
they are exact and equal everywhere.  A row's negatives for one positive lie in
a window of scores given as shares of the positive's.

Both searches, for positives and then for negatives, work alike:

1. Rows are numbered by label and length and cut into groups of equal size.
   Anchors meet every group that may hold an answer, in blocks.
2. A group's rows fall into buckets of similar length, each with a sorted list of
   values for every coordinate.  The score that a row must reach, divided by the
   anchor's and the bucket's length, is a cosine, and allows a row only a range of
   values in each coordinate.  An anchor's largest coordinates have the narrowest
   ranges; the rows that lie in all of them are its candidates.
3. Candidates are scored exactly.  The last of the best rows found so far raises
   the score to reach in the next bucket.

Each task returns only the best rows of its group; these are merged per anchor.

Defined results: rows with a null id, label or vector, or with a null or
non-finite component, take no part; a shorter vector counts as filled up with
zeros; of rows that repeat an id, the one smallest in label and vector counts;
equal scores are ordered by id; an anchor is never its own positive; without
positives or negatives there are no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.keys import dense_ids
from feedsmith.session import checkpoint_dir

GROUP_ROWS = 16_384   # compared with a block of anchors by one task
BLOCK_ANCHORS = 2_048
BUCKET_ROWS = 512     # of similar length
FOCUS = 4             # coordinates whose ranges are intersected
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def usable(vector: Column) -> Column:
    """True where every component is a finite number."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix, filled up with zeros to at least ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    width = max(width, int(lengths.max(initial=0)))
    flat, out = column.flatten().to_numpy(zero_copy_only=False), np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def feasible(cosines: np.ndarray, focus: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values a unit vector's coordinate lies, if it has at least
    this cosine with a unit vector whose coordinate is ``focus``."""
    own, apart = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosines, -1, 1))[:, None]
    return np.cos(np.minimum(own + apart, np.pi)) - 1e-6, np.cos(np.maximum(own - apart, 0)) + 1e-6


def candidates(bucket: np.ndarray, anchors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Which rows of a bucket lie in the feasible ranges of each anchor, both
    given as unit vectors."""
    rows, found = len(bucket), np.ones((len(anchors), len(bucket)), dtype=bool)
    found[cosines > 1] = False
    focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
    low, high = feasible(cosines, np.take_along_axis(anchors, focus, axis=1))
    for coordinate in np.unique(focus):
        at, k = np.nonzero(focus == coordinate)
        order = np.argsort(bucket[:, coordinate], kind="stable")
        values = bucket[order, coordinate]
        first, last = np.searchsorted(values, low[at, k]), np.searchsorted(values, high[at, k], side="right")
        for anchor, a, b in zip(at, first, last):
            if b - a < rows:  # outside its range, an anchor has no candidates
                found[anchor, order[:a]] = False
                found[anchor, order[b:]] = False
    return found


def exact_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, in the fastest exact arithmetic."""
    largest = np.linalg.norm(anchors, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def best_of(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best entries of each group, best first."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else groups
    rank = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
    return order[rank < keep]


def search_group(anchors: pa.Table, rows: pa.Table, scale: float, same_label: bool, keep: int) -> pa.Table:
    """The best ``keep`` rows of a group within each window of each anchor."""
    width = max(matrix(t["vector"]).shape[1] for t in (anchors, rows))
    points, vectors = (np.floor(scale * matrix(t["vector"], width)) for t in (anchors, rows))
    labels, ids, own_labels, own_ids = (t[c].to_numpy() for t in (rows, anchors) for c in ("label", "vec_id"))
    windows = anchors["windows"].combine_chunks()
    counts = windows.value_lengths().to_numpy().astype(np.int64)
    holder, starts = np.repeat(np.arange(len(anchors)), counts), np.cumsum(counts) - counts
    name, low, high = (windows.flatten().field(c).to_numpy() for c in ("name", "low", "high"))
    lengths, sizes = np.linalg.norm(points, axis=1), np.linalg.norm(vectors, axis=1)
    order, reach = np.argsort(-sizes, kind="stable"), low.copy()
    best = [np.zeros(0, dtype=np.int64)] * 3  # window, score, id
    for i in range(0, len(order), BUCKET_ROWS):
        part = order[i:i + BUCKET_ROWS]
        least = np.full(len(points), HIGHEST)
        np.minimum.at(least, holder, reach)
        with np.errstate(divide="ignore", invalid="ignore"):
            # A score of 0 or less bounds no cosine.
            cosines = np.where(least > 0, np.nan_to_num(least / (lengths * sizes[part].max()), posinf=2), -1)
            units = [np.nan_to_num(x / n[:, None]) for x, n in ((vectors[part], sizes[part]), (points, lengths))]
        found = candidates(*units, cosines) & ((own_labels[:, None] == labels[part]) == same_label)
        if same_label:
            found &= own_ids[:, None] != ids[part]
        scores = exact_products(points, vectors[part])
        anchor, row = np.nonzero(found & (scores >= least[:, None]))
        # Every window of an anchor takes its pick of the candidates.
        times = counts[anchor]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        anchor, row = np.repeat(anchor, times), np.repeat(row, times)
        window, score = starts[anchor] + nth, scores[anchor, row]
        fits = (score >= reach[window]) & (score <= high[window])
        best = [np.concatenate(x) for x in zip(best, (window[fits], score[fits], ids[part][row[fits]]))]
        kept = best_of(*best, keep)
        best = [x[kept] for x in best]
        worst = np.full(len(reach), HIGHEST)
        np.minimum.at(worst, best[0], best[1])
        reach = np.where(np.bincount(best[0], minlength=len(reach)) >= keep, worst, low)
    return pa.table({"anchor_id": own_ids[holder[best[0]]], "name": name[best[0]], "vec_id": best[2], "score": best[1]})


def best_rows(anchors: DataFrame, rows: DataFrame, n_groups: int, scale: float, same_label: bool, keep: int) -> DataFrame:
    """``anchor_id, name, vec_id, score, rank``: the best ``keep`` rows in each
    named window of each anchor, among rows of its label or of all others."""
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    if same_label:
        dealt = dealt.join(rows.select("label", "grp").distinct(), "label")
    else:
        dealt = dealt.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)).cast("array<long>")))
    # New names for the same columns: anchors are rows of this table too.
    spread = rows.select(*[F.col(c).alias(c) for c in rows.columns],
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "name", "vec_id", "score")})
        return search_group(left, right, scale, same_label, keep)

    found = dealt.groupBy("grp", "block").cogroup(spread.groupBy("grp", "block")).applyInArrow(
        search, "anchor_id long, name long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def percent_of(score: Column, percent: int) -> Column:
    """A share of a whole-number score, rounded down."""
    part = score * percent
    return ((part - F.pmod(part, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: float = 256,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: per anchor and positive the best negatives whose score lies
    in the ``window``, in percent of the positive's.  Components are multiplied
    by ``scale`` and rounded down to whole numbers."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (dense_ids(rows.withColumn("length", length), ["label", "length", "vec_id"], id_col="number", start=0)
            .withColumn("grp", F.floor(F.col("number") / GROUP_ROWS)).drop("number", "length"))
    n_groups = (rows.agg(F.max("grp")).first()[0] or 0) + 1
    anchors, rows = rows.where("is_anchor").select("vec_id", "label", "vector"), rows.drop("is_anchor")

    def limits(name: Column, low: Column, high: Column) -> Column:
        return F.array(F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high")))

    everything = limits(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST))
    positives = best_rows(anchors.withColumn("windows", everything), rows, n_groups, scale, True, n_positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    score, (low, high) = F.col("positive_score"), window
    spans = positives.groupBy("anchor_id").agg(F.flatten(F.collect_list(
        limits(F.col("positive_id"), -percent_of(-score, low), percent_of(score, high)))).alias("windows"))
    asked = anchors.join(spans, anchors["vec_id"] == spans["anchor_id"]).drop("anchor_id")
    negatives = best_rows(asked, rows, n_groups, scale, False, n_negatives).withColumnsRenamed(
        {"name": "positive_id", "vec_id": "negative_id", "score": "negative_score"})
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
