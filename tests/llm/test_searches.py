"""Searches and links among vectors and documents, against brute force."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsmith.llm import hard_negatives as negatives
from feedsmith.llm import near_vectors as near
from feedsmith.llm.lexical_search import best_documents

VECTORS = "vec_id long, embedding array<float>, label int"


def some_vectors(n=700, width=16, labels=3, seed=3):
    """Random vectors of different lengths in a few dense groups, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, width))
    points = (centres[rng.integers(0, 40, n)] + rng.normal(size=(n, width)) * rng.choice([0.02, 0.08, 1], (n, 1))) * rng.uniform(0.2, 2, (n, 1))
    rows = [(i, [float(np.float32(x)) for x in p], int(rng.integers(labels))) for i, p in enumerate(points)]
    rows += [(n + i, rows[5][1], rows[5][2]) for i in range(4)]  # copies
    return rows + [(n + 10, None, 1), (n + 11, [float("nan")] * width, 1), (n + 12, [0.0] * width, 1), (n + 13, [1.0] + [None] * (width - 1), 1),
                   (n + 14, rows[5][1], None), (n + 15, [float("inf")] * width, 1), (n + 16, [3.0, 1.0], 1), (n + 17, [], 1)]


def plain_negatives(rows, is_anchor, window=(30, 90)):
    width = 16
    usable = {i: (np.floor(256 * np.array(v + [0] * (width - len(v)))).astype(int), label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in filter(is_anchor, usable):
        point, own = usable[anchor]
        scored = sorted((-int(point @ v), i) for i, (v, _) in usable.items() if i != anchor)
        for positive, p in [x for x in scored if usable[x[1]][1] == own][:5]:
            fits = [(n, i) for n, i in scored if usable[i][1] != own and window[0] * -positive <= -100 * n <= window[1] * -positive]
            found |= {(anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(fits[:10], 1)}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    for name, size in (("GROUP_ROWS", 200), ("BLOCK_ANCHORS", 30), ("BUCKET_ROWS", 64)):
        monkeypatch.setattr(negatives, name, size)
    rows = some_vectors()
    frame = spark.createDataFrame(rows, VECTORS).withColumn("rank", F.lit("x")).repartition(3)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows, lambda i: i % 10 == 0)


def test_ranges_leave_out_rows_but_no_answer():
    rng = np.random.default_rng(1)
    rows, anchors = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.normal(size=(500, 8)), rng.normal(size=(20, 8))))
    found = negatives.candidates(rows, anchors, np.full(20, 0.8))
    assert found[anchors @ rows.T >= 0.8].all()
    assert found.mean() < 0.5


def test_hard_negatives_of_an_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def plain_links(rows, threshold):
    width, ids = 16, [row[0] for row in rows]
    units = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v):
            v = np.array(v + [0] * (width - len(v)))
            units[i] = v / np.linalg.norm(v), label
    links = {i: {k for k in units if k != i and i in units and units[k][1] == units[i][1] and units[k][0] @ units[i][0] >= threshold} for i in ids}
    root = {}
    for i in sorted(ids):
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = i
                todo += links[at]
    return {(i, len(links[i]), root[i], root[i] == i) for i in ids}


@pytest.mark.parametrize("cell_rows", [10_000, 3])
def test_near_vectors_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near, "BLOCK_ROWS", 7)
    monkeypatch.setattr(near, "CELL_ROWS", cell_rows)
    rows = some_vectors(labels=2)
    frame = spark.createDataFrame(rows, VECTORS).withColumn("name", F.lit(1)).withColumn("copies", F.lit(1))
    assert {tuple(r) for r in near.near_vectors(frame).collect()} == plain_links(rows, 0.98)


def test_near_vectors_of_odd_tables(spark):
    assert near.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (3, [1.0, 0.0], 1)]
    found = near.near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 1, 3, True), (3, 1, 3, True), (None, 0, None, False)]


def test_codes_never_rule_out_a_link():
    rng = np.random.default_rng(2)
    first = rng.normal(size=(300, 32))
    other = first + rng.normal(size=first.shape) * 0.15
    first, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (first, other))
    maybe = near.may_link(first, other, 0.98)
    assert maybe[first @ other.T >= 0.98].all()
    assert maybe.mean() < 0.05


def plain_search(docs, items, top):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counted = [(doc, Counter(terms(text)), len(terms(text))) for doc, text in docs]
    n_docs, n_words = sum(n > 0 for _, _, n in counted), sum(n for _, _, n in counted)
    held, found = Counter(word for _, words, _ in counted for word in words), set()
    for item, text in items:
        scores = []
        for doc, words, n in counted:
            score = 0
            for word in terms(text):
                if words[word]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[word] + 1)))
                    score += weight * (1000000000 * words[word] // (1000 * words[word] + 12 * (75 + 25 * n * n_docs // n_words)))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_best_documents_match_brute_force(spark):
    rng = np.random.default_rng(4)
    words = np.array([*"abcdefghij", "Äpfel", "ÄPFEL", "the", "THE", "x1", "rare", "word9", "ß", "日本", "É"])

    def text(n):
        return "".join(word + str(rng.choice([" ", "-", "\n", "_", "\x00", "…"])) for word in rng.choice(words, n, p=np.arange(20, 0, -1) / 210))

    docs = [(i, text(int(rng.integers(0, 40)))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " -- "), (603, docs[3][1]), (604, docs[3][1])]
    items = [(i, text(int(rng.integers(1, 15)))) for i in range(30)] + [(30, None), (31, "unknownword"), (32, docs[3][1])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit(0)).repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), top=7).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_search(docs, items, 7)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


def test_searches_read_the_given_tables(spark, data_root):
    from feedsmith.llm import jobs
    folder = os.path.join(data_root, "sf0.001")
    assert jobs.documents_for_items(spark, folder).where("rank = 1").count() > 0
    assert jobs.near_embeddings(spark, folder).count() == spark.read.parquet(f"{folder}/embeddings.parquet").count()
