"""Texts with very many matches, first runs on empty tables, and pipeline stages on
documents with clashing columns or without ids.

All texts and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedsmith.llm import secrets, spans

WORDS = "river stone walks under bright early morning while seven quiet horses cross another narrow wooden bridge".split()


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_spans_match_python(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab1 😀") for _ in range(rng.randrange(0, 80))) for _ in range(300)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", spans.spans(F.col("text"), "k", "[a1]+b?").alias("s"))
    for text, found in frame.collect():
        assert [(s.start, s.end, s.found) for s in found] == [(m.start(), m.end(), m[0]) for m in re.finditer("[a1]+b?", text)]


def test_overlapping_spans_are_masked_once(spark):
    rng, rows = random.Random(2), []
    for _ in range(300):
        text = "".join(rng.choice("abc😀") for _ in range(rng.randrange(1, 40)))
        found = sorted((a, rng.randrange(a + 1, len(text) + 1)) for a in rng.choices(range(len(text)), k=rng.randrange(0, 12)))
        rows.append((text, [("k", a, b, "", "") for a, b in found]))
    frame = spark.createDataFrame(rows, f"text string, s {spans.SPANS}").select("text", "s", spans.replaced(F.col("text"), F.col("s"), "[x]").alias("m"))
    for text, found, masked in frame.collect():
        expected, at = "", 0
        for s in found:
            if s.end > at:
                expected += text[at:s.start] + "[x]" if s.start >= at else ""
                at = s.end
        assert masked == expected + text[at:]


def test_a_text_with_very_many_secrets(spark):
    sums = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(f"{one}  file{i}" for i, one in enumerate(sums)))], "doc_id long, text string")
    began = time.time()
    found = docs.select("doc_id", F.sha2("text", 256).alias("blob"), secrets.find_secrets(F.col("text")).alias("spans"))
    (row,) = secrets.without_secrets(docs, found).collect()
    assert row.text == "\n".join(f"[secret]  file{i}" for i in range(len(sums)))
    assert time.time() - began < 120


def test_a_ledger_begun_with_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(1, "token: abcdefghijklmn")], "doc_id long, text string")
    assert secrets.scan_documents(docs.limit(0), f"{tmp_path}/ledger").count() == 0
    assert [len(row.spans) for row in secrets.scan_documents(docs, f"{tmp_path}/ledger").collect()] == [1]


COLUMNS = ["score", "lang_pred", "blob", "spans", "rule_version", "class_id", "component_id", "content"]


@pytest.fixture()
def documents(spark, tmp_path):
    """Good prose and bad lists, half of them without an id, and ids given twice."""
    good = [(i, prose(i), 1) for i in range(120)]
    bad = [(200 + i, " ".join(f"#{j}|*{j * i}" for j in range(60, 120)), 0) for i in range(120)]
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, text) for i, text, _ in good + bad] + [(None, text) for _, text, _ in good[:20] + bad[:20]] + [(1, bad[5][1]), (201, good[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en")).withColumns({c: F.lit(f"own {c}") for c in COLUMNS})
    return docs, str(tmp_path)


@pytest.mark.parametrize("stage", ["known_language", "good_quality", "one_of_each", "secrets_masked"])
def test_stages_keep_the_documents_columns(spark, documents, stage):
    docs, folder = documents
    kept = getattr(corpus_pipeline, stage)(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.select(*COLUMNS).distinct().collect() == [tuple(f"own {c}" for c in COLUMNS)]


def test_quality_judges_each_document_by_its_text(spark, documents):
    docs, folder = documents
    kept = corpus_pipeline.good_quality(spark, docs, folder).select("doc_id", "text").collect()
    assert not [row for row in kept if "#" in row.text]
    assert len(kept) == 120 + 20 + 1
