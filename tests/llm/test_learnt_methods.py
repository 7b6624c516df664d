"""How well the learnt methods do on texts they have not seen.

All addresses, member numbers and hosts here are made up for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsmith.llm import fingerprints, jobs, personal_data, url_filter


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    found = jobs.document_languages(spark, folder).join(jobs.read(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang_pred != 'und'").groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"))
    shares = {row.lang: row.share for row in right.where("lang is not null").collect()}
    assert len(shares) > 1 and min(shares.values()) >= 0.95


def test_half_replaced_texts_are_related(spark, folder):
    docs = jobs.read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    after = texts[1:] + texts[:1]
    edited = [text[:len(text) - len(text) // 2] + other[:len(text) // 2] for text, other in zip(texts, after)]
    rows = spark.createDataFrame(list(zip(texts, edited, after)), "text string, edited string, after string")
    lexicon = fingerprints.telling_terms(docs)
    for name in ("text", "edited", "after"):
        rows = rows.withColumn(f"{name}_print", fingerprints.fingerprint(lexicon, rows, name))
    near = np.array(rows.select(fingerprints.likeness("text_print", "edited_print"), fingerprints.likeness("text_print", "after_print")).collect())
    recall, mistaken = (near >= fingerprints.RELATED).mean(axis=0)
    assert recall >= 0.9 and mistaken <= 0.02


def test_unwanted_hosts_without_a_seed_word(spark):
    """Hosts that share words with seeded ones are blocked, whether or not they hold a seed word."""
    draw = np.random.default_rng(8)
    bad, good = "jackpot roulette bonus slots wager poker".split(), "garden library museum science cooking travel".split()

    def hosts(words, n, seed=""):
        return [f"http://{seed}{''.join(draw.choice(words, 2, replace=False))}.org/{draw.choice(words)}" for _ in range(n)]

    urls = hosts(bad, 120, "casino") + hosts(good, 400) + hosts(bad, 40)
    text = f"<p>{' '.join([*bad, *good, 'casino'] * 3)}</p>"
    pages = spark.createDataFrame([(i, url, text) for i, url in enumerate(urls)], "page_id long, url string, html string")
    blocked = np.array([row.verdict == "block" for row in url_filter.judge_urls(pages, [("net/", "block")]).orderBy("page_id").collect()])
    assert blocked[520:].mean() >= 0.9 and blocked[120:520].mean() <= 0.02


def test_planted_member_numbers_are_found(spark):
    """Of identifiers in contexts that also hold addresses nearly all are found, and none of the plain numbers."""
    draw = np.random.default_rng(9)
    contexts = ["reach member", "account holder", "registered customer", "send invoices"]
    plain = ["version number", "built in", "page count"]
    texts = [f"Please {c} user{i}@mail.example today." for i, c in enumerate(draw.choice(contexts, 400))]
    planted = [f"Then {c} AB{draw.integers(10**6, 10**7)} again." for c in draw.choice(contexts, 60)]
    clean = [f"The {c} {draw.integers(10**6, 10**7)} again." for c in draw.choice(plain, 200)]
    docs = spark.createDataFrame(list(enumerate(texts + planted + clean)), "doc_id long, text string")
    found = personal_data.personal_data(docs).where(F.exists("spans", lambda s: s["kind"] == "context"))
    ids = {row.doc_id for row in found.select("doc_id").collect()}
    assert len(ids & set(range(400, 460))) >= 54 and not ids - set(range(400, 460))
