"""The document operators on small tables, with odd rows, against plain versions.

All texts, secrets, addresses and numbers here are made up for the tests.
"""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedsmith.llm import (fingerprints, jaccard_join, language, packing, personal_data, pieces, quality_rules,
                           secrets, spans, url_filter, warc)

WORDS = "river stone walks under bright early morning while seven quiet horses cross another narrow wooden bridge".split()
ODD = [None, "", " ", "a", "one two", "ends here. ", "tab\tand  spaces\nlines\n\n", "日本語 😀 ½² x².y", "x" * 5000, "na " * 3000]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("keys", F.lit(1))


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "http://a", None), (4, "http://b", ""), (5, "u", "é" * 900), (None, "u", "same")]
    rows += [(i, f"http://c/{i}", f"<html>{prose(i)}</html>") for i in range(10, 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{tmp_path}/a", "2025-01-01T00:00:00Z")
    found = {row.page_id: row for row in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        body = (html or "").encode()
        assert found[page].payload_bytes == len(body)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert found[page].record_type == "revisit" or bytes(found[page].payload) == body
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    warc.write_archives(warc.with_revisits(pages.limit(0)), f"{tmp_path}/none", "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_piece_ids_equal_the_library(spark):
    data = pieces.read_model(model("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ODD + [prose(1), "== !!!! ----  ▁▁ <s> \x00", "I'm  here;  it's   50%."]
    rows = pieces.decode_ids(pieces.encode_texts(table(spark, texts), data), data).collect()
    for row in rows:
        expected = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected)


def test_network_learns_from_gradients():
    network = language.ByteNetwork.untrained(["x", "y"])
    texts = [bytes([97 + i % 2]) * 30 for i in range(40)]
    network.train(texts, np.arange(40) % 2, steps=40, batch=16)
    assert network.pooled([b"aaaa" * 50, b"bbbb" * 50]).argmax(axis=1).tolist() == [0, 1]


def test_language_of_odd_texts(spark):
    docs = table(spark, [prose(i) for i in range(30)] + [None, "", "12 34"]).withColumn("lang", F.lit("xx"))
    found = language.predict_languages(docs, language.train_network(docs)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found] == ["xx"] * 30 + ["und"] * 3
    assert {row.lang_pred for row in language.predict_languages(docs, language.train_network(docs.limit(0))).collect()} == {"und"}


def test_repeated_words_and_learnt_rules(spark):
    rows = quality_rules.text_statistics(table(spark, [*ODD, "a b c x a b c", "a a a a"])).orderBy("doc_id").collect()
    assert [row.n_repeat_words for row in rows][-3:] == [3000, 6, 4]
    assert [row.n_words for row in rows][:5] == [0, 0, 0, 1, 2]
    texts = [prose(i) if i % 3 else re.sub(" ", "# ", prose(i)) for i in range(150)]
    described = quality_rules.text_statistics(table(spark, texts))
    rules = quality_rules.learn_rules(described, F.col("doc_id") % 3 == 0)
    assert [row[0] for row in described.orderBy("doc_id").select(quality_rules.verdict(rules)).collect()] == [i % 3 > 0 for i in range(150)]
    assert quality_rules.learn_rules(described.limit(0), F.lit(True)) == []


def test_urls_by_rule_and_by_words(spark):
    urls = [None, "no scheme", "http://Sub.Bad.net/x?y", "https://goodnet/", "http://freecasino.org/win"] + ["http://casino-free.org/a"] * 9 + ["http://river.org/a"] * 60
    pages = spark.createDataFrame([(i, u, None if i % 2 else "<p>river free casino</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, [("net/", "block")]).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in found[:5]] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("sub.bad.net", "/x", "net/", "block"), ("goodnet", "/", None, "allow"),
        ("freecasino.org", "/win", None, "block")]
    assert {row.verdict for row in found[14:]} == {"allow"}


def test_hosts_with_many_pages_are_split(spark):
    rows = [("http://cheappills.org/a", "<p>welcome to cheappills, see www.cheappills.org/b</p>")] * 30 + [("http://river.org/a", "<p>cheap pills river</p>")] * 60
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, [("net/", "block")]).orderBy("page_id").collect()
    assert found[0].words == ["cheap", "pills", "org", "a"]
    assert [row.verdict for row in found] == ["block"] * 30 + ["allow"] * 60


def test_rare_words_split_hosts_in_large_tables(spark):
    many = " ".join("q" + "".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(60_000))
    pages = spark.createDataFrame([(0, "http://velvetharbour.org/", f"{many} {many} velvet harbour")], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, [("net/", "block")]).first().words == ["velvet", "harbour", "org"]


def test_ledger_scans_new_contents_only(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    docs = table(spark, [*ODD, "password: 'abcdefghijkl' x", "password: 'abcdefghijkl' x", "token: secret: abcdefghijkl", "AKIA" + "Z9" * 8])
    found = [spans.written(F.col("spans")).alias("w")]
    first = [row.w for row in secrets.scan_documents(docs, ledger).orderBy("doc_id").select(*found).collect()]
    assert first[len(ODD):] == ["assign:0:23", "assign:0:23", "", "access:0:20"]
    blobs = spark.read.parquet(ledger).count()
    more = docs.unionByName(table(spark, ["new text"]))
    assert secrets.scan_documents(more, ledger).count() == docs.count() + 1
    assert spark.read.parquet(ledger).count() == blobs + 1
    clean = secrets.without_secrets(docs, secrets.scan_documents(docs, ledger)).orderBy("doc_id").collect()
    assert clean[len(ODD)].text == "[secret]' x" and clean[0].text is None and clean[8].text == ODD[8]


def test_private_keys_are_masked_whole(spark):
    lines = [base64.b64encode(hashlib.sha512(bytes([i])).digest()).decode()[:64] for i in range(4)] + ["Qx7="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole, encrypted = "\n".join([begin, *lines, end]), "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", "", *lines])
    texts = [f"a {whole} b", f"a {encrypted}\nplain words", f"a {whole}\n{whole} b", "a " + "\\n".join([begin, *lines]), f"a {begin} b", f"a {begin}\n" + "x" * 200_000]
    docs = table(spark, texts)
    found = docs.select("doc_id", F.sha2("text", 256).alias("blob"), secrets.find_secrets(F.col("text")).alias("spans"))
    assert [row.text for row in secrets.without_secrets(docs, found).orderBy("doc_id").collect()] == [
        "a [secret] b", "a [secret]\nplain words", "a [secret]\n[secret] b", "a [secret]", "a [secret] b", "a [secret]"]


@pytest.mark.parametrize("size", [64, 2048])
def test_packing_keeps_every_token_in_order(spark, size):
    with open(model("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = ODD + [prose(i, 300).replace("bridge", "bridge.") for i in range(20)]
    rows = packing.pack_documents(table(spark, texts).coalesce(1), definition, size).orderBy("doc_id", "start").collect()
    tokenizer, ids, filled = Tokenizer.from_str(definition), {}, {}
    for row in rows:
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.length
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert max(filled.values()) <= size


def test_packed_corpus_holds_its_tokens(spark):
    with open(model("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    (row,) = corpus_pipeline.packed(spark, table(spark, [prose(3)]), "").collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(prose(3), add_special_tokens=False).ids + [1]


def test_one_document_of_each_group_stays(spark):
    rows = [(5, prose(1)), (5, prose(1)), (7, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(2) + " end"), (9, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert len(kept) == 3 and {(row.doc_id, row.text[:300]) for row in kept} == {(5, prose(1)[:300]), (None, prose(2)[:300]), (9, prose(3)[:300])}


def test_best_cuts_are_optimal():
    draw = np.random.default_rng(4)
    for _ in range(50):
        ends = np.cumsum(draw.integers(1, 9, 9)).tolist()
        costs = draw.integers(0, 6, 9).astype(float).tolist()

        def cost(cuts):
            return sum(12 - (b - a) + costs[ends.index(b)] if b - a <= 12 else 1e9 for a, b in zip([0, *cuts], cuts))

        every = [[e for k, e in enumerate(ends[:-1]) if mask >> k & 1] + ends[-1:] for mask in range(256)]
        assert cost(packing.best_cuts(ends, costs, 12)) == min(map(cost, every))


def test_fingerprints_tell_edited_from_other_texts(spark):
    docs = table(spark, [*ODD, *[f"{prose(i)} " + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(40)]])
    lexicon = fingerprints.telling_terms(docs)
    pairs = docs.withColumn("edited", F.regexp_replace("text", "x1[0-9]", "")).withColumn("other", F.reverse("text"))
    for name in ("text", "edited", "other"):
        pairs = pairs.withColumn(f"{name}_print", fingerprints.fingerprint(lexicon, pairs, name))
    rows = pairs.select("doc_id", fingerprints.likeness("text_print", "text_print"), fingerprints.likeness("text_print", "edited_print"),
                        fingerprints.likeness("text_print", "other_print")).orderBy("doc_id").collect()
    assert {row[1] for row in rows} == {1.0}
    assert np.mean([row[2] for row in rows[10:]]) > 0.5 > 0.2 > np.mean([row[3] for row in rows[10:]])


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_equal_brute_force(spark, monkeypatch, words, threshold):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 900)  # several tiles per cluster
    draw, texts = np.random.default_rng(1), [*ODD, "one two"]
    for seed in range(12):
        start = prose(seed, 90).split()
        for _ in range(8):
            copy = list(start)
            for at in draw.integers(0, 90, draw.integers(0, 6)):
                copy[at] = f"n{draw.integers(99)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 1000 * both >= round(1000 * threshold) * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = jaccard_join.near_duplicates(table(spark, texts), words, threshold).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in found] == [(len(s), x) for s, x in zip(sets, label)]


def test_context_finds_unseen_identifiers(spark):
    texts = [*ODD, *[f"please write member contact user{i}@mail.example today" for i in range(40)], "your member contact AB123456 today", "plain 123456 text"]
    rows = personal_data.personal_data(table(spark, texts)).select("doc_id", spans.written(F.col("spans")).alias("w")).orderBy("doc_id").collect()
    assert [row.w for row in rows[:len(ODD)]] == [""] * len(ODD)
    assert rows[len(ODD)].w == "email:28:46"
    assert [row.w for row in rows[-2:]] == ["context:20:28", ""]


def test_context_finds_long_account_numbers(spark):
    long = ["DE00123456780123456789", "FR0012345678901234567890123", "MT00ABCD" + "1" * 23]
    texts = [*[f"please write member contact user{i}@mail.example today" for i in range(40)], *[f"your member contact {x} today" for x in long]]
    rows = personal_data.personal_data(table(spark, texts)).select("doc_id", spans.written(F.col("spans")).alias("w")).orderBy("doc_id").collect()
    assert [row.w for row in rows[-3:]] == [f"context:20:{20 + len(x)}" for x in long]


def test_discovered_identifiers_lead_to_others(spark):
    first = [("a b", f"seed{i}", 1) for i in range(200)] + [("a b", f"id{i}", 0) for i in range(40)]
    second = [("c d", f"id{i}", 0) for i in range(40)] + [("c d", "new", 0), ("e f", "other", 0)]
    found = personal_data.trusted_instances(spark.createDataFrame(first + second, "pattern string, instance string, seed int"))
    assert {row.instance for row in found.collect()} == {"new", *(f"id{i}" for i in range(40))}
