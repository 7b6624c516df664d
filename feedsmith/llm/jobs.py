"""Runnable jobs over a folder of document and page tables.

Each function takes the session and a data folder and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import (jaccard_join, language, lexical_search, near_vectors, packing, personal_data, pieces,
                           quality_rules, secrets, spans, url_filter, warc)
from feedsmith.session import checkpoint_dir, configure, data_path, fresh_folder


def for_long_texts(spark: SparkSession) -> SparkSession:
    """Send Python fewer rows at a time than Spark does by default: a row may
    hold several long texts, and a task holds a whole batch in memory."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return for_long_texts(spark).read.parquet(data_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, equal payloads once, and report each record
    as read back from the archives."""
    path = fresh_folder(spark, "archives")
    warc.write_archives(warc.with_revisits(read(spark, data_dir, "pages")), path, date="2025-01-01T00:00:00Z")
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the piece model and decode it again: token
    count and digests of ids and decoded text."""
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), model)
    return pieces.decode_ids(encoded, model).select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens: one row
    per piece, with a checksum of its ids."""
    return packed_pieces(read(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of the documents with their token ids and where each lies."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held
    out from training, to measure the predictions."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    network = language.train_network(docs.where(~F.col("held_out")))
    return language.predict_languages(docs, network).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every document and judge it by rules learnt from the labelled ones."""
    checkpoint_dir(spark)
    described = quality_rules.text_statistics(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text").checkpoint()
    rules = quality_rules.learn_rules(*labelled(spark, data_dir, described))
    failed = quality_rules.base_failed()
    return described.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                            (~failed & quality_rules.verdict(rules)).alias("kept"))


def labelled(spark: SparkSession, data_dir: str, described: DataFrame) -> tuple[DataFrame, Column]:
    """The described documents with a quality label, and which of them are poor."""
    labels = read(spark, data_dir, "labels").where("quality is not null").select("doc_id", "quality")
    return described.join(labels, "doc_id"), F.col("quality") == 0


# Hosts with the start of their paths, and what becomes of their pages.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, starting a new ledger."""
    found = secrets.scan_documents(read(spark, data_dir, "documents"), fresh_folder(spark, "secret-ledger"))
    base = spans.of_kinds(F.col("spans"), ["assign", "access", "hex"])
    return found.select("doc_id", *[count_of(kind) for kind in ("assign", "access", "hex")],
                        F.sha2(spans.written(base), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    found = personal_data.personal_data(read(spark, data_dir, "documents"))
    base = personal_data.base_spans(F.col("spans"))
    return found.select("doc_id", *[count_of(kind) for kind in personal_data.BASE_KINDS],
                        F.sha2(spans.written(base), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"))


def count_of(kind: str) -> Column:
    return F.size(spans.of_kinds(F.col("spans"), [kind])).cast("long").alias(f"n_{kind}")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents"), words=3, threshold=0.9)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best by words."""
    return lexical_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of the same label with a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read(spark, data_dir, "embeddings"))
