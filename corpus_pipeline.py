"""Turn raw documents into packed training sequences.

``run`` applies the stages in order.  Each takes ``(spark, docs, data_dir)``;
its result is written as Parquet and read again as the next stage's documents,
so a stage works on what the one before kept and a failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import jaccard_join, language, quality_rules, secrets
from feedsmith.llm.jobs import for_long_texts, labelled, packed_pieces, read
from feedsmith.session import checkpoint_dir, fresh_folder

LEAST_SCORE = 0.4  # of the predicted language; with four languages, 0.25 is a guess


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no learnt language."""
    for_long_texts(spark)
    # Kept in one column, the documents' own columns can't clash with the judgement's.
    rows = docs.select("text", F.struct("*").alias("doc"))
    judged = language.predict_languages(rows, language.train_network(docs))
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a rule learnt from the labelled ones rejects.

    Each is judged by its own text, whether or not it has an id of its own.  Short
    or repetitive texts aren't dropped for that alone, only if a rule covers them."""
    checkpoint_dir(spark)
    content = F.array(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    described = quality_rules.text_statistics(docs.select("doc_id", "text", content.alias("content"))).drop("text").checkpoint()
    rules = quality_rules.learn_rules(*labelled(spark, data_dir, described))
    rejected = described.where(~quality_rules.verdict(rules)).select(F.col("content").alias("_content")).distinct()
    # With a second condition both sides are dealt anew, so a text with very many copies can be split.
    same = (content == F.col("_content")) & (F.xxhash64(content) == F.xxhash64("_content"))
    return docs.join(rejected.hint("shuffle_hash"), same, "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id.

    Documents without an id are named by their text, with numbers above all
    ids, so they only stay where no other of their group has an id.  Rows that
    repeat an id with its text are one document."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    named = docs.withColumn("_name", F.coalesce(F.col("doc_id").cast("long"), by_text))
    copies = jaccard_join.near_duplicates(named, doc_id="_name").where("doc_id != component_id").select(F.col("doc_id").alias("_name"))
    first = named.join(copies.hint("shuffle_hash"), "_name", "left_anti")
    return first.withColumn("_text", F.xxhash64("text")).dropDuplicates(["_name", "_text"]).select(*docs.columns)


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.without_secrets(docs, secrets.scan_documents(docs, fresh_folder(spark, "secret-ledger")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("secrets_masked", secrets_masked),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read(spark, data_dir, "documents"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
