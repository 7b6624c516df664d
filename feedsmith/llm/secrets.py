"""Find secrets in documents, scanning every distinct content once.

Each version of a document's text is addressed by its SHA-256.  A ledger (a
Parquet table partitioned by rule version) keeps the findings of every blob
scanned so far, clean ones included.  A run scans only the blobs that the
ledger lacks under the current rules, appends them, and joins the findings
back to all documents that hold the blob.  A changed rule changes the version,
so everything is scanned again under it.

The ledger is only appended to, once per run and in one commit; a run that
stops before leaves it as it was.

Defined results: a null text counts as empty; equal texts have equal findings,
also for repeated rows and rows without an id; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.spans import SPANS, ordered, replaced, spans
from feedsmith.session import checkpoint_dir
from feedsmith.sources.tables import table_exists

KEY_NAME = r"[A-Z ]{0,20}PRIVATE KEY-----"
KEY_GAP = r"""(?:[\s"'>|*#,+]|\\[nr])*+"""  # between the lines of a key, also one quoted or written as a string
# A key reaches to its END line; without one, over its headers and lines of base64, of which the last may be short.
PRIVATE_KEY = (rf"-----BEGIN {KEY_NAME}(?:(?:[^-]++|-(?!----))*+-----END {KEY_NAME}"
               rf"|(?:{KEY_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
               rf"(?:(?:{KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:{KEY_GAP}[A-Za-z0-9+/]++=*+(?=\x20*+(?:[\r\n\"'\\]|\z)))?+)?+)")
# Kind, pattern, the group that must have a least length (0: the match), that length, what any match contains.
RULES = [
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 1, 12, r"[:=]"),
    ("access", r"AKIA[A-Z0-9]++", 0, 18, "AKIA"),
    ("hex", r"[0-9a-f]{16,}+", 0, 16, r"[0-9a-f]{16}"),
    ("private_key", PRIVATE_KEY, 0, 0, "PRIVATE KEY-----"),
    ("web_token", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 0, 0, r"\.eyJ"),
    ("service_key", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+)", 0, 0, r"gh[pousr]_|xox[abprs]-"),
]
KINDS = [rule[0] for rule in RULES]
MARK = "[secret]"
LEDGER = f"blob string, spans {SPANS}, rule_version string"


def rule_version(rules: list[tuple] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: Column, rules: list[tuple] = RULES) -> Column:
    """All secrets of a text, by start and then rule."""
    def long_enough(kind: str, pattern: str, group: int, least: int, part: str) -> Column:
        return F.filter(spans(text, kind, pattern, text.rlike(part)),
                        lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least)

    found = [long_enough(*rule) for rule in rules]
    return ordered(F.concat(*found), [rule[0] for rule in rules], by_start=True)


def scan_documents(docs: DataFrame, ledger: str, rules: list[tuple] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, blob, spans`` for every row; new blobs are added to ``ledger``."""
    spark, version = docs.sparkSession, rule_version(rules)
    checkpoint_dir(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    contents = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(body, 256).alias("blob"), body.alias("text"))
    versions = contents.select("doc_id", "blob").checkpoint()
    unseen = versions.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    if table_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == version)
        unseen = unseen.join(seen.select("blob"), "blob", "left_anti")
    holds = (contents["blob"] == unseen["blob"]) & contents["doc_id"].eqNullSafe(unseen["holder"])
    scanned = contents.join(unseen.hint("shuffle_hash"), holds, "left_semi").select("blob", find_secrets(F.col("text"), rules).alias("spans"))
    # Rows may repeat an id with its text.
    (scanned.groupBy("blob").agg(F.first("spans").alias("spans")).withColumn("rule_version", F.lit(version))
     .write.mode("append").partitionBy("rule_version").parquet(ledger))
    findings = spark.read.schema(LEDGER).parquet(ledger)
    found = findings.where((F.col("rule_version") == version) & (F.size("spans") > 0)).select("blob", "spans")
    return versions.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def without_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mark."""
    found = findings.where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"])
    # The documents' own columns stay apart from those of the findings.
    rows = docs.select(F.struct("*").alias("doc"), F.sha2("text", 256).alias("blob"))
    body = F.col("doc.text")
    text = F.when(F.col("spans").isNull(), body).otherwise(replaced(body, F.col("spans"), MARK))
    return rows.join(found.hint("shuffle_hash"), "blob", "left").withColumn("masked", text).select(*[
        F.col("masked").alias(c) if c == "text" else F.length("masked").cast("long").alias(c) if c == "n_chars" else F.col("doc")[c].alias(c)
        for c in docs.columns])
