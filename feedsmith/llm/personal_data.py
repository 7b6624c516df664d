"""Find personal data: fixed forms, and identifiers that share their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  They seed a search for identifiers of unknown form (members,
passports, accounts): the two words before a seed are a lexical pattern, and
what else follows the same pattern may be personal too.  Patterns and
instances form a graph over all documents, scored in turn:

* a pattern scores the mean score of its distinct instances, less when few;
* an instance scores one when it is a seed, else the chance that not all of
  its patterns are wrong.

Once no score rises any more, the instances that score ``ACCEPTED`` or more are
reported wherever they occur, as kind ``context``.

Only texts with digits or an ``@`` are searched, only distinct pattern-instance
pairs enter the graph, and every score is a sum combined before the shuffle.  Scores
are joined back so that Spark can split a very common pattern or instance.

Defined results: a null text counts as empty; every row gets its own result,
also rows that repeat or lack an id; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.spans import SPANS, of_kinds, ordered, spans
from feedsmith.operators.graph import look_up
from feedsmith.session import checkpoint_dir

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "context"]
LOCAL = "[A-Za-z0-9._%+-]"
# A run of characters is tried from its start, or from where the last match ended, only.
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Six to 36 letters, digits, dashes and slashes with a digit early on: the longest IBAN has 34, a UUID 36.
IDENTIFIER = r"(?<![0-9A-Za-z/-])(?=[A-Za-z/-]{0,6}[0-9])[0-9A-Za-z][0-9A-Za-z/-]{4,34}[0-9A-Za-z](?![0-9A-Za-z/-])"
STILL = 0.01       # scores that rise by less have settled
ACCEPTED = 0.8
FEW = 3  # instances a pattern needs to count for half


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def find_personal_data(text: Column) -> Column:
    """Spans of the four fixed forms, by kind and start."""
    digit_pair = text.rlike(r"[0-9]\.[0-9]")
    many_digits = text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")
    return F.concat(
        spans(text, "email", EMAIL, text.contains("@")),
        F.filter(spans(text, "ip", IP, digit_pair), lambda s: s["found"].rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
        F.filter(spans(text, "card", CARD, many_digits),
                 lambda s: F.when(F.length(digits(s["found"])).between(16, 19), passes_luhn(digits(s["found"]))).otherwise(False)),
        F.filter(spans(text, "phone", PHONE, text.contains("+")), lambda s: F.length(digits(s["found"])).between(8, 15)))


def find_identifiers(text: Column, known: Column) -> Column:
    """Spans that may be identifiers and do not touch a known span."""
    return F.filter(spans(text, "context", IDENTIFIER, text.rlike("[0-9]")),
                    lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"])))


def trusted_instances(pairs: DataFrame) -> DataFrame:
    """``instance`` of the unseen identifiers to report.  ``pairs`` holds the
    distinct ``pattern, instance, seed``."""
    # Patterns with seeds only have nothing to discover.  Those without a seed stay: discovered instances may lead to them.
    useful = pairs.groupBy("pattern").agg(F.min("seed").alias("_all")).where("_all = 0").select("pattern")
    pairs = look_up(pairs, useful, "pattern").withColumn("score", F.col("seed").cast("double")).checkpoint()
    risen = 1.0
    while risen > STILL:  # scores only rise, and stay under 1
        patterns = pairs.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + FEW)).alias("trust"))
        instances = (look_up(pairs, patterns, "pattern").groupBy("instance")
                     .agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("found")))
        pairs = (look_up(pairs, instances, "instance")
                 .select("pattern", "instance", "seed", F.greatest("score", "found").alias("score"), F.col("score").alias("before")).checkpoint())
        risen = pairs.agg(F.max(F.col("score") - F.col("before"))).first()[0] or 0
        pairs = pairs.drop("before")
    return pairs.where((F.col("seed") == 0) & (F.col("score") >= ACCEPTED)).select("instance").distinct()


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: fixed forms first, then identifiers found by context."""
    checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    found = (docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"))
             .withColumn("known", F.when(F.col("text").rlike("[0-9@]"), find_personal_data(F.col("text"))).otherwise(F.array().cast(SPANS)))
             .withColumn("unsure", F.when(F.col("text").rlike("[0-9]"), find_identifiers(F.col("text"), F.col("known")))
                         .otherwise(F.array().cast(SPANS)))
             .select("doc_id", F.monotonically_increasing_id().alias("row"), "known", "unsure").checkpoint())
    each = found.where(F.size("known") + F.size("unsure") > 0).select("row", F.explode(F.concat("known", "unsure")).alias("span"))
    instances = each.select("row", "span", F.lower("span.found").alias("instance"),
                            F.lower(F.regexp_extract("span.before", r"(\p{L}+\W+\p{L}+)\W*$", 1)).alias("pattern"),
                            F.when(F.col("span.kind") == "context", 0).otherwise(1).alias("seed"))
    pairs = instances.where("pattern != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    added = (look_up(instances.where("seed = 0"), trusted_instances(pairs), "instance")
             .groupBy("row").agg(F.collect_list("span").alias("added")))
    every = F.concat("known", F.coalesce("added", F.array().cast(SPANS)))
    return found.join(added, "row", "left").select("doc_id", ordered(every, KINDS, by_start=False).alias("spans"))


def base_spans(found: Column) -> Column:
    return of_kinds(found, BASE_KINDS)
