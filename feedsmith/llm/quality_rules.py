"""Reject poor documents by a decision list learnt from labelled ones.

:func:`text_statistics` describes every whole text by a few numbers.  From the
documents with a quality label, :func:`learn_rules` grows one rule at a time: a
conjunction of thresholds on these numbers, extended by the condition with the
largest information gain until it covers no good document, then pruned to the
conditions that hold up on labelled documents kept aside.  Documents that a
rule covers are set apart before the next rule is grown.  The list becomes one
ordered conditional expression, so judging a document needs no model.

Thresholds are quantiles of the poor and of the good documents, and each growing step is
one aggregation to a count per statistic and quantile, whatever the number of
documents.

Defined results: a null text has no words and fails the base checks; rows
without a label are judged, not learnt from; without labels only the base
checks reject; equal texts get equal verdicts; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.session import checkpoint_dir

BLANKS, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
LEAST_WORDS = 50
BINS = 24           # quantiles tried as thresholds
MOST_RULES = 12
MOST_CONDITIONS = 4
PRECISION = 0.95    # of a rule on the documents kept aside

FEATURES = {
    "word_length": "word_chars / n_words",
    "symbol_rate": "n_symbols / n_words",
    "duplicate_line_rate": "n_dup_lines / n_lines",
    "repeat_rate": "n_repeat_words / n_words",
    "distinct_rate": "n_distinct_words / n_words",
    "capital_rate": "n_capitals / word_chars",
    "line_length": "n_words / n_lines",
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of three words found more than once."""
    def same(a: Column, b: Column) -> Column:
        return F.coalesce((a["x"] == b["x"]) & (a["y"] == b["y"]) & (a["z"] == b["z"]), F.lit(False))

    def covered(places: Column) -> Column:
        """Length of the union of windows that start at rising places."""
        return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                           lambda s, p: F.struct((p + 3).alias("end"), (s["n"] + p + 3 - F.greatest(s["end"], p)).alias("n")),
                           lambda s: s["n"])

    def exact(words: Column) -> Column:
        windows = F.transform(F.slice(words, F.lit(1), F.size(words) - 2), lambda x, i: F.struct(
            x.alias("x"), F.get(words, i + 1).alias("y"), F.get(words, i + 2).alias("z"), i.alias("at")))
        # Equal windows are neighbours once sorted.
        return bound(F.sort_array(windows), lambda s: covered(F.sort_array(F.filter(
            F.transform(s, lambda w, i: F.when(same(w, F.get(s, i - 1)) | same(w, F.get(s, i + 1)), w["at"])), lambda at: at.isNotNull()))))

    def hashed(words: Column) -> Column:
        return F.transform(F.slice(words, F.lit(1), F.size(words) - 2), lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))

    # Most texts repeat no window, which their hashes show without sorting.
    return F.when(F.size(words) < 3, 0).otherwise(bound(words, lambda w: F.when(
        bound(hashed(w), lambda h: F.size(F.array_distinct(h)) == F.size(h)), 0).otherwise(exact(w))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that describe a text."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({"_words": F.array_remove(F.split(body, BLANKS, -1), ""),
                              "_lines": F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))})
    counts = {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")), "n_repeat_words": repeated_words(F.col("_words")),
        "n_lines": F.size("_lines"), "n_distinct_words": F.size(F.array_distinct("_words")), "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")),
    }
    return split.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("_words", "_lines")


def base_failed() -> Column:
    """Too few words, or more than half of them repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def feature(name: str) -> Column:
    return F.coalesce(F.try_divide(*[F.col(part) for part in FEATURES[name].split(" / ")]), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    limit: float

    def holds(self) -> Column:
        return feature(self.name) > self.limit if self.above else feature(self.name) <= self.limit

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.holds()
    return met


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects; rules apply in order."""
    listed = F.when(F.lit(False), False)
    for rule in rules:
        listed = listed.when(covers(rule), False)
    return listed.otherwise(True)


def tightest(rule: Rule) -> Rule:
    """The rule without thresholds that a later one on the same side tightens."""
    return tuple({(c.name, c.above): c for c in rule}.values())


def gain(poor: int, good: int, all_poor: int, all_good: int) -> float:
    """Information gained on the poor documents that a condition keeps."""
    return poor * (math.log2(poor / (poor + good)) - math.log2(all_poor / (all_poor + all_good))) if poor else 0.0


def place(name: str, limits: list[float]) -> Column:
    """How many of the rising limits a document's statistic exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit < feature(name)))


def best_condition(rows: DataFrame, limits: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the largest gain, and the good documents it covers."""
    places = [F.struct(F.lit(name).alias("name"), place(name, values).alias("place")) for name, values in limits.items()]
    counts = (rows.select("poor", F.explode(F.array(*places)).alias("p")).groupBy("p.name", "p.place")
              .agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect())
    best, found, left = 0.0, None, 0
    for name, values in limits.items():
        own = {row.place: (row.poor, row.good) for row in counts if row.name == name}
        all_poor, all_good = (sum(pair[i] for pair in own.values()) for i in (0, 1))
        below_poor = below_good = 0
        for i, limit in enumerate(values):
            poor, good = own.get(i, (0, 0))
            below_poor, below_good = below_poor + poor, below_good + good
            for above, p, g in ((False, below_poor, below_good), (True, all_poor - below_poor, all_good - below_good)):
                if (value := gain(p, g, all_poor, all_good)) > best + 1e-9:
                    best, found, left = value, Condition(name, above, limit), g
    return found, left


def learn_rules(labelled: DataFrame, poor: Column, doc_id: str = "doc_id") -> list[Rule]:
    """A decision list from rows with statistics; ``poor`` marks what to reject."""
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(*{part for parts in FEATURES.values() for part in parts.split(" / ")}, poor.alias("poor"),
                           (F.pmod(F.xxhash64(doc_id), F.lit(3)) == 0).alias("aside")).checkpoint()
    shares = [i / BINS for i in range(1, BINS)]
    quantiles = [part.agg(*[F.percentile_approx(feature(name), shares, 1000).alias(name) for name in FEATURES]).first()
                 for part in (rows.where("poor"), rows.where("not poor"))]
    limits = {name: sorted({limit for part in quantiles for limit in part[name] or []}) for name in FEATURES}
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS:
            condition, good = best_condition(rows.where(~F.col("aside") & covers(rule)), limits)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        starts = [rule[:i] for i in range(1, len(rule) + 1)]
        tried = rows.where("aside").agg(*[F.struct(F.count_if(covers(r) & F.col("poor")), F.count_if(covers(r) & ~F.col("poor")))
                                          for r in starts]).first()
        value, kept = max(((p - g) / (p + g) if p + g else -1.0, -i) for i, (p, g) in enumerate(tried))
        if value < 2 * PRECISION - 1:
            break
        rules.append(tightest(starts[-kept]))
        rows = rows.where(~covers(rules[-1]))
    return rules
