"""Judge page urls by host rules and, where no rule fits, by the words in them.

Host names run words together (``freebets``).  A unigram model splits each
part of a host or path into the most probable words (Viterbi), with word
frequencies counted over the running text of all pages.  A page's own host and
path names do not count there, else a name with many pages would pass for a
word.  Letters outside any known word stay together as one.  A multinomial naive
Bayes model then scores the words.  It learns from all pages: those whose host
holds one of the ``unwanted`` words are its examples of what to block, the
others of what to allow, so that words which keep such company (``win``,
``cheap``) count as well.

Word counts and odds stay Spark tables of any size.  Each distinct name is joined
to the words among its substrings and split by those alone.  Names and words on
nearly every page (``com``) are joined so that Spark can split them.

Defined results: a null url, or one without ``://``, has an empty host and
path and is allowed; repeated rows get the same verdict; extra columns are
left out; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.graph import look_up
from feedsmith.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = ("adult", "ads", "bets", "casino", "pills", "porn", "spam")
LONGEST = 20
COUNTED_AT_ONCE = 300_000
# Tags, urls and host names.
NOT_TEXT = r"<[^>]*>|(?<![\w-])[\w-]++(?:://[^\s<]*+|(?:\.[\w-]++)++(?:[/:?#][^\s<]*+)?+)"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url column."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest fitting rule, else null.  A rule
    ``("net/en/", "block")`` fits a host and its subdomains, for paths that
    start like its own."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def word_counts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``word, n`` of all words in the pages' running text."""
    word = re.compile(rf"[a-z]{{2,{LONGEST}}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        found: Counter = Counter()
        for rows in batches:
            for own, text in zip(rows.column(0), rows.column(1)):
                words = word.findall(text.as_py().lower())
                found.update(words)
                for name in set(word.findall(own.as_py().lower())).intersection(words):
                    found[name] -= words.count(name)
                if len(found) > COUNTED_AT_ONCE:
                    yield batch(found)
                    found = Counter()
        yield batch(found)

    texts = pages.select(F.coalesce(url, F.lit("")).alias("own"), F.coalesce(F.regexp_replace(html, NOT_TEXT, " "), F.lit("")).alias("text"))
    checkpoint_dir(pages.sparkSession)
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a run-together name, by unigram frequency."""
    costs = {word: math.log(total / n) for word, n in counts.items()}
    unknown = math.log(total) + 10  # a letter outside any known word
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        cost, i = min((best[i] + costs.get(name[i:end], unknown if i == end - 1 else math.inf), i)
                      for i in range(max(0, end - LONGEST), end))
        best.append(cost)
        start.append(i)
    words, end, joins = [], len(name), False
    while end:
        word = name[start[end]:end]
        if word not in costs and joins:
            words[-1] = word + words[-1]
        else:
            words.append(word)
        end, joins = start[end], word not in costs
    return words[::-1]


def url_words(pages: DataFrame, counts: DataFrame, known: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Add ``host_words`` and ``path_words`` to pages with ``row, host, path``.
    The ``known`` words count as seen once where the pages lack them."""
    total = (counts.agg(F.sum("n")).first()[0] or 0) + len(known) + 1

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([segment(name, dict.fromkeys(known, 1) | (dict(zip(w, n)) if w is not None else {}), total)
                          for name, w, n in zip(names, words, times)], dtype=object)

    def parts(column: str, place: int) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(column), F.lit("([a-z]+)"), F.lit(0)),
                           lambda name, at: F.struct(F.lit(place).alias("place"), at.alias("at"), name.alias("name")))

    def substrings(name: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(name) - i + 1)), lambda size: F.substring(name, i, size)))))

    named = pages.select("row", F.explode(F.concat(parts("host", 0), parts("path", 1))).alias("part")).select("row", "part.*")
    names = named.select("name").distinct()
    matches = (names.select("name", F.explode(substrings(F.col("name"))).alias("word")).join(counts, "word")
               .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    segmented = names.join(matches, "name", "left").select("name", split("name", "found.word", "found.n").alias("words"))
    found = look_up(named, segmented, "name").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "at", "words"))).alias("_parts"))

    def words_of(place: int) -> Column:
        own = F.filter("_parts", lambda part: part["place"] == place)
        return F.coalesce(F.flatten(F.transform(own, lambda part: part["words"])), F.array().cast("array<string>"))

    return pages.join(found, "row", "left").select(*pages.columns, words_of(0).alias("host_words"), words_of(1).alias("path_words"))


def word_odds(split: DataFrame, unwanted: tuple[str, ...] = UNWANTED) -> tuple[float, DataFrame]:
    """Naive Bayes model: log odds of blocking before any word, and a table
    ``word, adds`` of what each word adds."""
    marked = split.select(F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted))).alias("block"),
                          F.concat("host_words", "path_words").alias("words"))
    pages = {row.block: row.n for row in marked.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = (marked.select("block", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count_if("block").alias("blocked"), F.count_if(~F.col("block")).alias("allowed")))
    blocked, allowed = (n or 1 for n in counts.agg(F.sum(F.col("blocked") + 1), F.sum(F.col("allowed") + 1)).first())
    adds = F.log((F.col("blocked") + 1) / blocked) - F.log((F.col("allowed") + 1) / allowed)
    return math.log((pages.get(True, 0) + 1) / (pages.get(False, 0) + 1)), counts.select("word", adds.alias("adds"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], unwanted: tuple[str, ...] = UNWANTED,
               page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, odds, words`` per page."""
    host, path = host_and_path(url)
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    counts = word_counts(pages, url, html)
    split = url_words(rows.checkpoint(), counts, unwanted).withColumn("words", F.concat("host_words", "path_words")).checkpoint()
    before, odds = word_odds(split, unwanted)
    added = look_up(split.select("row", F.explode("words").alias("word")), odds, "word").groupBy("row").agg(F.sum("adds").alias("added"))
    # Rounded, as sums differ in their last digits with the order of the rows.
    judged = split.join(added, "row", "left").select(
        "page_id", "host", "path", "words", F.round(F.lit(before) + F.coalesce("added", F.lit(0.0)), 9).alias("odds"),
        rule_for(F.col("host"), F.col("path"), rules).alias("_rule"))
    learnt = F.when((F.col("odds") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", learnt).alias("verdict"), "odds", "words")
