"""Find the best documents for each query text by the words they share.

A document's score adds up, over the words of a query, how often it holds the
word, damped and set against its length, times how rare the word is.  All of it
is integer arithmetic, so scores are equal wherever they are computed.

The documents are read twice where they lie: once for the corpus figures, once
to search.  Each task indexes a batch at a time and keeps the best documents of
every query so far, so only those leave it.  Inside a batch:

* Every word has a list of documents with its impact on their scores.
* A query's words are paired, rare with rare and common with common.  For each
  pair the documents that hold both are intersected, and the largest impact of
  the two together is stored.  It is at most the sum of the two largest impacts,
  which hardly ever meet in one document.
* Pairs whose bounds add up to less than the query's worst kept score can't
  carry a document into the result.  Only the documents of the other words are
  scored, and these too are dropped once the open pairs can't lift them enough.

Queries are taken in blocks of bounded size, each with its own pass over the
documents; a block's words are all that the driver and a task hold of them.

Defined results: a null text has no words; a query without words, or whose words
no document holds, has no rows; a repeated query is answered once per row; a
document without an id counts in the corpus figures but is not ranked; repeated
documents are ranked each; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 500_000  # of the queries searched in one pass
# Letters and digits, A-Z as a-z, and all that is not ASCII stay; the rest parts words.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class QueryBlock:
    """Queries of one pass: their words, numbered, with how often each occurs."""

    def __init__(self, texts: list[bytes | None]):
        counts = [Counter(words_of(text)) for text in texts]
        self.numbers = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
        self.words = [[(self.numbers[word], n) for word, n in one.items()] for one in counts]


def query_blocks(queries: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, QueryBlock]]:
    """The queries in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, size = [], [], 0
    for item, body in queries.select(item_id, F.col(text).cast("binary")).toLocalIterator():
        ids.append(item)
        texts.append(bytes(body or b""))
        size += len(texts[-1]) // 4 + 1
        if size >= BLOCK_WORDS:
            yield ids, QueryBlock(texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, QueryBlock(texts)


def corpus_figures(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and in how many
    documents each numbered word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known = np.zeros(len(numbers) + 2, dtype=np.int64), numbers.keys()
        for batch in batches:
            for text in batch["text"].to_pylist():
                if words := words_of(text):
                    found[-2:] += 1, len(words)
                    found[[numbers[word] for word in known & set(words)]] += 1
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["number", "n"])

    found = np.zeros(len(numbers) + 2, dtype=np.int64)
    for number, n in docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        found[number] = n
    return int(found[-2]), int(found[-1]), found[:-2]


def rarity(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """The weight of words that occur in so many of the documents."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)


class Segment:
    """The numbered words of a batch of documents, with their impacts."""

    def __init__(self, docs: list[list[bytes]], numbers: dict[bytes, int], weights: np.ndarray, n_docs: int, n_words: int):
        words, places, times = [], [], []
        for place, found in enumerate(docs):
            held = Counter(number for number in map(numbers.get, found) if number is not None)
            words.extend(held)
            times.extend(held.values())
            places.extend([place] * len(held))
        word, place, tf = (np.array(x, dtype=np.int64) for x in (words, places, times))
        order = np.argsort(word, kind="stable")
        word, place, tf = word[order], place[order], tf[order]
        lengths = 75 + 25 * np.array([len(found) for found in docs], dtype=np.int64) * n_docs // max(n_words, 1)
        impact = weights[word] * (1_000_000_000 * tf // (1000 * tf + 12 * lengths[place])) if len(word) else word
        self.size, ends = len(docs), np.searchsorted(word, np.arange(len(weights) + 1))
        self.lists = {w: (place[a:b], impact[a:b]) for w in np.unique(word).tolist() for a, b in [ends[w:w + 2]]}
        self.largest = {w: int(impacts.max()) for w, (_, impacts) in self.lists.items()}
        self.joint: dict[tuple, int] = {}
        self.scratch = np.zeros(self.size, dtype=np.int64)

    def pair_bound(self, pair: tuple[tuple[int, int], ...]) -> int:
        """The most that one or two words, each with its count, add to a document."""
        alone = [self.largest.get(word, 0) * n for word, n in pair]
        if min(alone) == 0 or len(pair) == 1:
            return max(alone)
        if pair not in self.joint:
            (one, n), (other, k) = pair
            places, impacts = self.lists[one]
            self.scratch[places] = impacts * n
            met = self.scratch[self.lists[other][0]]
            self.joint[pair] = int(np.where(met > 0, met + self.lists[other][1] * k, 0).max())
            self.scratch[places] = 0
        return max(*alone, self.joint[pair])

    def search(self, pairs: list[tuple], worst: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score ``worst`` or more, for
        word pairs given from common to rare."""
        bounds = np.cumsum([self.pair_bound(pair) for pair in pairs])
        skipped = int(np.searchsorted(bounds, worst))  # these pairs alone stay below it
        scores = np.zeros(self.size, dtype=np.int64)
        for pair in pairs[skipped:]:
            for word, n in pair:
                if word in self.lists:
                    places, impacts = self.lists[word]
                    scores[places] += impacts * n
        left = np.flatnonzero(scores)
        for i in range(skipped - 1, -1, -1):
            left = left[scores[left] + bounds[i] >= worst]
            if not len(left):
                break
            for word, n in pairs[i]:
                if word in self.lists:
                    places, impacts = self.lists[word]
                    at = np.minimum(np.searchsorted(places, left), len(places) - 1)
                    scores[left] += np.where(places[at] == left, impacts[at] * n, 0)
        left = left[scores[left] >= worst]
        return left, scores[left]


def paired(words: list[tuple[int, int]], weights: np.ndarray) -> list[tuple]:
    """A query's words in pairs, from common to rare, the rarest alone if they are odd."""
    order = sorted(words, key=lambda word: (int(weights[word[0]]) * word[1], word))
    return [tuple(order[i:i + 2]) for i in range(0, len(order), 2)]


def search_block(docs: DataFrame, block: QueryBlock, top: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of each query in each task."""
    n_docs, n_words, holders = corpus_figures(docs, block.numbers)
    weights, numbers = rarity(n_docs, holders), block.numbers
    queries = [paired([word for word in words if holders[word[0]]], weights) for words in block.words]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            segment = Segment([words_of(text) for text in batch["text"].to_pylist()], numbers, weights, n_docs, n_words)
            for i, pairs in enumerate(queries):
                if pairs:
                    kept, scores = best[i]
                    places, new = segment.search(pairs, int(scores[-1]) if len(scores) == top else 1)
                    if len(places):
                        kept, scores = np.concatenate([kept, ids[places]]), np.concatenate([scores, new])
                        order = np.lexsort((kept, -scores))[:top]
                        best[i] = kept[order], scores[order]
        rows = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (
            [np.full(len(kept), i) for i, (kept, _) in enumerate(best)], [b[0] for b in best], [b[1] for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in rows], ["query", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(search, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each query that
    score above 0, equal scores by rising document id."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    none = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = []
    for ids, block in query_blocks(queries, item_id, item_text):
        names = spark.createDataFrame(list(enumerate(ids)), "query long, item_id long")
        ranked = search_block(docs, block, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found, none)
