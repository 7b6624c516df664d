"""I-Match fingerprints: documents agree when they hold the same telling terms.

Terms whose inverse document frequency lies in a band tell documents apart
without being so rare that one edit removes them.  A fingerprint sorts a
text's distinct terms in the band and hashes, for each of several random
subsets of the lexicon, those the subset holds.  Subsets range from the whole
lexicon to one term in 1024, so that for a text of any length some hold only
one or two of its terms; the share of those subsets on which two fingerprints
agree estimates how many telling terms the texts share.  Two texts with half of
their words in common reach ``RELATED`` nearly always, unrelated ones rarely.

Document frequencies cover all documents.  The lexicon sent to the tasks holds
the terms in the band only: at most (mean distinct terms per document) /
``RAREST`` of them, however many documents there are.

Defined results: a null text counts as empty; equal texts have equal
fingerprints and likeness 1; a text without any term in the band uses all its
terms; texts without terms are like each other only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.words import MIX, hashed

RAREST, COMMONEST = 0.001, 0.1   # shares of all documents between which a term tells them apart
LEVELS, PER_LEVEL = 6, 32        # subsets hold one term in 1, 4, 16, ... 1024; 32 of each
RELATED = 0.08
# The smallest subset that holds a term, by the top bits of its place in an order; and where the subsets of each order start.
TOP_BITS = np.uint64(64 - 2 * (LEVELS - 1))
SMALLEST = np.array([LEVELS - 1 - (i.bit_length() + 1) // 2 for i in range(4 ** (LEVELS - 1))])
FIRST_OF_ORDER = np.arange(PER_LEVEL) * LEVELS
TERMS_PLACED = 10_000            # terms of one text that are dealt to the subsets at once
TERMS_AT_ONCE = 2_000_000
# ASCII letters in lower case, digits kept, other ASCII characters as spaces.
PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def terms(text: str) -> np.ndarray:
    """Sorted distinct hashed terms of a text."""
    return np.sort(hashed(set(text.encode().translate(PLAIN).split())))


def telling_terms(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The sorted hashed terms whose document frequency lies in the band."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(found: list[np.ndarray]) -> pa.RecordBatch:
            term, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])

        found, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for one in batch.column(0):
                found.append(terms(one.as_py()))
                size += len(found[-1])
                if size > TERMS_AT_ONCE:
                    yield counted(found)
                    found, size = [np.zeros(0, np.uint64)], 0
        yield counted(found)

    texts = docs.select(F.coalesce(F.col(text), F.lit("")))
    total = docs.count()
    band = (texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .where(F.col("n").between(RAREST * total, COMMONEST * total)).select("term").toPandas())
    return np.sort(band["term"].to_numpy(dtype=np.int64).view(np.uint64))


def subset_factors() -> np.ndarray:
    """Odd random factors.  Each orders the lexicon anew, by hash times factor;
    the first quarter, sixteenth, ... of that order are its subsets."""
    return np.random.default_rng(3).integers(0, 1 << 63, PER_LEVEL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint_of(text: str, lexicon: np.ndarray, factors: np.ndarray) -> str:
    """Per subset four hexadecimal digits: 14 bits of the hash of its terms in the
    text, two of their number (3: or more)."""
    found = terms(text)
    if len(lexicon):
        kept = found[lexicon[np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)] == found]
        found = kept if len(kept) else found
    hashes, counts = np.zeros(LEVELS * PER_LEVEL, np.uint64), np.zeros(LEVELS * PER_LEVEL, np.int64)
    for first in range(0, len(found), TERMS_PLACED):
        part = found[first:first + TERMS_PLACED]
        # All larger subsets of an order hold the term as well.
        place = (SMALLEST[part[:, None] * factors >> TOP_BITS] + FIRST_OF_ORDER).ravel()
        np.add.at(hashes, place, np.repeat((part ^ part >> np.uint64(31)) * MIX, PER_LEVEL))
        counts += np.bincount(place, minlength=LEVELS * PER_LEVEL)
    hashes, counts = (x.reshape(PER_LEVEL, LEVELS)[:, ::-1].cumsum(axis=1).ravel() for x in (hashes, counts))
    packed = ((hashes * MIX) >> np.uint64(50) << np.uint64(2)) | np.minimum(counts, 3).astype(np.uint64)
    return packed.astype(">u2").tobytes().hex()


def fingerprint(lexicon: np.ndarray, frame: DataFrame, text: str | Column) -> Column:
    """The fingerprint column of a text column of ``frame``."""
    sent = frame.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        factors = subset_factors()
        return texts.map(lambda one: fingerprint_of(one, sent.value, factors)).astype(object)

    return fingerprints(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def alike(a: str, b: str) -> float:
    """Share of the subsets with one or two terms of a text that agree."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(one), dtype=">u2") for one in (a, b))
    most = np.maximum(x & 3, y & 3)
    telling = (most == 1) | (most == 2)
    return float((x == y)[telling].mean()) if telling.any() else 0.0


def likeness(a: str, b: str) -> Column:
    """Likeness, from 0 to 1, of two fingerprint columns."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([alike(one, other) for one, other in zip(x, y)], dtype="float64")

    return compare(F.col(a), F.col(b))
