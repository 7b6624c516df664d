"""Pack documents, in their stored order, into training sequences of fixed length.

Documents are tokenised and laid end to end, each closed by an end token, and
the stream is cut into windows of at most ``size`` tokens.  Cuts fall at
document ends where possible, else at sentence ends.  Dynamic programming
picks the cuts with the least total cost: the padding of each window plus a
penalty for each document that a cut splits.  The best window start for every
possible end comes from a monotone queue, so the work grows with the number of
possible cuts only.

Each task packs the documents of its own input split, a block at a time, and
carries the unfinished end of a block into the next; no document moves between
tasks.  A stretch without a sentence end also gets evenly spaced cuts, at a
higher penalty, so a window always fits.

Defined results: a null or empty text is one end token; repeated rows are
packed each for itself; an empty table gives no rows; other columns are left out.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_COST = 4.0         # padding tokens worth spending to keep a document whole
SENTENCE_COST = 64.0     # the same for a sentence
STRETCH = 128            # longest stretch without a possible cut
BLOCK_WINDOWS = 128      # windows chosen at a time
SLICE = 256              # documents tokenised at a time
REMEMBERED = 350_000     # words whose ids a task remembers, and as many it used before
REMEMBERED_CHARS = 8_000_000  # of these words; text without spaces is one long word
LINE = 500               # new words encoded in one call
MARK = "\x01"            # stands between them; its token is its own

PIECES = "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokens:
    """Token ids of texts by a tokenizer that drops white space, so that the
    ids of a text are those of its words in turn."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        ends = [i for piece, i in self.tokenizer.get_vocab().items() if piece.removesuffix("</w>")[-1:] in (".", "!", "?")]
        self.sentence_end = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.sentence_end[ends] = True

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.known, self.older, self.chars = {}, self.known, 0
        new = set(chain.from_iterable(split)).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        new = list(new - again)
        self.chars += sum(map(len, new)) + sum(map(len, again))
        for i in range(0, len(new), LINE):
            self.known.update(zip(new[i:i + LINE], self.encode_words(new[i:i + LINE])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4") for words in split]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, read off one line of words with a mark between them."""
        ids = array("I", self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids)
        ends = np.flatnonzero(np.frombuffer(ids, dtype="I") == self.mark).tolist()
        if len(ends) != len(words) - 1:  # a word holds the mark itself
            return [array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes() for word in words]
        line = ids.tobytes()
        return [line[4 * a:4 * b] for a, b in zip([0, *(x + 1 for x in ends)], [*ends, len(ids)])]


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of a definition, built once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordTokens(definition)


def best_cuts(ends: list[int], costs: list[float], size: int) -> list[int]:
    """The cuts, out of ascending possible ``ends``, that minimise padding plus
    ``costs``.  The last end is always cut; no gap may exceed ``size``."""
    at, best, start = [0, *ends], [0.0], [0]
    queue = deque([0])  # possible starts, by rising best + at
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > size:
            queue.popleft()
        i = queue[0]
        best.append(best[i] + size - (at[j] - at[i]) + costs[j - 1])
        start.append(i)
        while queue and best[queue[-1]] + at[queue[-1]] >= best[j] + at[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = start[j]
    return cuts[::-1]


def possible_cuts(parts: list[tuple], sentence_end: np.ndarray, size: int) -> tuple[list[int], list[float]]:
    """Ends and costs of all cuts allowed in documents laid end to end."""
    ids = np.concatenate([part[3] for part in parts])
    costs = np.full(len(ids), np.inf)
    costs[sentence_end[ids]] = SPLIT_COST
    costs[np.cumsum([len(part[3]) for part in parts]) - 1] = 0.0
    at = np.flatnonzero(costs < np.inf)
    gaps = np.diff(at, prepend=-1)
    stretch = min(STRETCH, size)
    for i in np.flatnonzero(gaps > stretch):
        costs[at[i] - gaps[i] + stretch:at[i]:stretch] = SENTENCE_COST
    at = np.flatnonzero(costs < np.inf)
    return (at + 1).tolist(), costs[at].tolist()


def pack_documents(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    token ids (binary, little-endian 32-bit), the sequence it went to and its
    offset there.  ``definition`` is the tokenizer's JSON text."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    schema = PIECES.format(docs.schema[doc_id].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(sent.value)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (document, its tokens, start, ids) not yet in a sequence

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            """Put what waits into sequences; the last two windows of a block wait on."""
            nonlocal sequence, waiting
            cuts = best_cuts(*possible_cuts(waiting, tokens.sentence_end, size), size)
            cuts = cuts if last else cuts[:-2]
            rows, kept, low, k = [], [], 0, 0
            for document, total, start, ids in waiting:
                done = 0
                while done < len(ids) and k < len(cuts):
                    began = cuts[k - 1] if k else 0
                    length = min(len(ids) - done, cuts[k] - low - done)
                    rows.append((document, start + done, length, total, sequence + k, low + done - began,
                                 ids[done:done + length].tobytes()))
                    done += length
                    k += low + done == cuts[k]
                if done < len(ids):
                    kept.append((document, total, start + done, ids[done:]))
                low += len(ids)
            sequence, waiting = sequence + len(cuts), kept
            for i in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*rows[i:i + 1000]), types)], names=names)

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types: list[pa.DataType] = []
        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for i in range(0, batch.num_rows, SLICE):
                part = batch.slice(i, SLICE)
                for document, ids in zip(part.column(0).to_pylist(), tokens.encode(part.column(1).to_pylist())):
                    waiting.append((document, len(ids) + 1, 0, np.append(ids, np.uint32(end_id))))
                if sum(len(x[3]) for x in waiting) > size * BLOCK_WINDOWS:
                    yield from sequences(last=False)
        if waiting:
            yield from sequences(last=True)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)
