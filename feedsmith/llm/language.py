"""Tell the language of documents with a recurrent network over their bytes.

A small gated recurrent network reads each window of a text's UTF-8 bytes in
both directions and gives every position language probabilities; a document's
probabilities are the mean over all its positions.  The network is trained
here, in numpy, by backpropagation through time on a bounded sample: one
window of each of ``per_language`` documents per language, chosen by a hash of
the id.  Predictions read the text alone and cover all of it.

Defined results: a null text, or one without a letter, is ``und`` with score
0; equal texts get equal results; other columns pass through; with nothing to
learn from every document is ``und``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 64      # bytes read from one fresh state
BATCH = 1024     # windows read side by side
UNITS = 12


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, and a softmax.

    ``weights`` holds, for each direction, the input weights of every byte for
    the update gate, reset gate and candidate side by side, and the recurrent
    weights; then the output weights and their bias.
    """

    def __init__(self, languages: list[str], weights: list[np.ndarray]):
        self.languages, self.weights = languages, weights

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 5) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        shapes = [(256, 3 * UNITS), (UNITS, 3 * UNITS)] * 2 + [(2 * UNITS, len(languages)), (1, len(languages))]
        return cls(languages, [(draw.standard_normal(s) * 0.3).astype(np.float32) for s in shapes])

    @staticmethod
    def read(windows: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``windows`` is (time, batch)."""
        state = np.zeros((windows.shape[1], UNITS), dtype=np.float32)
        states = np.empty((*windows.shape, UNITS), dtype=np.float32)
        for t, column in enumerate(windows):
            given, kept = inputs[column], state @ recurrent
            gates = sigmoid(given[:, :2 * UNITS] + kept[:, :2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            candidate = np.tanh(given[:, 2 * UNITS:] + reset * kept[:, 2 * UNITS:])
            if trace is not None:
                trace.append((state, update, reset, candidate, kept[:, 2 * UNITS:]))
            state = states[t] = candidate + update * (state - candidate)
        return states

    def probabilities(self, windows: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities and joined states at every (time, batch) position."""
        forward, backward = traces or (None, None)
        states = np.concatenate([self.read(windows, *self.weights[:2], forward),
                                 self.read(windows[::-1], *self.weights[2:4], backward)[::-1]], axis=2)
        # One row per language: sums over a few neighbouring values are slow.
        scores = np.ascontiguousarray((states.reshape(-1, 2 * UNITS) @ self.weights[4] + self.weights[5]).T)
        scores = np.exp(scores - scores.max(axis=0))
        scores /= scores.sum(axis=0)
        return np.moveaxis(scores.reshape(-1, *windows.shape), 0, 2), states

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all
        positions that hold a byte."""
        traces: tuple[list, list] = ([], [])
        found, states = self.probabilities(windows, traces)
        found = np.ascontiguousarray(found)
        found[:, np.arange(len(labels)), labels] -= 1
        found *= (windows > 0)[:, :, None] / max(1, np.count_nonzero(windows))
        slopes = []
        into = found @ self.weights[4].T
        for trace, seen, slope, recurrent in ((traces[0], windows, into[:, :, :UNITS], self.weights[1]),
                                              (traces[1], windows[::-1], into[::-1, :, UNITS:], self.weights[3])):
            later = np.zeros_like(slope[0])
            of_input, of_recurrent = np.empty((*windows.shape, 3 * UNITS), dtype=np.float32), np.zeros_like(recurrent)
            for t in range(len(windows) - 1, -1, -1):
                state, update, reset, candidate, kept = trace[t]
                here = later + slope[t]
                of_candidate = here * (1 - update) * (1 - candidate ** 2)
                of_update = here * (state - candidate) * update * (1 - update)
                of_reset = of_candidate * kept * reset * (1 - reset)
                of_input[t] = np.concatenate([of_update, of_reset, of_candidate], axis=1)
                of_kept = np.concatenate([of_update, of_reset, of_candidate * reset], axis=1)
                of_recurrent += state.T @ of_kept
                later = here * update + of_kept @ recurrent.T
            of_bytes = np.eye(256, dtype=np.float32)[seen.ravel()].T @ of_input.reshape(-1, 3 * UNITS)
            slopes += [of_bytes, of_recurrent]
        flat = found.reshape(-1, found.shape[2])
        return slopes + [states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0, keepdims=True)]

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.02) -> None:
        """Adam steps on random batches of windows."""
        windows = np.zeros((WINDOW, len(texts)), dtype=np.uint8)
        for column, text in zip(windows.T, texts):
            column[:len(text)] = np.frombuffer(text, dtype=np.uint8)
        draw = np.random.default_rng(11)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(texts), batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, m, s, slope in zip(self.weights, mean, square, self.gradients(windows[:, chosen], labels[chosen])):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope ** 2 - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Each text's mean probabilities over all its bytes."""
        counts = [-(-len(text) // WINDOW) for text in texts]
        data = np.frombuffer(b"".join(text.ljust(n * WINDOW, b"\0") for text, n in zip(texts, counts)), dtype=np.uint8)
        windows = data.reshape(-1, WINDOW)
        sums = np.zeros((len(windows), len(self.languages)))
        for i in range(0, len(windows), BATCH):
            part = np.ascontiguousarray(windows[i:i + BATCH].T)
            sums[i:i + BATCH] = (self.probabilities(part)[0] * (part > 0)[:, :, None]).sum(axis=0)
        owner = np.repeat(np.arange(len(texts)), counts)
        pooled = np.stack([np.bincount(owner, column, len(texts)) for column in sums.T], axis=1)
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def train_network(labelled: DataFrame, per_language: int = 600, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> ByteNetwork | None:
    """A network trained on at most ``per_language`` documents of each language:
    those with the smallest hashes of their ids.

    A first count of each language bounds the hashes worth looking at, leaving
    about four times the documents needed however many there are."""
    labelled = labelled.where(F.col(lang).isNotNull())
    counts = labelled.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return None
    order = F.xxhash64(F.col(doc_id).cast("string"))
    bounds = F.create_map(*[F.lit(part) for row in counts
                            for part in (row.lang, 2.0 ** 64 * min(1.0, 4 * per_language / row.n) - 2.0 ** 63)])
    begin = F.pmod(F.xxhash64(F.lit(1), order), F.greatest(F.length(text) - WINDOW, F.lit(1))) + 1
    windows = labelled.where((order <= bounds[F.col(lang)]) & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), order.alias("rank"), F.substring(F.col(text), begin, F.lit(WINDOW)).alias("window"))
    chosen = (windows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("rank", "window")))
              .where(F.col("n") <= per_language).select("lang", "n", "window").orderBy("lang", "n").collect())
    languages = sorted({row.lang for row in chosen})
    if not languages:
        return None
    network = ByteNetwork.untrained(languages)
    network.train([row.window.encode()[:WINDOW] for row in chosen], np.array([languages.index(row.lang) for row in chosen]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the pooled probability of that language."""
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast((network.languages, network.weights))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, found = ByteNetwork(*sent.value), []
        for i in range(0, len(texts), 200):
            found.append(model.pooled([one.encode() for one in texts.iloc[i:i + 200]]))
        found = np.concatenate(found) if found else np.zeros((0, len(model.languages)))
        return pd.DataFrame({"lang_pred": np.array(model.languages, dtype=object)[found.argmax(axis=1)], "score": found.max(axis=1)})

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    judged = docs.withColumns({"_letters": letters, "_language": predict(F.coalesce(F.col(text), F.lit("")))})
    return judged.withColumns({"lang_pred": F.when(F.col("_letters"), F.col("_language.lang_pred")).otherwise(UNKNOWN),
                               "score": F.when(F.col("_letters"), F.col("_language.score")).otherwise(0.0)}).drop("_letters", "_language")
