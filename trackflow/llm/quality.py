"""Text quality by learned subword embeddings.

Every word and every run of 4 characters has a vector, found by its hash. A text is the
average of its vectors, and a softmax layer over the average gives the chance that the text
is good. Vectors and layer are learned together by stochastic gradient descent. Rare words
are covered by their character runs, and these also tell markup and shouting. A word that
repeats the one before it has a further vector, the same for all words.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.labelled import fitted
from trackflow.llm.words import WORDS, character_runs, chunks, scan

BUCKET_BITS = 17
SIZE = 16
RUN = 4


@dataclass
class Embeddings:
    """With two classes, softmax over the averaged vectors is a sigmoid of the averaged
    ``parts``: each bucket's vector times the difference of the two classes' weights."""

    parts: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for at, to in chunks(column):
            n = to - at
            texts, buckets = _features(column.slice(at, n))
            mean = np.bincount(texts, self.parts[buckets], n) / np.maximum(np.bincount(texts, minlength=n), 1)
            out.append(1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30))))
        return np.concatenate(out)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word, character run and repeated word."""
    words = scan(column, WORDS)
    texts, runs = character_runs(words.data, words.offsets, RUN)
    own = words.texts()
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1]))
    hashes = np.concatenate([words.hashes, runs, np.zeros(len(again), np.uint64)])
    return np.concatenate([own, texts, own[again]]), (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, epochs: int = 5) -> Embeddings:
    """Learn from ``docs (key, text)`` and ``labels (key, label)``, 0 or 1, by at most max_rows texts: see fitted().

    Without labelled texts, every text scores 0.5.
    """
    model = fitted(docs, labels, lambda texts, kinds: pickle.dumps(train(texts, kinds, epochs)), max_rows)
    return pickle.loads(model) if model else Embeddings(np.zeros(1 << BUCKET_BITS), 0.0)


def train(column: pa.Array, labels: pa.Array, epochs: int = 5, seed: int = 7) -> Embeddings:
    y = labels.to_numpy(zero_copy_only=False).astype(np.int64)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for at, to in chunks(column):
        texts, buckets = _features(column.slice(at, to - at))
        keys, count = np.unique(texts << BUCKET_BITS | buckets, return_counts=True)
        first = np.searchsorted(keys >> BUCKET_BITS, np.arange(to - at + 1))
        for a, b in zip(first, first[1:], strict=False):
            rows.append(((keys[a:b] & ((1 << BUCKET_BITS) - 1)).astype(np.int32), (count[a:b] / max(count[a:b].sum(), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(y), 0
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            rate = 0.5 * (1 - done / steps)
            done += 1
            buckets, share = rows[i]
            mean = share @ vectors[buckets]
            logits = layer @ mean + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[y[i]] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
            vectors[buckets] -= (rate * 20) * np.outer(share, back)
    return Embeddings((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def quality(text: Column, model: Embeddings) -> Column:
    """The score from 0 to 1 of each text; null and empty texts get the score of no features."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)
