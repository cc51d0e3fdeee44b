"""Toxicity of texts by a factorization machine over hashed terms.

A linear model scores each term alone. A factorization machine also gives every term a short
vector, and the product of two terms' vectors is the weight of the pair, so that an insult
beside the mention of a group can count for more than the two apart.

Terms are runs of letters and digits (any non-ASCII character counts as a letter), A-Z
lower-cased, hashed to buckets; a text holds a term or it doesn't. The first 4 and 5 letters
of a longer run are terms too, since endings vary more than what a word means. Terms too rare in the
sample to tell anything are left out. All others can get a weight and factors, also those that
are neutral alone and tell only beside another. A penalty as large as what chance brings about
holds the rest near 0, so that long clean texts don't add up noise.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.labelled import fitted
from trackflow.llm.words import TERMS, chunks, scan, stems, unique_by_text

BUCKET_BITS = 20
FACTORS = 8
STEMS = (4, 5)
#: For learning: texts that a term must be in, texts in a batch, and sizes of steps and penalties.
LEAST_TEXTS, BATCH = 5, 64
WEIGHT_STEP, FACTOR_STEP = 0.5, 0.1
WEIGHT_PENALTY, FACTOR_PENALTY = 1.0, 1.0


@dataclass
class Machine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the products of their factors)."""

    bias: float
    buckets: np.ndarray  # ordered
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, texts: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Per text, from (text, index of a known bucket) pairs."""
        sums = np.zeros((n, FACTORS))
        for f in range(FACTORS):
            sums[:, f] = np.bincount(texts, self.factors[terms, f], n)
        own = np.bincount(texts, (self.factors[terms] ** 2).sum(1), n)
        return self.bias + np.bincount(texts, self.weights[terms], n) + 0.5 * ((sums**2).sum(1) - own)

    def score(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for at, to in chunks(column):
            texts, buckets = _terms(column.slice(at, to - at))
            place = np.searchsorted(self.buckets, buckets)
            place[place == len(self.buckets)] = 0
            known = self.buckets[place] == buckets if len(self.buckets) else np.zeros(len(buckets), bool)
            out.append(_sigmoid(self.logits(texts[known], place[known], to - at)))
        return np.concatenate(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = scan(column, TERMS)
    texts, hashes = [words.texts()], [words.hashes]
    for length in STEMS:
        longer, stem = stems(words, TERMS, length)
        texts.append(texts[0][longer])
        hashes.append(stem)
    return unique_by_text(np.concatenate(texts), np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, epochs: int = 12) -> Machine:
    """Learn from ``docs (key, text)`` and ``labels (key, label)``, 0 or 1, by at most max_rows texts: see fitted().

    Without labelled texts, every text scores close to 0.
    """
    model = fitted(docs, labels, lambda texts, kinds: pickle.dumps(train(texts, kinds, epochs)), max_rows)
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32)
    return pickle.loads(model) if model else Machine(-math.inf, *none)


def train(column: pa.Array, labels: pa.Array, epochs: int = 12, seed: int = 7) -> Machine:
    """Stochastic gradient descent with per-weight step sizes (AdaGrad) and a penalty on the size of weights and factors.

    By chance alone a term's slopes add up to about the square root of its texts, so the
    penalty grows with that. On factors it sets in step by step, as pairs must be found first.
    """
    y = labels.to_numpy(zero_copy_only=False).astype(np.float32)
    parts = []
    for at, to in chunks(column):
        t, b = _terms(column.slice(at, to - at))
        parts.append(((t + at).astype(np.int32), b.astype(np.int32)))
    texts, buckets = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int32)]) for i in (0, 1))
    keep = np.bincount(buckets, minlength=1 << BUCKET_BITS) >= LEAST_TEXTS
    inside = keep[buckets]
    texts, terms = texts[inside], (np.cumsum(keep, dtype=np.int32) - 1)[buckets[inside]]
    n, k = len(y), int(keep.sum())
    rng = np.random.default_rng(seed)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias, weights, factors = float(np.log(share / (1 - share))), np.zeros(k, np.float32), rng.normal(0, 0.01, (k, FACTORS)).astype(np.float32)
    first = np.searchsorted(texts, np.arange(n + 1))
    seen = [1.0, np.ones(k, np.float32), np.ones((k, FACTORS), np.float32)]
    # A term is adjusted once in each batch that holds it; its penalty is spread over these.
    total, batches = np.bincount(terms, minlength=k), max(1, -(-n // BATCH))
    penalty = (np.sqrt(total) / (batches * -np.expm1(-total / batches))).astype(np.float32)
    place = np.zeros(k, np.int32)
    for epoch in range(epochs):
        order, pace = rng.permutation(n), 1 - epoch / epochs
        for at in range(0, n, BATCH):
            rows = order[at : at + BATCH]
            term = np.concatenate([terms[first[r] : first[r + 1]] for r in rows])
            held = np.zeros(k, bool)
            held[term] = True
            touched = np.flatnonzero(held)
            place[touched] = np.arange(len(touched))
            has = np.zeros((len(rows), len(touched)), np.float32)
            has[np.repeat(np.arange(len(rows)), first[rows + 1] - first[rows]), place[term]] = 1
            w, v = weights[touched], factors[touched]
            sums = has @ v
            error = (_sigmoid(bias + has @ w + 0.5 * ((sums**2).sum(1) - has @ (v**2).sum(1))) - y[rows]).astype(np.float32)
            slope = error @ has
            bend = has.T @ (error[:, None] * sums) - v * slope[:, None]
            seen[0] += error.sum() ** 2
            seen[1][touched] += slope**2
            seen[2][touched] += bend**2
            bias -= pace * 0.2 * error.sum() / np.sqrt(seen[0])
            step = pace * WEIGHT_STEP / np.sqrt(seen[1][touched])
            w = w - step * slope
            weights[touched] = np.sign(w) * np.maximum(np.abs(w) - step * WEIGHT_PENALTY * penalty[touched], 0)
            step = pace * FACTOR_STEP / np.sqrt(seen[2][touched])
            v = v - step * bend
            less = step.mean(1) * FACTOR_PENALTY * min(1, 2 * epoch / epochs) * penalty[touched]
            factors[touched] = v * np.maximum(0, 1 - less / np.maximum(np.sqrt((v**2).sum(1)), 1e-9))[:, None]
    return Machine(float(bias), np.flatnonzero(keep).astype(np.uint64), weights, factors)


def toxicity(text: Column, model: Machine) -> Column:
    """The score from 0 to 1 of each text; null and empty texts score as texts without terms do."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)
