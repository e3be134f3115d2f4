"""A text quality classifier learnt from trusted positives and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import shingles, word_hashes

SAMPLE = 6000
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n\t"


def features(text: bytes) -> np.ndarray:
    """How a whole text is written: its characters, word lengths, repetition and lines."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    signs = counts[np.frombuffer(_SIGNS, np.uint8)]
    kinds = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[32], counts[128:].sum(), counts[:9].sum()]
    words = word_hashes(text)
    n = max(1, len(words))
    if len(words):
        _, times = np.unique(words, return_counts=True)
        again = (words[1:] == words[:-1]).sum() / n
        repeats = [len(times) / n, times.max() / n, again, len(shingles(text)) / n]
    else:
        repeats = [0.0] * 4
    lines = text.count(b"\n") + 1
    shape = [np.log1p(n), np.log(size / n), np.log(size / lines), np.log1p(lines)]
    return np.concatenate([np.sqrt(signs / size), np.sqrt(np.array(kinds) / size), repeats, shape]).astype(np.float32)


WIDTH = len(features(b""))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality."""
        odds = self.hidden(np.clip((x - self.mean) / self.spread, -8, 8)) @ self.layers[2] + self.layers[3]
        return 1 / (1 + np.exp(-np.clip(odds[:, 0].astype(float), -30, 30)))


def fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 800, rate: float = 0.01, seed: int = 5
) -> QualityModel:
    """Minimises the non-negative unbiased risk of positive-unlabelled learning.

    With the class prior p and the logistic loss, the risk on negatives is that
    of the unlabelled rows less p times that of the positives taken as
    negatives. It can't be negative: where a batch says so, the step goes back.
    """
    random = np.random.default_rng(seed)
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    positive, unlabelled = (np.clip((x - mean) / spread, -8, 8) for x in (positive, unlabelled))
    width = positive.shape[1]
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    model = QualityModel(mean, spread, layers)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    batches = max(1, len(unlabelled) // 500)
    epochs = -(-steps // batches)
    step = 0
    for epoch in range(epochs):
        parts = zip(np.array_split(random.permutation(len(positive)), batches), np.array_split(random.permutation(len(unlabelled)), batches), strict=True)
        for p, u in parts:
            if not len(p) or not len(u):
                continue
            x = np.concatenate([positive[p], unlabelled[u]])
            h = model.hidden(x)
            odds = np.clip((h @ layers[2] + layers[3])[:, 0], -30, 30)
            chance, taken_negative = 1 / (1 + np.exp(-odds)), np.log1p(np.exp(odds))
            first = len(p)
            negative_risk = taken_negative[first:].mean() - prior * taken_negative[:first].mean()
            d_negative = np.concatenate([np.full(first, -prior / first), np.full(len(u), 1 / len(u))]) * chance
            d = -d_negative if negative_risk < 0 else d_negative
            if negative_risk >= 0:
                d[:first] += prior / first * (chance[:first] - 1)
            d_hidden = d[:, None] * layers[2].T * (1 - h * h)
            grads = [x.T @ d_hidden, d_hidden.sum(axis=0), h.T @ d[:, None], d.sum(keepdims=True)]
            step += 1
            speed = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, (m, v) in zip(layers, grads, moments, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= speed * m / (np.sqrt(v) + 1e-8)
    return model


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows, from a classifier that tells both sets apart.

    Above any score lie at least the unlabelled positives, and they lie there
    as often as the trusted ones. The smallest ratio of both shares therefore
    bounds the prior; thresholds that leave few positives are too noisy to count.
    """
    random = np.random.default_rng(11)
    positive, unlabelled = random.permutation(positive), random.permutation(unlabelled)
    first_p, first_u = len(positive) // 2, len(unlabelled) // 2
    model = fit(positive[:first_p], unlabelled[:first_u], 0.5, steps=300)
    p, u = np.sort(model.score(positive[first_p:])), np.sort(model.score(unlabelled[first_u:]))
    if not len(p) or not len(u):
        return 0.5
    at = np.quantile(p, np.linspace(0, 0.5, 26))
    above_p, above_u = 1 - np.searchsorted(p, at) / len(p), 1 - np.searchsorted(u, at) / len(u)
    return float(np.clip((above_u / above_p).min(), 0.02, 0.98))


def _feature_rows(texts: DataFrame) -> np.ndarray:
    @F.arrow_udf("array<float>")
    def row(batch: pa.Array) -> pa.Array:
        return pa.array([features(t or b"") for t in batch.to_pylist()], pa.list_(pa.float32()))

    rows = texts.select(row(F.encode("text", "UTF-8")).alias("x")).toArrow()["x"].combine_chunks()
    return rows.flatten().to_numpy().reshape(-1, WIDTH)


def learn(docs: DataFrame, trusted: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Learns from ``docs(doc_id, text)`` and the ``doc_id`` of trusted good ones among them.

    The features of up to ``sample`` texts of either kind come to the driver,
    drawn by a hash of their ids over all rows. Null without both kinds.
    """

    def some(ids: DataFrame) -> np.ndarray:
        share = sample / max(sample, ids.count())
        chosen = ids.select("doc_id").where(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < share * 2**40).limit(sample)
        return _feature_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi"))

    positive = some(docs.select("doc_id").join(trusted.select("doc_id"), "doc_id", "left_semi"))
    unlabelled = some(docs)
    if len(positive) < 2 or len(unlabelled) < 2:
        return None
    return fit(positive, unlabelled, estimated_prior(positive, unlabelled))


def quality(text: Column, model: QualityModel | None) -> Column:
    """The probability, 0 to 1, that a whole text is good; a null text counts as empty.

    0.5 for every text if there was nothing to learn from.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [features(t.as_py() or b"") for t in texts]
            yield pa.array(model.score(np.array(rows)) if model and rows else [0.5] * len(rows), pa.float64())

    return score(F.encode(text, "UTF-8"))
