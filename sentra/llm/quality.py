"""Text quality by positive-unlabelled learning.

Trusted good documents and unlabelled web text train a linear model. The class
prior, the share of good text in the corpus, is estimated from the same data,
and training minimises the non-negative unbiased risk, so no bad examples are
needed. Inputs describe only the form of a text: how kinds of characters follow
each other, how long words are and how often they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.llm.store import free_name
from sentra.llm.words import text_bytes, word_hashes

#: Rows of each kind that the model is fitted on at most, chosen by hash.
SAMPLE_ROWS = 10_000
STEPS = 400
WEIGHT_DECAY = 0.01

#: Kinds of bytes; the other marks share one kind, and so do control characters.
_KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?",
          "'\"", "-_/", "<>{}[]()|", "*#$%&@^~+=\\`"]
_OTHER, _BEYOND_ASCII = len(_KINDS), len(_KINDS) + 1
_N = _BEYOND_ASCII + 1
_KIND = np.full(256, _OTHER, dtype=np.int64)
_KIND[128:] = _BEYOND_ASCII
for _number, _characters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _characters]] = _number


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of pairs of character kinds, word length and repetition."""
    data, offsets = text_bytes(texts)
    words, splits = word_hashes(texts)
    out = np.zeros((len(texts), _N * _N + 3), dtype=np.float32)
    for row in range(len(texts)):
        kinds = _KIND[data[offsets[row]:offsets[row + 1]]]
        if len(kinds) > 1:
            pairs = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N)
            out[row, :_N * _N] = np.sqrt(pairs / (len(kinds) - 1))
        own = words[splits[row]:splits[row + 1]]
        if len(own):
            out[row, -3:] = len(np.unique(own)) / len(own), np.log1p(len(kinds) / len(own)), np.log1p(len(own)) / 10
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _as_bad(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient of the mean logistic loss of taking ``x`` for bad text."""
    return x.T @ _sigmoid(x @ w) / len(x)


def _as_good(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient of the mean logistic loss of taking ``x`` for good text."""
    return _as_bad(x, w) - x.mean(axis=0)


def _descend(gradient, width: int) -> np.ndarray:
    """Adam on a linear model whose last weight is the bias."""
    w = np.zeros(width)
    m, v = np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        g = gradient(w) + WEIGHT_DECAY * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The largest share of good text that the unlabelled scores allow.

    Every region holds at least the good text's part of it, so the ratio of
    unlabelled to positive mass above any threshold bounds the share.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.5, 51))
    ratios = [(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """Minimise the non-negative unbiased risk over features of both samples."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 0.03
    p, u = (np.c_[(x - mean) / scale, np.ones(len(x))].astype(np.float64) for x in (positive, unlabelled))

    if prior is None:
        # Tell both samples apart on one half each, and compare scores of the other.
        scores = []
        for half in (0, 1):
            a, b = (x[half::2] if len(x) > 1 else x for x in (p, u))
            w = _descend(lambda w, a=a, b=b: _as_bad(b, w) + _as_good(a, w), p.shape[1])
            scores.append([x[1 - half::2] @ w for x in (p, u)])
        prior = estimate_prior(*(np.concatenate(x) for x in zip(*scores)))

    def risk(w: np.ndarray) -> np.ndarray:
        bad = _as_bad(u, w) - prior * _as_bad(p, w)
        if np.logaddexp(0, u @ w).mean() < prior * np.logaddexp(0, p @ w).mean():
            return -bad  # no risk is negative: step back from overfitting
        return prior * _as_good(p, w) + bad

    w = _descend(risk, p.shape[1])
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def _sampled(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of one document for each of a bounded number of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [f.tobytes() for f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], names=["doc_id", "features"])

    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(run, "doc_id long, features binary")
    rows = rows.groupBy("doc_id").agg(F.min("features").alias("features")).orderBy("doc_id").collect()
    width = _N * _N + 3
    return np.frombuffer(b"".join(r.features for r in rows), dtype=np.float32).reshape(-1, width)


def train_quality_model(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame | None = None) -> QualityModel | None:
    """Fit on documents named by ``trusted`` ids and on unlabelled ones (all by default).

    At most ``SAMPLE_ROWS`` ids of each kind are used, those with the least
    hashes. Without any document of either kind there is no model.
    """
    ids = docs if unlabelled is None else unlabelled
    positive = _sampled(docs, trusted.select("doc_id").where("doc_id is not null"))
    rest = _sampled(docs, ids.select("doc_id").where("doc_id is not null"))
    return fit(positive, rest) if len(positive) and len(rest) else None


def with_quality(docs: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is good.

    Null texts score as empty ones do. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(column, F.lit(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.5)).schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    seen = labels.where(~_held_out())
    return train_quality_model(docs, seen.where("quality = 1"), docs.where(~_held_out()))


def keep_good_text(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts that score below ``least``, columns unchanged."""
    score = free_name(docs, "score")
    return with_quality(docs, _model(docs, labels), score).where(F.col(score) >= least).select(docs.columns)


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = _model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                            (F.col("score") >= 0.5).cast("int").alias("predicted"))
