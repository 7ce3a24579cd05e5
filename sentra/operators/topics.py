"""Topics of a corpus: k-means over its distinct vectors.

Every pass assigns all vectors to their nearest centre inside the tasks and
returns one sum and count per topic, so only the centres travel. The division is
settled when hardly a vector lies nearer to the mean of another topic than to the
mean of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.operators.scoring import stack
from sentra.session import scratch_path
from sentra.sources.tables import materialize

#: Vectors compared with all centres at once.
ROWS_AT_ONCE = 1024

SUMS = "topic int, size long, moved long, total array<double>, far double, farthest array<double>"


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances from every vector to every centre; the same bits whatever rows come together."""
    parts = [np.sqrt(((vectors[i:i + ROWS_AT_ONCE, None, :] - centres) ** 2).sum(axis=2)) for i in range(0, len(vectors), ROWS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros((0, len(centres)))


def clean(vectors) -> np.ndarray:
    """A matrix in which missing and non-finite components are 0."""
    return np.nan_to_num(stack([np.array(v, dtype=np.float64) for v in vectors]), nan=0.0, posinf=0.0, neginf=0.0)


def first_centres(sample: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """``k`` centres of a small sample: far-apart vectors, improved on the sample alone."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    centres = sample[rng.integers(len(sample))][None]
    gap = nearest(sample, centres)[:, 0] ** 2
    while len(centres) < k:
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=gap / gap.sum())]])
        gap = np.minimum(gap, nearest(sample, centres[-1:])[:, 0] ** 2)
    for _ in range(20):
        topic = nearest(sample, centres).argmin(axis=1)
        centres = np.stack([sample[topic == t].mean(axis=0) if (topic == t).any() else centres[t] for t in range(k)])
    return centres


def _pass(before: np.ndarray, centres: np.ndarray):
    """Sums by the nearest of ``centres``, with how many vectors have left the topic ``before`` gave them."""
    def run(batches):
        for batch in batches:
            vectors = clean(batch["vector"])
            if not len(vectors):
                continue
            distances = nearest(vectors, centres)
            topic, old = distances.argmin(axis=1), nearest(vectors, before).argmin(axis=1)
            places = np.arange(len(vectors))
            own, moved = distances[places, topic], distances[places, topic] < distances[places, old]
            yield pd.DataFrame([{
                "topic": t, "size": int(mine.sum()), "moved": int(moved[mine].sum()), "total": vectors[mine].sum(axis=0),
                "far": own[mine].max(), "farthest": vectors[mine][own[mine].argmax()],
            } for t in np.unique(topic) for mine in [topic == t]])
    return run


def fit_topics(corpus: DataFrame, k: int = 20, width: int = 64, unsettled: float = 0.005, sample_rows: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """The centres that divide the corpus, and the means of the topics that they make.

    At most a share ``unsettled`` of the distinct vectors lies nearer to the mean of
    another topic. A topic left without vectors restarts at the vector farthest from its
    centre. ``sample_rows`` bounds the sample that the first centres come from.
    """
    spark = corpus.sparkSession
    values = materialize(corpus.where(F.size("embedding_sentence") == width).select(F.col("embedding_sentence").alias("vector")).distinct(),
                         scratch_path(spark, "topic-vectors"))
    sample = clean([row.vector for row in values.orderBy(F.xxhash64("vector"), "vector").limit(max(sample_rows, k)).collect()])
    if not len(sample):
        return np.zeros((0, width)), np.zeros((0, width))
    k = min(k, len(np.unique(sample, axis=0)))
    before = centres = first_centres(sample, k)
    while True:
        sums = values.mapInPandas(_pass(before, centres), SUMS).groupBy("topic").agg(
            F.sum("size").alias("size"), F.sum("moved").alias("moved"), F.max(F.struct("far", "farthest")).alias("far"),
            F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")).collect()
        full = before is not centres and len(sums) == k
        if full and sum(s.moved for s in sums) <= unsettled * sum(s["size"] for s in sums):
            return before, centres
        means = centres.copy()
        for s in sums:
            means[s.topic] = np.array(s.total) / s["size"]
        spare = sorted((s.far.far, s.far.farthest) for s in sums)
        for topic in set(range(k)) - {s.topic for s in sums}:
            means[topic] = spare.pop()[1]
        before, centres = centres, means


def with_topics(corpus: DataFrame, dividing: np.ndarray, means: np.ndarray, width: int = 64) -> DataFrame:
    """Rows of the given width with ``topic`` and ``distance`` from their topic's mean."""
    @F.pandas_udf("topic int, distance double")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        matrix = clean(vectors)
        topic = nearest(matrix, dividing).argmin(axis=1) if len(matrix) else np.zeros(0, int)
        own = np.sqrt(((matrix - means[topic]) ** 2).sum(axis=1)) if len(matrix) else np.zeros(0)
        return pd.DataFrame({"topic": topic, "distance": own})

    return corpus.where(F.size("embedding_sentence") == width).withColumn("_t", placed("embedding_sentence")).select(
        *corpus.columns, "_t.topic", "_t.distance")
