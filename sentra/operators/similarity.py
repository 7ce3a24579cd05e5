"""Near-duplicate corpus sentences by vector similarity, exact and approximate.

Both work on the distinct (sentence, vector) values of one vector width and
return ordered pairs with different sentences whose cosine reaches a threshold.

* Exact: the values are hashed into blocks; every unordered pair of blocks meets
  in one cogroup (each value is copied once per other block), so all pairs are
  compared without a cross join and no task holds more than two blocks. Blocks are
  large and hold no texts, so copies stay few and small.
* Approximate: random-hyperplane signatures (SimHash, Charikar 2002) cut into
  bands; only values sharing a band signature are compared, exactly. A task takes
  many small buckets at once. A large one is split into bounded blocks the same way,
  so a bucket holding a third of the corpus still spreads over many tasks. Pairs
  above the threshold are exact; a pair is missed only if it shares no band.

Both take a matrix product of unit vectors first and work out the cosines of those
pairs only that come near the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.operators.scoring import PAIR_SCHEMA, near_pairs, stack, unit_vectors
from sentra.session import scratch_path
from sentra.sources.tables import materialize

PAIR_COLUMNS = ["left_sentence", "right_sentence", "cosine"]
#: Values of a block, at most, and of small buckets that a task compares at once, about.
BLOCK_ROWS, BUCKET_ROWS = 65_536, 32_768
#: Values of a small bucket that are compared with the others at once.
STRIP_ROWS = 512
VALUE = ["eid", "text_id", "embedding"]


def distinct_vectors(corpus: DataFrame, width: int) -> DataFrame:
    """Distinct (sentence, vector) values of the given width, with ids of the value and of its text, as a table."""
    values = (corpus.filter(F.size("embedding_sentence") == width)
              .select("sentence", F.col("embedding_sentence").alias("embedding")).distinct()
              .withColumn("eid", F.xxhash64("sentence", "embedding")).withColumn("text_id", F.xxhash64("sentence")))
    return materialize(values, scratch_path(corpus.sparkSession, "distinct-vectors"))


def _pairs_frame(left: pd.DataFrame, right: pd.DataFrame, i: np.ndarray, j: np.ndarray, cosine: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"left_id": left["eid"].to_numpy(dtype=np.int64)[i], "right_id": right["eid"].to_numpy(dtype=np.int64)[j],
                         "cosine": cosine})


def _block_pairs(values: DataFrame, group_cols: list[str], n_blocks: F.Column,
                 threshold: float) -> DataFrame:
    """Compare every pair of values within each group once, via block pairs (i <= j)."""
    blk = F.pmod(F.col("eid"), n_blocks)
    keyed = values.withColumn("_b", blk).withColumn("_n", n_blocks)
    left = (keyed.withColumn("_j", F.explode(F.sequence(F.col("_b"), F.col("_n") - 1)))
            .withColumn("_i", F.col("_b")))
    right = (keyed.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_b"))))
             .withColumn("_j", F.col("_b")))
    keys = group_cols + ["_i", "_j"]

    def run(key, l_pdf, r_pdf):
        r_pdf = r_pdf.rename(columns={f"r_{c}": c for c in VALUE})
        a, b = (stack(pdf["embedding"].to_list()) for pdf in (l_pdf, r_pdf))
        i, j, cosine = near_pairs(a, b, threshold, *(pdf["text_id"].to_numpy(dtype=np.int64) for pdf in (l_pdf, r_pdf)))
        if key[-2] == key[-1]:  # one block met itself, so every pair was found in both orders
            once = l_pdf["eid"].to_numpy(dtype=np.int64)[i] < r_pdf["eid"].to_numpy(dtype=np.int64)[j]
            i, j, cosine = i[once], j[once], cosine[once]
        return _pairs_frame(l_pdf, r_pdf, i, j, cosine)

    # Both sides come from one plan; distinct names keep the optimizer from
    # treating the right side's value columns as the left side's.
    right = right.select(*[F.col(c).alias(f"r_{c}") for c in keys + VALUE])
    return (left.select(*keys, *VALUE).groupBy(*keys)
            .cogroup(right.groupBy(*[f"r_{c}" for c in keys]))
            .applyInPandas(run, PAIR_SCHEMA))


def _bucket_pairs(members: DataFrame, parts: int, threshold: float) -> DataFrame:
    """Compare every pair of values within each small bucket once, many buckets per task."""
    def run(pdf):
        pdf = pdf.sort_values(["band", "sig"], ignore_index=True)
        vectors, texts = stack(pdf["embedding"].to_list()), pdf["text_id"].to_numpy(dtype=np.int64)
        band, sig, units = pdf["band"].to_numpy(), pdf["sig"].to_numpy(), unit_vectors(vectors)
        starts = np.flatnonzero(np.r_[True, (band[1:] != band[:-1]) | (sig[1:] != sig[:-1]), True])
        found = []
        for start, end in zip(starts[:-1], starts[1:]):
            for first in range(start, end, STRIP_ROWS):  # each strip meets itself and what follows
                some, rest = slice(first, min(first + STRIP_ROWS, end)), slice(first, end)
                i, j, cosine = near_pairs(vectors[some], vectors[rest], threshold, texts[some], texts[rest], units[some], units[rest])
                if len(i):
                    found.append((i[i < j] + first, j[i < j] + first, cosine[i < j]))
        i, j, cosine = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return _pairs_frame(pdf, pdf, i, j, cosine)

    return members.groupBy(F.pmod(F.xxhash64("band", "sig"), F.lit(parts)).alias("_part")).applyInPandas(run, PAIR_SCHEMA)


def _with_sentences(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Both orders of every pair of ids, as sentences."""
    for side in ("left", "right"):
        pairs = pairs.join(values.select(F.col("eid").alias(f"{side}_id"), F.col("sentence").alias(f"{side}_sentence")), f"{side}_id")
    orders = F.array(*[F.struct(F.col(f"{a}_sentence").alias("left_sentence"), F.col(f"{b}_sentence").alias("right_sentence"))
                       for a, b in (("left", "right"), ("right", "left"))])
    return pairs.select(F.explode(orders).alias("_p"), "cosine").select("_p.*", "cosine").select(*PAIR_COLUMNS)


def similar_pairs(corpus: DataFrame, threshold: float = 0.97, width: int = 64,
                  block_rows: int | None = None) -> DataFrame:
    """All ordered pairs of distinct values with different sentences and cosine >= threshold."""
    values = distinct_vectors(corpus, width)
    count, tasks = values.count(), corpus.sparkSession.sparkContext.defaultParallelism
    # Blocks small enough for two of their pairs per task, if there are values enough.
    block_rows = block_rows or min(BLOCK_ROWS, max(1024, math.ceil(count / math.sqrt(4 * tasks))))
    pairs = _block_pairs(values, [], F.lit(max(1, math.ceil(count / block_rows))).cast("long"), threshold)
    return _with_sentences(pairs, values)


def _signatures(dim: int, bands: int, rows: int, seed: int):
    def run(batches):
        planes = np.random.default_rng(seed).standard_normal((dim, bands * rows))
        weights = (1 << np.arange(rows, dtype=np.int64))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            m = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]])
            bits = (m @ planes > 0).reshape(len(pdf), bands, rows).astype(np.int64)
            sig = (bits * weights).sum(axis=2)
            yield pd.DataFrame({"eid": np.repeat(pdf["eid"].to_numpy(dtype=np.int64), bands),
                                "band": np.tile(np.arange(bands), len(pdf)),
                                "sig": sig.ravel()})
    return run


def approx_similar_pairs(corpus: DataFrame, threshold: float = 0.97, width: int = 64,
                         bands: int = 16, rows: int = 16, seed: int = 7,
                         block_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs found among values that share a band signature; cosines are exact.

    Buckets of more than ``block_rows`` values are cut into blocks, each of which is
    copied once per block of its bucket. So blocks are as large as a task can compare.
    """
    values = distinct_vectors(corpus, width)
    sigs = values.select("eid", "embedding").mapInPandas(
        _signatures(width, bands, rows, seed), "eid long, band int, sig long")
    sizes = (sigs.groupBy(F.col("band").alias("_band"), F.col("sig").alias("_sig"))
             .agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= 2))
    fresh = values.select(F.col("eid").alias("_eid"), "text_id", "embedding")
    members = (sigs.join(sizes, (F.col("band") == F.col("_band")) & (F.col("sig") == F.col("_sig")))
               .drop("_band", "_sig")
               .join(fresh, F.col("eid") == F.col("_eid")).drop("_eid"))
    parts = max(1, math.ceil(values.count() * bands / BUCKET_ROWS))
    small = _bucket_pairs(members.filter(F.col("_size") <= block_rows), parts, threshold)
    large = members.filter(F.col("_size") > block_rows).withColumn("_nb", F.ceil(F.col("_size") / F.lit(block_rows)))
    pairs = small.select(F.least("left_id", "right_id").alias("left_id"), F.greatest("left_id", "right_id").alias("right_id"), "cosine").union(
        _block_pairs(large.drop("_size"), ["band", "sig"], F.col("_nb"), threshold).select(
            F.least("left_id", "right_id"), F.greatest("left_id", "right_id"), "cosine"))
    return _with_sentences(pairs.dropDuplicates(["left_id", "right_id"]), values)
