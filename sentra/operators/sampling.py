"""Reproducible sampling that does not depend on partitioning or file layout.

Each row copy draws a uniform number from a hash of (seed, row content, copy
number); a row is kept when its draw is below the fraction. Only row digests take
part in the draw, counted map-side, so repeated rows need no sort and no
vector or text is shuffled before it is known to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(*cols: Column) -> Column:
    """A number in [0, 1) determined by the columns' values."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit(_MANTISSA)).cast("double")
            / F.lit(float(1 << 53)))


# Copies of one row that are numbered from one array.
COPIES_AT_ONCE = 10_000


def row_draws(df: DataFrame, seed: int) -> DataFrame:
    """``_key`` (a digest of the row) and ``_draw`` for every row, repeated rows each."""
    counted = df.select(F.xxhash64(*df.columns).alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_copies"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(COPIES_AT_ONCE).cast("long"))).alias("_first")
    last = F.least(F.col("_first") + COPIES_AT_ONCE - 1, "_copies")
    copies = counted.select("_key", "_copies", first).select("_key", F.explode(F.sequence("_first", last)).alias("_copy"))
    return copies.select("_key", uniform(F.lit(seed), F.col("_key"), F.col("_copy").cast("int")).alias("_draw"))


def rows_drawn(df: DataFrame, draws: DataFrame) -> DataFrame:
    """The rows of ``df`` that ``draws`` names, as often as it names them."""
    kept = draws.groupBy("_key").agg(F.count(F.lit(1)).alias("_kept"))
    found = df.withColumn("_key", F.xxhash64(*df.columns)).join(kept, "_key").dropDuplicates(["_key"])
    return found.select(*df.columns, F.explode(F.array_repeat(F.lit(0), F.col("_kept").cast("int")))).select(*df.columns)


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample without replacement."""
    return rows_drawn(df, row_draws(df, seed).filter(F.col("_draw") < fraction))


def sample_capped(df: DataFrame, fraction: float, seed: int, cap: int) -> DataFrame:
    """The sample, then at most ``cap`` rows: those with the smallest draws.

    The cap is a per-partition top-``cap`` of digests followed by one merge of those
    bounded lists (``TakeOrderedAndProject``).
    """
    return rows_drawn(df, row_draws(df, seed).filter(F.col("_draw") < fraction).orderBy("_draw").limit(cap))


def distinct_by(df: DataFrame, key: str, seed: int) -> DataFrame:
    """One row per ``key`` value: the row with the smallest seeded draw (map-side min)."""
    others = [c for c in df.columns if c != key]
    draw = uniform(F.lit(seed), F.xxhash64(*[F.col(c) for c in df.columns]))
    best = F.min(F.struct(draw.alias("_d"), *[F.col(c) for c in others]))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[f"_b.{c}" for c in others])


def draw_untried(candidates: DataFrame, tried_keys: DataFrame, n: int, seed: int,
                 key_of) -> DataFrame:
    """Up to ``n`` candidate rows whose key is not tried, distinct by sentence.

    ``key_of`` maps the sentence column to its key; ``tried_keys`` has a
    ``sentence_key`` column (compared lower-cased).
    """
    tried = tried_keys.select(F.lower("sentence_key").alias("_key")).distinct()
    untried = (candidates.withColumn("_key", key_of(F.col("sentence")))
               .join(tried, "_key", "left_anti").drop("_key"))
    one = distinct_by(untried, "sentence", seed).select(*candidates.columns)
    return (one.orderBy(uniform(F.lit(seed), F.col("sentence")), "sentence").limit(n))
