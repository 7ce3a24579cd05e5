"""Keyword search, vector search and both combined, compared on an evaluation set.

Combined search adds up reciprocal ranks, 1 / (60 + rank), of both searches. Whether
a probe's original sentence is among the first ten takes few exact ranks:

1. The original's two scores follow from joins. Of its rows the one with the nearest
   vector is the best in every search, since all hold the same words.
2. Every segment of the corpus counts the rows ahead of these scores in each search.
   The sums are the original's exact ranks. A row ahead of it combined is ahead of it
   in a search, so an original ahead of all others in both needs no more. Neither does
   one so far behind in both that the first ten of a search are ahead of it combined.
3. For the other probes the segments answer with the rows that may be ahead combined,
   which are among the first of a search, and count the rows ahead of each of these.

Large blocks of probes meet large segments, so that both are copied a few times only,
and are scored by matrix products. Rows with equal pairs of scores share all their ranks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentra.functions.vectors import cosine_similarity
from sentra.operators.keyword_search import (AT_ONCE, TIE, asked_texts, block_size, blocked, build_index, counted_words, leading_places,
                                             question_scores, wanted_postings, word_part, word_parts)
from sentra.operators.retrieval import eval_probes, searched_rows
from sentra.operators.scoring import stack
from sentra.session import scratch_path
from sentra.sources.tables import materialize

OFFSET, LAST = 60, 10

PAIRS = "probe_id long, cosine double, keyword double, weight long"
AHEAD = "probe_id long, cosine double, keyword double, cosine_ahead long, keyword_ahead long"


def _units(vectors: list) -> np.ndarray:
    """Vectors of length 1, or 0 where they have none."""
    matrix = stack(vectors)
    with np.errstate(all="ignore"):
        norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
        return np.where(norms == 0, 0.0, matrix / norms)


def _scores(probes: pd.DataFrame, segment: pd.DataFrame, mean_length: float):
    """The weights of a segment's rows, and the rows' cosines and word scores for one probe after the other."""
    has_word = segment["rarity"].notna()
    rows = segment[~has_word].sort_values("place")

    def each():
        parts, vectors = word_parts(segment[has_word], mean_length), _units(rows["embedding"].to_list()).T
        keywords = question_scores([words.tolist() for words in probes["words"]], parts, len(rows))
        for start in range(0, len(probes), AT_ONCE):
            with np.errstate(all="ignore"):
                cosines = _units(probes["vector"].iloc[start:start + AT_ONCE].to_list()) @ vectors
            cosines[np.isnan(cosines)] = -2
            yield from zip(cosines, keywords)

    return rows["weight"].to_numpy(dtype=np.int64), each() if len(rows) else ()


def _frame(found: list[tuple], schema: str) -> pd.DataFrame:
    columns = [f.split()[0] for f in schema.split(", ")]
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))) if found else {}, columns=columns)


def _higher(score, than):
    """Whether a score is higher than another and does not tie with it."""
    return score > than + TIE * abs(than)


def _leading_pairs(probes: pd.DataFrame, segment: pd.DataFrame, mean_length: float) -> pd.DataFrame:
    """Rows ahead of the original in a search and among the first ``depth`` of one, as pairs of scores."""
    weight, scored = _scores(probes, segment, mean_length)
    found = []
    for probe_id, depth, best, most, (cosine, keyword) in zip(*(probes[c] for c in ("probe_id", "depth", "cosine", "keyword")), scored):
        places = np.union1d(leading_places(cosine + 3, depth), leading_places(keyword, depth))  # cosines are positive then
        places = places[_higher(cosine[places], best) | _higher(keyword[places], most)]
        pairs, which = np.unique(np.stack([cosine[places], keyword[places]], axis=1), axis=0, return_inverse=True)
        found.append((np.full(len(pairs), probe_id), pairs[:, 0], pairs[:, 1],
                      np.bincount(which.ravel(), weights=weight[places], minlength=len(pairs)).astype(np.int64)))
    return _frame(found, PAIRS)


def _weight_ahead(scores: np.ndarray, weight: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each score in ``asked``, the weight of the rows with a higher one."""
    ahead = np.flatnonzero(_higher(scores, asked.min()))
    if len(asked) == 1:
        return weight[ahead].sum(keepdims=True)
    order = ahead[np.argsort(scores[ahead])]
    below = np.append(0, np.cumsum(weight[order]))
    return below[-1] - below[np.searchsorted(scores[order], asked + TIE * np.abs(asked), side="right")]


def _ahead(probes: pd.DataFrame, segment: pd.DataFrame, mean_length: float) -> pd.DataFrame:
    """For each pair of scores asked for, the weight of the rows ahead of it in each search."""
    weight, scored = _scores(probes, segment, mean_length)
    return _frame([(np.full(len(cosines), probe_id), cosines, keywords, _weight_ahead(cosine, weight, cosines), _weight_ahead(keyword, weight, keywords))
                   for probe_id, cosines, keywords, (cosine, keyword) in zip(*(probes[c] for c in ("probe_id", "cosines", "keywords")), scored)], AHEAD)


def _originals(probes: DataFrame, rows: DataFrame, postings: DataFrame, mean_length: float) -> DataFrame:
    """For each probe whose original sentence is in the corpus, that sentence's best ``cosine`` and its ``keyword`` score."""
    held = rows.join(probes.select("sentence_key").distinct(), "sentence_key", "left_semi")
    cosine = F.nanvl(cosine_similarity(F.col("vector"), F.col("embedding")), F.lit(-2.0))
    near = probes.join(held.select("sentence_key", "embedding"), "sentence_key").groupBy("probe_id").agg(
        F.max(F.coalesce(cosine, F.lit(-2.0))).alias("cosine"))
    words = counted_words(held.dropDuplicates(["sentence_key"]), "passage", "sentence_key", "n_words").withColumn("word", F.xxhash64("word"))
    shared = probes.select("probe_id", "sentence_key", F.explode("words").alias("word")).join(words, ["sentence_key", "word"])
    part = word_part(F.col("rarity"), F.col("count"), F.col("n_words"), mean_length)
    scores = shared.join(postings.select("word", "rarity").distinct(), "word").groupBy("probe_id").agg(F.sum(part).alias("keyword"))
    return near.join(scores, "probe_id", "left").fillna(0.0, "keyword")


def _fused(vector_rank: Column, keyword: Column, keyword_rank: Column) -> Column:
    return 1 / (OFFSET + vector_rank) + F.when(keyword > 0, 1 / (OFFSET + keyword_rank)).otherwise(0)


def compare_search_methods(eval_pairs: DataFrame, corpus: DataFrame, width: int = 64, ks=(1, 5, 10)) -> DataFrame:
    """Share of probes whose original sentence is among the first k, per search method.

    Methods are ``vector`` (cosine), ``keyword`` (BM25) and ``combined``. Only
    vectors of the given width take part; repeated corpus rows each count.
    Probes without a relevant row are misses. Ranks beyond 10 are not exact for
    ``combined``, so no k may be higher.
    """
    if max(ks) > 10:
        raise ValueError("k is at most 10")
    spark = corpus.sparkSession
    texts = corpus.where(F.size("embedding_sentence") == width)
    rows = searched_rows(texts).join(texts.select(F.xxhash64("sentence").alias("sentence_key"), F.col("sentence").alias("passage"))
                                     .groupBy("sentence_key").agg(F.first("passage").alias("passage")), "sentence_key", "left")
    index = build_index(rows, weight="weight")
    named = eval_probes(eval_pairs).where(F.col("dim") == width).withColumn("probe_id", F.xxhash64("probe_id", "vector"))
    asked = asked_texts(named, "rewrited_sentence")
    probes = materialize(asked.select("probe_id", "sentence_key", "vector", "words"), scratch_path(spark, "probes"))
    hashed = probes.dropDuplicates(["probe_id"]).withColumn(
        "words", F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda word: F.xxhash64(word)))
    postings = materialize(wanted_postings(index, probes).withColumn("word", F.xxhash64("word")), scratch_path(spark, "wanted-postings"))
    mean_length, tasks = index.mean_length, spark.sparkContext.defaultParallelism
    # Whole numbers stay whole in pandas only where none is missing.
    segments = postings.select("segment", "word", "rarity", "places", "counts", "lengths", F.lit(0).alias("place"),
                               F.lit(0).cast("long").alias("weight")).unionByName(
        index.rows.select("segment", F.lit(0).cast("long").alias("word"), "place", "weight", "embedding"), allowMissingColumns=True)

    def met(probes: DataFrame, scorer, schema: str) -> DataFrame:
        some, blocks = blocked(probes, F.col("probe_id"), block_size(probes.count(), index.segments, tasks))
        copies = some.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(index.segments - 1))))
        each = segments.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return copies.groupBy("block", "segment").cogroup(each.groupBy("block", "segment")).applyInPandas(
            lambda p, s: scorer(p, s, mean_length), schema)

    pair = ["probe_id", "cosine", "keyword"]

    def ranked(pairs: DataFrame) -> DataFrame:
        """The exact ranks of pairs of scores in both searches, and what they add up to."""
        listed = pairs.groupBy("probe_id").agg(F.collect_list(F.struct("cosine", "keyword")).alias("pairs")).select(
            "probe_id", F.col("pairs.cosine").alias("cosines"), F.col("pairs.keyword").alias("keywords"))
        wanted = materialize(hashed.select("probe_id", "vector", "words").join(listed, "probe_id"), scratch_path(spark, "asked-scores"))
        return met(wanted, _ahead, AHEAD).groupBy(*pair).agg(
            (F.sum("cosine_ahead") + 1).alias("vector_rank"), (F.sum("keyword_ahead") + 1).alias("keyword_rank")).withColumn(
            "fused", _fused(F.col("vector_rank"), F.col("keyword"), F.col("keyword_rank")))

    best = materialize(ranked(_originals(hashed, index.rows, postings, mean_length)), scratch_path(spark, "originals"))
    # A row with a sum above ``fused`` has a rank below 2 / fused - 60 in one of the searches. Of rows that
    # tie there, the first ten by the other search are enough to tell that the original is not among the first ten.
    open_ = best.where((F.greatest("vector_rank", "keyword_rank") > 1) & (F.col("fused") >= (1 - TIE) / (OFFSET + LAST))).withColumn(
        "depth", (F.ceil(2 / F.col("fused")) - OFFSET + LAST).cast("int"))
    asking = materialize(hashed.select("probe_id", "vector", "words").join(open_.select(*pair, "depth"), "probe_id"), scratch_path(spark, "open-probes"))
    leads = [F.row_number().over(Window.partitionBy("probe_id").orderBy(F.desc(a), F.desc(b))) <= F.col("depth")
             for a, b in (("cosine", "keyword"), ("keyword", "cosine"))]
    pairs = met(asking, _leading_pairs, PAIRS).groupBy(*pair).agg(F.sum("weight").alias("weight")).join(asking.select("probe_id", "depth"), "probe_id")
    pairs = materialize(pairs.withColumn("leads", leads[0] | leads[1]).where("leads").select(*pair, "weight"), scratch_path(spark, "score-pairs"))
    ahead = ranked(pairs).join(pairs, pair).select("probe_id", "weight", F.col("fused").alias("other")).join(
        best.select("probe_id", "fused"), "probe_id").where(F.col("other") > F.col("fused") * (1 + TIE)).groupBy("probe_id").agg(
        F.sum("weight").alias("ahead"))
    beyond = F.when(F.col("fused") < (1 - TIE) / (OFFSET + LAST), LAST)
    best = best.join(ahead, "probe_id", "left").select(
        "probe_id", F.col("vector_rank").alias("vector"), F.when(F.col("keyword") > 0, F.col("keyword_rank")).alias("keyword"),
        (1 + F.coalesce(beyond, "ahead", F.lit(0))).alias("combined"))
    ranks = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.lit(k).alias("k"), (F.coalesce(F.col(m) <= k, F.lit(False))).alias("hit"))
                                for m in ("vector", "keyword", "combined") for k in ks])).alias("r")
    return probes.select("probe_id").join(best, "probe_id", "left").select(ranks).groupBy("r.method", "r.k").agg(
        F.count("*").alias("queries"), F.avg(F.col("r.hit").cast("double")).alias("accuracy"))
