"""Mixing, sharding, search and the pipeline on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sentra.llm import metric_search, mixing, sharding

SHAPE = "doc_id long, text string, source string, size long, shard int, node string"


def documents(spark, n=900):
    """Made-up texts of very different length from four sources, one of them null."""
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(["a", "b", "c", None]), 1, 2, "x") for i in range(n)]
    rows += [(None, "no id", "a", 1, 2, "x"), (5, None, "b", 1, 2, "x"), (6, "", "c", 1, 2, "x")] + [rows[0]] * 3
    return spark.createDataFrame(rows, SHAPE)


def test_mix_meets_targets_whatever_the_partitions(spark):
    docs = documents(spark)
    runs = [sorted(map(repr, mixing.mix_sources(docs.repartition(n), [3, 1, 2], 1.5).collect())) for n in (1, 7)]
    assert runs[0] == runs[1] and len(runs[0]) == docs.count()
    found = mixing.mix_sources(docs, [3, 1, 2], 1.5)
    total = found.agg(F.sum("size")).first()[0]
    sources = found.groupBy("row.source").agg(F.first("target").alias("target"), F.first("source_size").alias("words"), F.max("size").alias("longest"),
                                              F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert abs(sum(s.target for s in sources) - 1.5 * total) < 1e-3
    # One document is left over at the end and is taken or not.
    assert all(s.target <= 2 * s.words + 1e-9 and abs(s.taken - s.target) <= s.longest + 1 for s in sources)
    assert found.agg(F.max("copies")).first()[0] <= 2
    assert mixing.mixed(docs, [3, 1, 2], 1.5).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), [3, 1, 2], 1.5).count() == 0


@pytest.mark.parametrize("share", [0.2, 0.8])
def test_documents_are_taken_as_often_as_their_share_says(spark, share):
    """Six hundred sources of one long, some middling and many short documents, two of each alike."""
    sizes = [4000, *[400] * 4, *[40] * 45]
    rows = [(f"s{source}", size, i // 2) for source in range(600) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "source string, size long, name int")
    found = mixing.mix_sources(docs, [1], share, size=F.col("size")).groupBy("size").agg(F.avg("copies").alias("taken"), F.count("*").alias("n"))
    for row in found.collect():
        assert abs(row.taken - share) < 4 * (share * (1 - share) / row.n) ** 0.5, row


def test_shards_are_even_and_slots_gapless(spark):
    docs = documents(spark).union(spark.range(400).select("id", F.lit("same text " * 9), F.lit("a"), F.lit(1), F.lit(2), F.lit("x")))
    found = sharding.shard_rows(docs, 8)
    assert found.columns == [*docs.columns, "shard_", "slot"]
    shards = found.withColumn("bytes", sharding.row_bytes(F.col("text"))).groupBy("shard_").agg(
        F.sum("bytes").alias("bytes"), F.collect_list("slot").alias("slots"), F.max("bytes").alias("longest")).collect()
    mean, longest = sum(s.bytes for s in shards) / 8, max(s.longest for s in shards)
    assert len(shards) == 8 and all(abs(s.bytes - mean) <= 0.02 * mean + longest for s in shards)
    assert all(sorted(s.slots) == list(range(len(s.slots))) for s in shards)
    assert sharding.shard_rows(docs.limit(0), 8).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 12)) * rng.uniform(0.2, 3, size=(3000, 1))
    x[500:1500] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (9000, None), (9050, [1.0, None]), (9100, [float("nan")]), (None, [1.0])]
    got = metric_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5)
    ids, grid = np.array([i for i, _ in rows[:3001]]), np.floor(256 * np.array([v for _, v in rows[:3001]]))
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = grid @ grid[i]
        order = [j for j in np.lexsort([ids, -scores]) if j != i][:5]
        want += [(int(ids[i]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in metric_search.top_products(few, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 256 * 512)]
    assert metric_search.top_products(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_pipeline_ends_in_shards(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    result = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
