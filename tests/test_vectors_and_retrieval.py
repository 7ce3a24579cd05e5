"""Vector functions and exact retrieval on small hand-built rows, checked by brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentra.functions import vectors as V

# Probe [2, 0] against six rows: each measure has a different winner.
ROWS = {1: [4.0, 0.0], 2: [8.0, 6.0], 3: [3.0, 1.0], 4: [2.0, 1.5], 5: [0.0, 0.0], 6: [-2.0, 0.0]}
ORDER = {"cosine": [1, 3, 2, 4, 5, 6], "inner_product": [2, 1, 3, 4, 5, 6],
         "euclidean": [3, 4, 1, 5, 6, 2], "manhattan": [4, 1, 3, 5, 6, 2]}


def test_parse_vector_forms(spark):
    texts = ["[0.1, 0.2]", "([[0.1, 0.2]], 7)", "[0.1 0.2]", None, "", " [1e3,-0.5 ] ",
             "[NaN, 1]", "[01, 2]", "[]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(V.parse_vector(F.col("t")).alias("v"),
                    V.wrapped_token_count(F.col("t")).alias("n")).collect()
    assert [tuple(r) for r in got] == [([0.1, 0.2], None), ([0.1, 0.2], 7), (None, None),
                                       (None, None), (None, None), ([1000.0, -0.5], None),
                                       (None, None), (None, None), (None, None)]


def test_measures_match_definitions(spark):
    df = spark.createDataFrame([([2.0, 0.0], v) for v in ROWS.values()],
                               "a array<double>, b array<double>")
    got = df.select(V.cosine_similarity("a", "b"), V.inner_product("a", "b"),
                    V.euclidean_distance("a", "b"), V.manhattan_distance("a", "b")).collect()
    want = [(1, 8, 2, 2), (0.8, 16, 8.485281, 12), (0.948683, 6, 1.414214, 2),
            (0.8, 4, 1.5, 1.5), (0, 0, 2, 2), (-1, -4, 4, 4)]
    for g, w in zip(got, want):
        assert np.allclose(list(g), w, atol=1e-6)


def test_pooling_ignores_padding(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [5.0, 9.0], [7.0, 7.0]], [1, 1, 1, 0])],
                               "t array<array<double>>, m array<int>")
    t, m = F.col("t"), F.col("m")
    r = df.select(V.mean_pool(t, m), V.cls_pool(t, m), V.concat_pool(t, m)).first()
    assert list(r[0]) == [3.0, 5.0] and list(r[1]) == [1.0, 2.0] and list(r[2]) == [1.0, 2.0, 3.0, 5.0]


def _eval_tables(spark, probes, corpus):
    ep = spark.createDataFrame(
        [(i, s, None, 0, "m", rs, t) for i, s, rs, t in probes],
        "row_index long, sentence string, embedding_sentence string, token_sentence int, "
        "metadata string, rewrited_sentence string, rewrited_sentence_embedding string")
    cv = spark.createDataFrame(corpus, "sentence string, embedding_sentence array<double>, "
                                       "token_sentence int, metadata string")
    return ep, cv


def test_buckets_that_a_task_can_compare_are_not_copied(spark, monkeypatch):
    from sentra.operators import similarity as S
    cut, compare = [], S._block_pairs
    monkeypatch.setattr(S, "_block_pairs", lambda values, *more: cut.append(values.count()) or compare(values, *more))
    turns = np.arange(3_000) / 500
    corpus = spark.createDataFrame([(f"text {i}", [1.0, 1e-9 * float(t)]) for i, t in enumerate(turns)], "sentence string, embedding_sentence array<double>")
    S.approx_similar_pairs(corpus, 0.97, 2, bands=1)
    assert cut == [0]
