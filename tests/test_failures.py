"""Crashes, blank deliveries, failing model calls and values that look like markers."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from sentra.functions import vectors as V
from sentra.operators.rewrite import rewrite_with_retries
from sentra.sources.csv import read_vector_csv, write_vector_csv
from sentra.sources.versions import committed_versions, overwrite_version, read_version

LINES = ("file_path string, file_name string, file_size long, file_modification_time timestamp, "
         "line_no long, value string")


def test_versions_go_on_after_a_crashed_write(spark, tmp_path):
    path = str(tmp_path / "t")
    assert overwrite_version(spark.range(1), path) == 1
    os.makedirs(f"{path}/v=2")  # a write that never finished
    assert overwrite_version(spark.range(3), path) == 3
    assert committed_versions(spark, path) == [1, 3] and read_version(spark, path).count() == 3


class Moody:
    """A made-up service that rejects whole calls and drops answers."""

    def rewrite(self, sentences, prompts, attempt):
        if "blocked" in sentences:
            raise ValueError("blocked")
        if "silent" in sentences:
            return [s + "!" for s in sentences if s != "silent"]
        return [s + "!" if s != "late" or attempt == 3 else None for s in sentences]


def test_one_bad_sentence_fails_alone(spark):
    names = [f"s{i}" for i in range(40)]
    rows = spark.createDataFrame([(s,) for s in [*names, "blocked", "silent", "late"]], "sentence string")
    got = {r.sentence: r for r in rewrite_with_retries(rows, Moody(), 3, tasks=2).collect()}
    assert all(got[s].ok and got[s].rewrited_sentence == s + "!" and got[s].attempts == 1 for s in names)
    assert not got["blocked"].ok and "blocked" in got["blocked"].error and got["blocked"].attempts == 3
    assert not got["silent"].ok and got["silent"].rewrited_sentence is None
    assert got["late"].ok and got["late"].attempts == 3
    assert rewrite_with_retries(rows, Moody(), 1, tasks=5).rdd.getNumPartitions() == 5


def test_text_like_the_null_marker_survives_csv(spark, tmp_path):
    texts = ["\\N", "\\\\N", "", None, "a\\N", "N"]
    write_vector_csv(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), str(tmp_path / "c"))
    got = read_vector_csv(spark, str(tmp_path / "c"), "i int, t string", []).orderBy("i").collect()
    assert [r.t for r in got] == texts


def test_large_counts_and_masked_first_tokens(spark):
    row = spark.createDataFrame([("([[1.0]], 99999999999)", [[9.0], [2.0]], [0, 1])], "v string, t array<array<double>>, m array<int>")
    assert tuple(row.select(V.wrapped_token_count(F.col("v")), V.cls_pool(F.col("t"), F.col("m"))).first()) == (None, [2.0])
