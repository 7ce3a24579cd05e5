"""From raw documents to training shards.

Each stage reads what the one before it kept. Stages take the session, the
documents so far and the folder of tables, and return the documents that go on;
the last adds every document's place in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentra.llm.decontamination import as_questions, drop_leaks
from sentra.llm.mixing import mixed
from sentra.llm.near_duplicates import drop_near_duplicates
from sentra.llm.quality import keep_good_text
from sentra.llm.sharding import shard_rows
from sentra.llm.store import saved


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good_text(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaks(docs, as_questions(spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixed(docs, weights=[3, 1, 2], share=1.5, most=2.0)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix in forty shards of nearly equal bytes."""
    return shard_rows(docs, shards=40)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a table in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "stage")
    return docs
