"""Keeping the textbook corpus current when files are delivered again.

The corpus table carries ``file_path, line_no, file_modification_time`` with each
row. A delivery replaces every row of a path whose delivered version is newer
than the one in the table; only the lines of new or replaced versions are
embedded. Older or repeated deliveries change nothing and write nothing, so
deliveries can be applied in any order and more than once. Every other merge is
written as a new committed version of the table (see :mod:`sentra.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.catalog import table
from sentra.functions.templates import render_provenance
from sentra.operators.embed import with_embedding
from sentra.operators.lines import current_book_lines, drop_empty_text, latest_versions
from sentra.plans.embedding_jobs import default_encoder
from sentra.session import scratch_path
from sentra.sources.versions import committed_versions, overwrite_version, read_version

CORPUS_TABLE = ("file_path string, line_no long, file_modification_time timestamp, "
                "sentence string, embedding_sentence array<double>, token_sentence int, "
                "metadata string")


def newer_versions(existing: DataFrame, delivered_lines: DataFrame) -> DataFrame:
    """``(file_path, file_modification_time)`` of delivered versions that the corpus lacks and that replace what it has."""
    have = (existing.groupBy("file_path")
            .agg(F.max("file_modification_time").alias("_have")))
    return (latest_versions(delivered_lines).filter("file_modification_time is not null")
            .join(have, "file_path", "left")
            .filter(F.col("_have").isNull() | (F.col("file_modification_time") > F.col("_have")))
            .select("file_path", "file_modification_time"))


def merge_delivery(existing: DataFrame, delivered_lines: DataFrame, encoder=None) -> DataFrame:
    """The corpus after a delivery: replaced paths swapped for their newer version."""
    newer = newer_versions(existing, delivered_lines)
    fresh = (current_book_lines(delivered_lines, newer)
             .transform(drop_empty_text, "value")
             .withColumn("metadata", render_provenance(F.col("file_name"),
                                                       F.col("file_modification_time"))))
    embedded = with_embedding(fresh, "value", encoder or default_encoder(),
                              "embedding_sentence", "token_sentence")
    kept = existing.join(newer.select("file_path"), "file_path", "left_anti")
    rows = embedded.select(
        "file_path", "line_no", "file_modification_time", F.col("value").alias("sentence"),
        "embedding_sentence", "token_sentence", "metadata")
    # A version without text leaves a marker, so that an older one cannot come back.
    blank = newer.join(fresh, "file_path", "left_anti")
    return kept.unionByName(rows).unionByName(blank, allowMissingColumns=True)


def read_corpus(spark: SparkSession, table_path: str) -> DataFrame:
    """The corpus rows of the newest version, without the markers of blank files."""
    return read_version(spark, table_path).filter("line_no is not null")


def apply_delivery(spark: SparkSession, table_path: str, delivered_lines: DataFrame,
                   encoder=None) -> int:
    """Merge a delivery into the versioned corpus table; returns the version that holds it."""
    versions = committed_versions(spark, table_path)
    if versions:
        existing = read_version(spark, table_path)
        if newer_versions(existing, delivered_lines).isEmpty():
            return versions[-1]
    else:
        existing = spark.createDataFrame([], CORPUS_TABLE)
    return overwrite_version(merge_delivery(existing, delivered_lines, encoder), table_path)


def upsert_textbook_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed lines as a delivery, then again (a no-op), and read the table."""
    lines = table(spark, data_dir, "book_lines")
    path = scratch_path(spark, "upsert-corpus")
    apply_delivery(spark, path, lines)
    apply_delivery(spark, path, lines)
    return read_corpus(spark, path).select("file_path", "line_no", "file_modification_time",
                                            "sentence", "metadata")
