"""Round trips through the library's sources and sinks, over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.catalog import table
from sentra.operators.corpus import CORPUS_COLUMNS, with_file_name
from sentra.operators.lines import current_book_lines
from sentra.session import scratch_path
from sentra.sources.jsonl import RECORD_FIELDS, read_json_records, write_json_lines
from sentra.sources.tables import export_parquet, read_table, write_table
from sentra.sources.text import read_text_lines, write_text_files
from sentra.sources.versions import overwrite_version, read_version


def text_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current file versions written as text files, read back as (file_name, value)."""
    root = scratch_path(spark, "text-files")
    write_text_files(current_book_lines(table(spark, data_dir, "book_lines")), root)
    return read_text_lines(spark, root).select("file_name", "value")


def qa_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written as JSON Lines files, read back with the declared schema."""
    root = scratch_path(spark, "jsonl")
    write_json_lines(table(spark, data_dir, "qa_records"), root)
    return read_json_records(spark, root).select("file_name", *RECORD_FIELDS)


def corpus_table_roundtrip(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The corpus written as a table (replacing the path) and read back."""
    path = scratch_path(spark, "corpus-table")
    write_table(table(spark, data_dir, "corpus_vectors").select(*CORPUS_COLUMNS), path, fmt)
    return read_table(spark, path, fmt).select(*CORPUS_COLUMNS)


def overwrite_table_versions(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                             options: dict | None = None) -> DataFrame:
    """Version 1: the corpus; version 2 overwrites it with rows below 512 tokens.

    ``options`` go to the table format, for writing and for reading.
    """
    corpus = table(spark, data_dir, "corpus_vectors").select(*CORPUS_COLUMNS)
    path = scratch_path(spark, "versioned-corpus")
    v1 = overwrite_version(corpus, path, fmt, options)
    v2 = overwrite_version(corpus.filter(F.col("token_sentence") < 512), path, fmt, options)
    return (read_version(spark, path, v1, fmt, options).select(F.lit(v1).alias("version"), *CORPUS_COLUMNS)
            .unionByName(read_version(spark, path, v2, fmt, options)
                         .select(F.lit(v2).alias("version"), *CORPUS_COLUMNS)))


def export_corpus_parquet(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """The corpus exported as ``files`` Parquet files to a new path, read back."""
    path = scratch_path(spark, "corpus-export")
    export_parquet(table(spark, data_dir, "corpus_vectors").select(*CORPUS_COLUMNS), path, files)
    return spark.read.parquet(path).select(*CORPUS_COLUMNS)


def partition_corpus_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written partitioned by file name, read back whole."""
    path = scratch_path(spark, "corpus-by-source")
    write_table(with_file_name(table(spark, data_dir, "corpus_vectors")), path,
                partition_by=["file_name"])
    return read_table(spark, path).select(*CORPUS_COLUMNS, "file_name")


def read_sources(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Rows of a source-partitioned corpus for some file names; other folders are skipped."""
    return read_table(spark, path).filter(F.col("file_name").isin(names))
