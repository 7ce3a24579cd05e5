"""Jobs over landed textbook lines and the book catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentra.catalog import table
from sentra.operators import lines as L


def current_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every delivered file, one row per (path, line)."""
    return L.current_book_lines(table(spark, data_dir, "book_lines"))


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not null or empty; white-space lines stay."""
    return L.drop_empty_text(table(spark, data_dir, "book_lines"))


def render_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provenance text of every distinct line version."""
    return L.line_provenance(table(spark, data_dir, "book_lines"))


def book_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery profile per file name, with whether the catalog knows it."""
    return L.book_file_summary(table(spark, data_dir, "book_lines"),
                               table(spark, data_dir, "book_catalog"))


def approx_distinct_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-empty lines per file name."""
    return L.approx_distinct_lines_by_file(table(spark, data_dir, "book_lines"))


def file_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts kept, added and removed by each redelivery of a file."""
    return L.file_version_changes(table(spark, data_dir, "book_lines"))


def split_long_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines in passages that fit the encoder's 512 tokens, two of them special."""
    return L.split_long_lines(L.current_book_lines(table(spark, data_dir, "book_lines")), limit=510)
