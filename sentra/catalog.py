"""Reading the input tables of a data folder.

A data folder holds one Parquet data set per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_COLUMNS = ["sentence", "embedding_sentence", "token_sentence", "metadata"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
