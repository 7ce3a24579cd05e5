"""Table sinks and sources with the storage format as a parameter.

Parquet is the default. Formats such as ``delta`` or ``hudi`` work when their
connector is on the classpath; options are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                options: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table at ``path``; by default replacing what is there."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read the table at ``path`` (the latest snapshot for versioned formats)."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once and continue from the written copy (cuts lineage)."""
    write_table(df, path, fmt)
    return read_table(df.sparkSession, path, fmt)


def export_parquet(df: DataFrame, path: str, files: int = 64) -> None:
    """Write ``df`` as ``files`` Parquet data files; fail if ``path`` exists.

    Rows are spread round-robin. With fewer rows than ``files``, there are only as
    many files as rows, since Spark writes none for an empty partition.
    """
    (df.repartition(files).write.mode("errorifexists")
     .option("parquet.enable.summary-metadata", "false").parquet(path))
