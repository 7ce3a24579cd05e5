"""Plain text files: one row per line, with the file's name and modification time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.sources.files import write_named_files


def read_text_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``folder``.

    Columns: value, file_path, file_name, file_modification_time. The name is the
    last path segment as the file source reports it (spaces as ``%20``); files
    whose names start with '_' or '.' are skipped by Spark.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"))


def write_text_files(lines: DataFrame, root: str) -> int:
    """Write one text file per ``file_path``: its lines in ``line_no`` order.

    A file keeps the folders of its URI after the bucket, and its name is
    ``file_name`` percent-decoded ('%20' becomes a space). Returns the file count.
    """
    folder = F.regexp_extract(F.col("file_path"), r"^(?:[a-z0-9]+://[^/]*)?/?(.*)/[^/]*$", 1)
    name = F.url_decode(F.regexp_replace(F.col("file_name"), r"\+", "%2B"))
    target = F.concat(folder, F.lit("/"), name)
    rows = lines.select(target.alias("target"), F.concat(F.col("value"), F.lit("\n")).alias("text"),
                        "line_no")
    return write_named_files(rows, root, "target", "text", "line_no")
