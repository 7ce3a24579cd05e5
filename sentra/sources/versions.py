"""Versioned corpus tables: every overwrite is a new readable version.

With ``fmt='delta'`` the connector's own log and time travel are used. For plain
files, each version is a complete snapshot folder ``v=<n>`` under the table path;
Spark's commit marker (``_SUCCESS``) makes a snapshot visible only when all of it
is written, so a reader resolves the newest committed version and never sees a
mix of two versions. Older versions stay readable by number.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sentra.sources.tables import read_table, write_table

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Every version folder's number and whether its snapshot finished writing."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return {}
    jvm = spark.sparkContext._jvm
    out = {}
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m:
            out[int(m.group(1))] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return out


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers whose snapshot finished writing, ascending."""
    return sorted(v for v, done in _versions(spark, path).items() if done)


def overwrite_version(df: DataFrame, path: str, fmt: str = "parquet",
                      options: dict | None = None) -> int:
    """Replace the table's contents with ``df`` as a new version; returns its number."""
    spark = df.sparkSession
    if fmt == "delta":
        write_table(df, path, fmt, "overwrite", options)
        history = spark.sql(f"DESCRIBE HISTORY delta.`{path}`")
        return int(history.agg({"version": "max"}).first()[0])
    version = max(_versions(spark, path), default=0) + 1  # past what a crashed write left
    write_table(df, f"{path.rstrip('/')}/v={version}", fmt, "errorifexists", options)
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The table as of ``version`` (default: the newest committed version)."""
    if fmt == "delta":
        opts = dict(options or {})
        if version is not None:
            opts["versionAsOf"] = str(version)
        return read_table(spark, path, fmt, opts)
    if version is None:
        versions = committed_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no committed version under {path}")
        version = versions[-1]
    return read_table(spark, f"{path.rstrip('/')}/v={version}", fmt, options)
