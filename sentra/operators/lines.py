"""Operators over landed text-file lines.

A line table has one row per line of a delivered file version:
``file_path, file_name, file_size, file_modification_time, line_no, value``.
Files may be delivered again under the same path (a newer version) and whole
files may be ingested twice (every row twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentra.functions.templates import render_provenance

VERSION_KEY = ["file_path", "file_modification_time"]

#: Lines of a file that are picked and compared together, so that a large file is the work of many tasks.
BLOCK_LINES = 256


def non_empty(c: Column) -> Column:
    """True for text that is neither null nor ''; white space alone counts as text."""
    return c.isNotNull() & (c != "")


def drop_empty_text(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop rows whose text is null or the empty string. Nothing is trimmed."""
    return df.filter(non_empty(F.col(column)))


def latest_versions(lines: DataFrame) -> DataFrame:
    """``(file_path, file_modification_time)`` of the newest version of every path.

    A partial (map-side) max per path: even a path holding a third of all rows
    shuffles one row per map task.
    """
    return (lines.groupBy("file_path")
            .agg(F.max("file_modification_time").alias("file_modification_time")))


def current_book_lines(lines: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The current version of every file, each ``(file_path, line_no)`` once.

    ``latest`` has the version to keep of every path, by default the newest in ``lines``.
    Older versions are dropped with an equi-join on blocks of lines. Ingestion
    repeats are in the same block, so they are collapsed where the join
    leaves them and the texts are shuffled only once.
    """
    lines = lines.withColumn("block", F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(0)))
    latest = latest_versions(lines) if latest is None else latest
    blocks = lines.select(*VERSION_KEY, "block").distinct()
    current = lines.join(blocks.join(latest, VERSION_KEY, "left_semi"), [*VERSION_KEY, "block"], "left_semi")
    return (current.dropDuplicates([*VERSION_KEY, "block", "line_no"])
            .select("file_path", "file_name", "file_modification_time", "line_no", "value"))


def with_provenance(lines: DataFrame, name_col: str = "file_name",
                    time_col: str = "file_modification_time") -> DataFrame:
    """Add ``metadata``: 'Raw file name is: NAME, Were read at: TIME'."""
    return lines.withColumn("metadata", render_provenance(F.col(name_col), F.col(time_col)))


def line_provenance(lines: DataFrame) -> DataFrame:
    """One provenance text per distinct ``(file_path, file_modification_time, line_no)``."""
    return (lines.dropDuplicates(["file_path", "file_modification_time", "line_no"])
            .transform(with_provenance)
            .select("file_path", "file_modification_time", "line_no", "metadata"))


def book_file_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file name: paths, versions, rows, current lines, non-empty current lines, in catalog.

    Rows are first reduced per file version (a partial aggregate); the newest
    version per path comes from that small table, so texts are read only for
    the current lines.
    """
    per_version = (lines.groupBy("file_name", "file_path", "file_modification_time")
                   .agg(F.count(F.lit(1)).alias("rows")))
    latest = latest_versions(per_version.select("file_path", "file_modification_time"))
    delivered = (per_version.groupBy("file_name")
                 .agg(F.countDistinct("file_path").alias("paths"),
                      F.count(F.lit(1)).alias("versions"),
                      F.sum("rows").alias("rows")))
    current = (current_book_lines(lines, latest).groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("current_lines"),
                    F.count_if(F.col("value") != "").alias("nonempty_lines")))
    known = catalog.select("file_name").distinct().withColumn("in_catalog", F.lit(True))
    return (delivered.join(current, "file_name", "left")
            .join(known, "file_name", "left")
            .select("file_name", "paths", "versions", "rows",
                    F.coalesce("current_lines", F.lit(0)).alias("current_lines"),
                    F.coalesce("nonempty_lines", F.lit(0)).alias("nonempty_lines"),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def approx_distinct_lines_by_file(lines: DataFrame) -> DataFrame:
    """Distinct non-empty line texts per file name.

    Counted exactly: a sketch that is off by one is off by a tenth for a short
    file. Every file name gets a row; a name with only empty lines has 0.
    """
    return (lines.groupBy("file_name")
            .agg(F.countDistinct(F.when(F.col("value") != "", F.xxhash64("value")))
                 .cast("double").alias("distinct_lines")))


def file_version_changes(lines: DataFrame) -> DataFrame:
    """What each redelivery of a file changed, in distinct non-empty line texts.

    One row per file version that follows another of its path: texts ``kept``
    from the version before, ``added`` and ``removed``. A text counts for its own
    version and for the next one, so one shuffle on text digests compares them all.
    """
    order = Window.partitionBy("file_path").orderBy("file_modification_time")
    versions = (lines.groupBy("file_path", "file_modification_time").agg(F.min("file_name").alias("file_name"))
                .select("file_path", "file_name", "file_modification_time",
                        F.lag("file_modification_time").over(order).alias("old_time"),
                        F.lead("file_modification_time").over(order).alias("next_time")))
    sides = F.array(F.struct(F.col("file_modification_time").alias("new_time"), F.lit(True).alias("is_new")),
                    F.struct(F.col("next_time").alias("new_time"), F.lit(False).alias("is_new")))
    texts = (drop_empty_text(lines).select("file_path", "file_modification_time", F.md5("value").alias("text"))
             .join(versions, ["file_path", "file_modification_time"])
             .select("file_path", "text", F.explode(sides).alias("side"))
             .groupBy("file_path", F.col("side.new_time").alias("new_time"), "text")
             .agg(F.bool_or("side.is_new").alias("in_new"), F.bool_or(~F.col("side.is_new")).alias("in_old")))
    counts = texts.groupBy("file_path", "new_time").agg(
        F.count_if(F.col("in_new") & F.col("in_old")).alias("kept"),
        F.count_if(~F.col("in_old")).alias("added"), F.count_if(~F.col("in_new")).alias("removed"))
    later = versions.where("old_time is not null").withColumnRenamed("file_modification_time", "new_time")
    return (later.join(counts, ["file_path", "new_time"], "left")
            .select("file_path", "file_name", "old_time", "new_time",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("kept", "added", "removed")]))


def split_long_lines(lines: DataFrame, limit: int = 510) -> DataFrame:
    """Non-empty lines cut into passages of at most ``limit`` characters.

    A line within the limit is one passage. A longer one is cut behind the last
    space or tab within the limit, or at the limit if there is none, and so on.
    Joined in order of ``passage_no`` (from 1), a line's passages give it exactly.
    """
    rest, to_space, full = rf".{{1,{limit}}}+\z", rf".{{0,{limit - 1}}}[ \t]", f".{{{limit}}}"
    passages = F.regexp_extract_all("value", F.lit(f"(?s)({rest}|{to_space}|{full})"), F.lit(1))
    return (drop_empty_text(lines)
            .select("file_path", "file_name", "line_no", F.posexplode(passages).alias("passage_no", "passage"))
            .withColumn("passage_no", F.col("passage_no") + 1))
