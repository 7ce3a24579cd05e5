"""Multiple-choice records as JSON Lines, read with a declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.sources.files import write_named_files
from sentra.sources.tables import write_table

# Declared schema of a record line: no inference pass, stable types.
QA_SCHEMA = ("question string, options struct<A:string,B:string,C:string,D:string,E:string>, "
             "answer string, answer_idx string, meta_info string")
RECORD_FIELDS = ["question", "options", "answer", "answer_idx", "meta_info"]


def read_json_records(spark: SparkSession, path: str, schema: str = QA_SCHEMA,
                      recursive: bool = True) -> DataFrame:
    """One row per line with the record fields and the file's provenance.

    A line that is not one JSON object has its text in ``broken_line`` and nulls
    in the fields, also if it names a field twice; ``broken_line`` is null for
    every other line.
    """
    lines = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    # The parser stops after the first value. Text behind it cannot continue both
    # an object and an array, so one of the two fails unless the line ends there.
    as_field = F.try_parse_json(F.concat(F.lit('{"line":'), "value", F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    is_record = as_element.isNotNull() & F.coalesce(
        F.schema_of_variant(as_field).startswith("OBJECT<line: OBJECT"), F.lit(False))
    record = F.when(is_record, F.from_json("value", schema))
    return lines.select(record.alias("record"), F.when(~is_record, F.col("value")).alias("broken_line"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("file_modification_time")).select(
        "record.*", "broken_line", "file_path", "file_name", "file_modification_time")


def split_broken_lines(rows: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Write the records of :func:`read_json_records` and its broken lines as two tables."""
    write_table(rows.where("broken_line is null").drop("broken_line"), records_path)
    write_table(rows.where("broken_line is not null")
                .select("file_path", "file_name", "file_modification_time", "broken_line"), quarantine_path)


def json_lines(records: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Each (file_path, line_no) once as ``target`` file, JSON ``text`` and ``line_no``."""
    rel = F.regexp_extract(F.col("file_path"), r"^(?:[a-z0-9]+://[^/]*)?/?(.*)$", 1)
    line = F.concat(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), F.lit("\n"))
    return (records.dropDuplicates(["file_path", "line_no"])
            .select(rel.alias("target"), line.alias("text"), "line_no"))


def write_json_lines(records: DataFrame, root: str, fields=RECORD_FIELDS) -> int:
    """Write one JSON Lines file per ``file_path`` (folders kept), lines in ``line_no`` order.

    Each (file_path, line_no) is written once; nulls are written as JSON null.
    Returns the number of files written.
    """
    return write_named_files(json_lines(records, fields), root, "target", "text", "line_no")
