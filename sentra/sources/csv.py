"""Evaluation sets as CSV: header, index first, vectors as printed text.

Text is quoted and quotes are doubled (RFC 4180); line breaks and carriage
returns inside values survive because such fields are quoted and the reader runs
in multi-line mode. Null is written as the marker \\N and the empty string as "",
so each reads back as itself; text that looks like the marker gets one more backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from sentra.functions.vectors import parse_vector, vector_text

# Marker for null fields, so that an empty string and a null stay apart.
NULL_MARKER = "\\N"
_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _guarded(field: StructField) -> Column:
    column = F.col(field.name)
    if not isinstance(field.dataType, StringType):
        return column
    return F.regexp_replace(column, r"^(\\+N)$", r"\\$1").alias(field.name)


def _unguarded(field: StructField) -> Column:
    column = F.col(field.name)
    if not isinstance(field.dataType, StringType):
        return column
    return F.regexp_replace(column, r"^\\(\\+N)$", "$1").alias(field.name)


def write_vector_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV; array columns become '[a, b, ...]' text."""
    cols = [vector_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType)
            else _guarded(f) for f in df.schema.fields]
    df.select(*cols).write.mode(mode).options(**_OPTIONS).csv(path)


def read_vector_csv(spark: SparkSession, path: str, schema: str,
                    vector_columns: list[str]) -> DataFrame:
    """Read such CSV with a declared schema (text for vectors) and parse the vectors."""
    df = (spark.read.options(**_OPTIONS).option("multiLine", "true")
          .option("mode", "FAILFAST").schema(schema).csv(path))
    return df.select(*[parse_vector(F.col(f.name)).alias(f.name) if f.name in vector_columns
                       else _unguarded(f) for f in df.schema.fields])
