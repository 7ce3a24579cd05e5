"""Jobs over raw multiple-choice records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.catalog import table
from sentra.operators import records as Q
from sentra.session import scratch_path
from sentra.sources.tables import read_table, write_table


def render_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined options phrase of every record."""
    return (Q.with_options_sentence(table(spark, data_dir, "qa_records"))
            .select(*Q.LINE_ID, "options_sentence"))


def render_qa_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence embedded for every record."""
    return Q.with_qa_sentence(table(spark, data_dir, "qa_records")).select(*Q.LINE_ID, "sentence")


def dedup_qa_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of copies with their sizes."""
    return Q.dedup_qa_records(table(spark, data_dir, "qa_records"))


def validate_qa_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine every record; both tables are written, the verdicts returned."""
    checked = Q.validate_qa_records(table(spark, data_dir, "qa_records"))
    base = scratch_path(spark, "qa-validation")
    write_table(checked, base + "/all")
    verdicts = read_table(spark, base + "/all")
    write_table(verdicts.filter("accepted").drop("accepted", "reason"), base + "/clean")
    write_table(verdicts.filter(~F.col("accepted")).drop("accepted"), base + "/quarantine")
    return verdicts.select(*Q.LINE_ID, "accepted", "reason")
