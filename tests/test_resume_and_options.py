"""Stopped paraphrasing jobs, table-format options and sampling on digests."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage
from sentra.operators.sampling import row_draws, rows_drawn, sample_capped, sample_fraction
from sentra.plans.rewrite_resume import resume_rewrites
from sentra.sources.tables import read_table, write_table

LOG = "request_id long, sentence_key string, attempt int, status string, rewrited_sentence string"


class Service:
    """A made-up paraphrasing service that notes each request, and may die at one sentence."""

    def __init__(self, notes: str, dies_at: str | None = None):
        self.notes, self.dies_at = notes, dies_at

    def rewrite(self, sentences, prompts, attempt):
        if self.dies_at in sentences:
            time.sleep(6)  # until other tasks have ended
            raise KeyboardInterrupt
        with open(self.notes, "a") as notes:
            notes.writelines(f"{s}:{attempt}\n" for s in sentences)
        return [None if s.endswith("bad") or (s.endswith("slow") and attempt < 3) else f"new {s}" for s in sentences]


class Noted(WriterCommitMessage):
    pass


class NotingSource(DataSource):
    """A table format that writes down the options it was given, and reads them back."""

    @classmethod
    def name(cls):
        return "noting"

    def schema(self):
        return "said string"

    def writer(self, schema, overwrite):
        path, said = self.options["path"], json.dumps({**dict(self.options), "overwrite": overwrite})

        class Writer(DataSourceWriter):
            def write(self, rows):
                list(rows)
                return Noted()

            def commit(self, messages):
                with open(path, "w") as file:
                    file.write(said)

        return Writer()

    def reader(self, schema):
        path, said = self.options["path"], dict(self.options)

        class Reader(DataSourceReader):
            def read(self, partition):
                yield (open(path).read(),)
                yield (json.dumps(said),)

        return Reader()


def test_table_options_reach_the_format(spark, tmp_path):
    spark.dataSource.register(NotingSource)
    path = str(tmp_path / "table")
    write_table(spark.range(3), path, "noting", options={"hoodie.table.name": "corpus", "mergeSchema": "true"})
    written, read = (json.loads(r.said) for r in read_table(spark, path, "noting", {"versionAsOf": "3"}).collect())
    assert written["overwrite"] is True and written["hoodie.table.name"] == "corpus"
    assert read["versionasof" if "versionasof" in read else "versionAsOf"] == "3"


def test_sample_takes_repeated_rows_one_by_one(spark):
    df = spark.range(2000).select(F.col("id") % 500 + 0, F.lit("text")).toDF("k", "t").union(
        spark.range(30_000).select(F.lit(-1).cast("long"), F.lit("common")))
    kept = {r.k: r["count"] for r in sample_fraction(df, 0.25, 3).groupBy("k").count().collect()}
    assert 7100 < kept.pop(-1) < 7900 and 400 < sum(kept.values()) < 600 and max(kept.values()) <= 4
    draws = sorted(r._draw for r in row_draws(df, 3).collect())
    assert len(draws) == df.count() and len(set(draws)) == len(draws)
    assert sample_capped(df, 0.25, 3, 100).count() == 100
    plan = row_draws(df, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and rows_drawn(df, row_draws(df, 3)).count() == df.count()
