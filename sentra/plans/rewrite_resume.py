"""Resuming a paraphrasing job that was stopped.

A request is named by its sentence's key and its attempt. Every answer goes to a
journal, a folder of Parquet files, as soon as the task that asked for it ends:
a task makes one call to the service, and its file is moved into the folder at once
instead of at the end of the job. Before each round, the journal and the old request
log tell which sentences still need which attempt, so a new run asks for the rest only.
"""

from __future__ import annotations

import math
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.functions.templates import PROMPT_MARKER, PROMPT_TEMPLATE
from sentra.operators.rewrite import CALL_SENTENCES, _call
from sentra.operators.rewrite_log import MAX_ATTEMPTS, requests, sentence_key
from sentra.session import scratch_path
from sentra.sources.tables import materialize, write_table

JOURNAL = "run string, sentence_key string, sentence string, attempt int, rewrited_sentence string, usable boolean, error string"


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """All answers in the journal; a new journal is empty."""
    spark.createDataFrame([], JOURNAL).write.mode("append").parquet(path)
    return spark.read.schema(JOURNAL).parquet(path)


def request_states(sentences: DataFrame, answers: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Each distinct sentence with its ``next_attempt``, null if it is ``done`` or given up.

    ``answers`` has ``sentence_key``, ``attempt`` and ``usable``. A sentence is done if
    one of its attempts 1 to ``max_attempts`` gave a usable answer.
    """
    within = F.col("attempt").between(1, max_attempts)
    known = answers.groupBy("sentence_key").agg(F.max("attempt").alias("last"), F.coalesce(F.bool_or(F.col("usable") & within), F.lit(False)).alias("done"))
    states = sentences.select("sentence").where("sentence is not null").distinct().withColumn("sentence_key", sentence_key(F.col("sentence"))).join(
        known, "sentence_key", "left")
    done, following = F.coalesce("done", F.lit(False)), F.greatest(F.coalesce("last", F.lit(0)) + 1, F.lit(1))
    return states.select("sentence_key", "sentence", done.alias("done"), F.when(~done & (following <= max_attempts), following).alias("next_attempt"))


def _asked(client, run: str, template: str, marker: str):
    def ask(batches):
        for batch in batches:
            for attempt, rows in batch.groupby("next_attempt"):
                for start in range(0, len(rows), CALL_SENTENCES):
                    part = rows.iloc[start:start + CALL_SENTENCES]
                    texts = part["sentence"].tolist()
                    answers, errors = _call(client, texts, [template.replace(marker, t) for t in texts], int(attempt))
                    yield pd.DataFrame({
                        "run": run, "sentence_key": part["sentence_key"].tolist(), "sentence": texts, "attempt": int(attempt),
                        "rewrited_sentence": [a if e is None else None for a, e in zip(answers, errors)],
                        "usable": [e is None for e in errors], "error": errors})
    return ask


def resume_rewrites(spark: SparkSession, sentences: DataFrame, log: DataFrame, client, journal: str, rejects: str,
                    max_attempts: int = MAX_ATTEMPTS, template: str = PROMPT_TEMPLATE, marker: str = PROMPT_MARKER) -> DataFrame:
    """Ask ``client`` for what ``log`` and ``journal`` lack, and return the requests sent in this run.

    ``log`` is a request log from elsewhere; ``journal`` is the folder that this and
    earlier runs add their answers to. Sentences given up are written to ``rejects``.
    A call whose task dies before it ends may be sent again; no other call is.
    """
    run = uuid.uuid4().hex
    logged = requests(log).select("sentence_key", "attempt", "usable")
    for _ in range(max_attempts):
        answers = logged.union(read_journal(spark, journal).select("sentence_key", "attempt", "usable"))
        todo = materialize(request_states(sentences, answers, max_attempts).where("next_attempt is not null"), scratch_path(spark, "requests"))
        waiting = todo.count()
        if not waiting:
            break
        calls = todo.repartition(math.ceil(waiting / CALL_SENTENCES))
        # This version of the commit publishes every task's file when the task ends.
        calls.mapInPandas(_asked(client, run, template, marker), JOURNAL).write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(journal)
    answers = read_journal(spark, journal)
    states = request_states(sentences, logged.union(answers.select("sentence_key", "attempt", "usable")), max_attempts)
    write_table(states.where("not done").select("sentence_key", "sentence"), rejects)
    return answers.where(F.col("run") == run).select("sentence", "attempt", "rewrited_sentence")
