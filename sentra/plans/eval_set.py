"""Building the paraphrase ground truth: sample, rewrite in rounds, top up, embed.

Rounds run from the driver, but each round's work is a distributed job whose
results are written to a table before the next round reads them, so model calls
are never repeated by recomputation and every round is visible afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.functions.vectors import vector_text
from sentra.operators.corpus import CORPUS_COLUMNS
from sentra.operators.embed import with_embedding
from sentra.operators.rewrite import rewrite_with_retries
from sentra.operators.rewrite_log import MAX_ATTEMPTS
from sentra.operators.sampling import distinct_by, uniform
from sentra.sources.tables import read_table, write_table

TARGET = 1000
MAX_ROUNDS = 10


def rewrite_rounds(spark: SparkSession, first: DataFrame, pool: DataFrame, client, work_path: str,
                   target: int = TARGET, max_attempts: int = MAX_ATTEMPTS,
                   max_rounds: int = MAX_ROUNDS, seed: int = 11,
                   tasks: int = 8) -> tuple[DataFrame, DataFrame]:
    """Paraphrase ``first``'s sentences, then top up from untried ``pool`` sentences.

    Each later round tries as many untried distinct sentences as successes are
    missing. Stops at ``target`` successes, an empty pool or ``max_rounds``.
    Returns (successes, rejects) read back from the written tables.
    """
    rounds_path = f"{work_path.rstrip('/')}/rounds"
    batch = first.select("sentence").distinct()
    successes = 0
    for rnd in range(1, max_rounds + 1):
        result = rewrite_with_retries(batch, client, max_attempts, tasks=tasks).withColumn("round", F.lit(rnd))
        write_table(result, f"{rounds_path}/round={rnd}", mode="overwrite")
        done = read_table(spark, rounds_path)
        successes = done.filter("ok").count()
        missing = target - successes
        if missing <= 0:
            break
        untried = (pool.select("sentence").distinct()
                   .join(done.select("sentence"), "sentence", "left_anti"))
        batch = untried.orderBy(uniform(F.lit(seed), F.col("sentence")), "sentence").limit(missing)
        if batch.count() == 0:
            break
    done = read_table(spark, rounds_path)
    write_table(done.filter(~F.col("ok")).select("sentence", "attempts", "error", "round"),
                f"{work_path.rstrip('/')}/rejects")
    rejects = read_table(spark, f"{work_path.rstrip('/')}/rejects")
    return done.filter("ok").select("sentence", "rewrited_sentence", "attempts", "round"), rejects


def build_eval_set(spark: SparkSession, first: DataFrame, pool: DataFrame, client, encoder,
                   work_path: str) -> DataFrame:
    """Paraphrase a sample, top it up from ``pool`` and embed both sides of every pair.

    ``first`` has the sampled sentences, ``pool`` the corpus rows to draw more from.
    """
    successes, _ = rewrite_rounds(spark, first, pool, client, work_path)
    rows = distinct_by(pool.select(*CORPUS_COLUMNS), "sentence", 11)
    return assemble_eval_set(successes, rows, encoder)


def assemble_eval_set(successes: DataFrame, corpus_rows: DataFrame, encoder) -> DataFrame:
    """The evaluation set: each paraphrased corpus row with both vectors as text.

    ``corpus_rows`` supplies one row per sentence (its tokens and provenance).
    Both texts are embedded with ``encoder``, so that their vectors compare.
    ``row_index`` is a content hash, so it is unique and stable across reruns.
    """
    embedded = with_embedding(successes, "rewrited_sentence", encoder, "rewrite_vector",
                              "rewrited_tokens")
    embedded = with_embedding(embedded, "sentence", encoder, "embedding_sentence", "_tokens")
    return (embedded.join(corpus_rows.drop("embedding_sentence"), "sentence")
            .select(F.abs(F.xxhash64("sentence")).alias("row_index"), "sentence",
                    vector_text(F.col("embedding_sentence")).alias("embedding_sentence"),
                    "token_sentence", "metadata", "rewrited_sentence",
                    vector_text(F.col("rewrite_vector")).alias("rewrited_sentence_embedding"),
                    "rewrited_tokens", "attempts", "round"))
