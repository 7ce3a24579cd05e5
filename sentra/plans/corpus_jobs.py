"""Jobs over the embedded corpus and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentra.catalog import table
from sentra.functions.templates import render_prompt as prompt_text
from sentra.operators import corpus as C
from sentra.operators import sampling as S
from sentra.operators import similarity as SIM
from sentra.operators import topics as T
from sentra.operators.rewrite_log import sentence_key
from sentra.session import scratch_path
from sentra.sources.tables import read_table, write_table


def filter_token_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with 200 < tokens < 512."""
    return C.filter_token_band(table(spark, data_dir, "corpus_vectors"))


def filter_sources_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows from English catalog textbooks, by exact file name."""
    return C.filter_sources_by_catalog(table(spark, data_dir, "corpus_vectors"),
                                       table(spark, data_dir, "book_catalog"))


def corpus_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size per source file."""
    return C.corpus_counts_by_file(table(spark, data_dir, "corpus_vectors"))


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences held by more than one corpus row."""
    return C.repeated_sentences(table(spark, data_dir, "corpus_vectors"))


def token_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate token-count percentiles per source file."""
    return C.token_count_quantiles(table(spark, data_dir, "corpus_vectors"))


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paraphrase prompt of every distinct corpus sentence."""
    sentences = table(spark, data_dir, "corpus_vectors").select("sentence").distinct()
    return sentences.select("sentence", prompt_text(F.col("sentence")).alias("prompt"))


def validate_corpus_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose vector or token count cannot come from the encoder.

    Writes the clean corpus and the quarantine; returns the quarantined rows.
    """
    checked = C.validate_corpus_vectors(table(spark, data_dir, "corpus_vectors"), width=64)
    base = scratch_path(spark, "corpus-validation")
    write_table(checked, base + "/all")
    verdicts = read_table(spark, base + "/all")
    write_table(verdicts.filter(F.col("reason").isNull()).select(*C.CORPUS_COLUMNS),
                base + "/clean")
    write_table(verdicts.filter(F.col("reason").isNotNull()), base + "/quarantine")
    return (read_table(spark, base + "/quarantine")
            .select("sentence", "metadata", "width", "reason"))


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 123456789
SAMPLE_CAP = 1000
TOP_UP_SEED = 11


def eval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows eligible for paraphrasing: English catalog files, token band."""
    return C.filter_token_band(C.filter_sources_by_catalog(
        table(spark, data_dir, "corpus_vectors"), table(spark, data_dir, "book_catalog")))


def sample_corpus_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible tenth of the corpus rows."""
    corpus = table(spark, data_dir, "corpus_vectors").select(*C.CORPUS_COLUMNS)
    return S.sample_fraction(corpus, SAMPLE_FRACTION, SAMPLE_SEED)


def sample_eval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of the candidates, at most 1000 rows."""
    return S.sample_capped(eval_candidates(spark, data_dir).select(*C.CORPUS_COLUMNS),
                           SAMPLE_FRACTION, SAMPLE_SEED, SAMPLE_CAP)


def top_up_sample(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Up to ``n`` candidates never sent for paraphrasing, one per sentence."""
    return S.draw_untried(eval_candidates(spark, data_dir).select(*C.CORPUS_COLUMNS),
                          table(spark, data_dir, "rewrite_attempts"), n, TOP_UP_SEED,
                          sentence_key)


def similar_corpus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact near-duplicate pairs (cosine >= 0.97) among 64-wide corpus vectors."""
    return SIM.similar_pairs(table(spark, data_dir, "corpus_vectors"), 0.97, 64)


def approx_similar_corpus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate pairs found through SimHash bands; every returned cosine is exact."""
    return SIM.approx_similar_pairs(table(spark, data_dir, "corpus_vectors"), 0.97, 64)


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row with its topic, one of twenty; the topics' centres are written as a table."""
    corpus = table(spark, data_dir, "corpus_vectors").select("sentence", "metadata", "embedding_sentence")
    dividing, means = T.fit_topics(corpus, k=20)
    if len(means):
        write_table(spark.createDataFrame([(i, centre.tolist()) for i, centre in enumerate(means)], "topic int, centre array<double>"),
                    scratch_path(spark, "topic-centres"))
    return T.with_topics(corpus, dividing, means)
