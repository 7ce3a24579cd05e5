"""Operators over an embedded corpus: ``sentence, embedding_sentence, token_sentence, metadata``.

The corpus has no key; repeated rows are real rows and every operator keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.functions.templates import file_name_from_metadata

CORPUS_COLUMNS = ["sentence", "embedding_sentence", "token_sentence", "metadata"]
# Encoder limit on tokens per text, special tokens included.
MAX_TOKENS = 512


def with_file_name(corpus: DataFrame) -> DataFrame:
    """Add ``file_name``, parsed from the provenance text."""
    return corpus.withColumn("file_name", file_name_from_metadata(F.col("metadata")))


def filter_token_band(corpus: DataFrame, lo: int = 200, hi: int = MAX_TOKENS,
                      column: str = "token_sentence") -> DataFrame:
    """Rows with ``lo < tokens < hi``; both bounds strict, so truncated rows are out."""
    return corpus.filter((F.col(column) > lo) & (F.col(column) < hi))


def english_catalog_files(catalog: DataFrame) -> DataFrame:
    """File names of catalog rows whose language means English.

    Accepted spellings, after trimming and lower-casing: 'en', 'english', 'en-*'.
    """
    lang = F.lower(F.trim(F.col("language")))
    english = (lang == "en") | (lang == "english") | lang.startswith("en-")
    return catalog.filter(english).select("file_name").distinct()


def filter_sources_by_catalog(corpus: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose provenance file name equals an English catalog file name exactly.

    An equi semi-join rather than substring tests, so 'ClinicalPathology_Orn.txt'
    never matches 'Pathology_Orn.txt'. The catalog side is small; adaptive execution
    broadcasts it after measuring it.
    """
    names = english_catalog_files(catalog).withColumnRenamed("file_name", "_file_name")
    return (corpus.withColumn("_file_name", file_name_from_metadata(F.col("metadata")))
            .join(names, "_file_name", "left_semi")
            .drop("_file_name"))


def corpus_counts_by_file(corpus: DataFrame, lo: int = 200, hi: int = MAX_TOKENS) -> DataFrame:
    """Per file name: rows, distinct sentences, rows in the token band, rows at the limit."""
    tokens = F.col("token_sentence")
    return (with_file_name(corpus).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("sentence").alias("sentences"),
                 F.count_if((tokens > lo) & (tokens < hi)).alias("in_band"),
                 F.count_if(tokens == hi).alias("at_limit")))


def repeated_sentences(corpus: DataFrame) -> DataFrame:
    """Sentences held by two or more rows, with their files and distinct vectors.

    Per-sentence row counts are combined map-side; distinct files and vectors are
    counted from (sentence, file) and (sentence, vector) pairs that were deduplicated
    the same way, so a sentence repeated in a third of the rows stays cheap.
    """
    named = with_file_name(corpus)
    rows = named.groupBy("sentence").agg(F.count(F.lit(1)).alias("rows")).filter("rows >= 2")
    files = (named.select("sentence", "file_name").distinct()
             .groupBy("sentence").agg(F.count("file_name").alias("files")))
    vectors = (named.select("sentence", "embedding_sentence").distinct()
               .groupBy("sentence").agg(F.count(F.lit(1)).alias("vectors")))
    return (rows.join(files, "sentence", "left").join(vectors, "sentence", "left")
            .select("sentence", "rows", F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("vectors", F.lit(0)).alias("vectors")))


def token_count_quantiles(corpus: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of token counts per file name.

    Greenwald-Khanna sketches merge map-side; with ``accuracy`` 10,000 the rank
    error is at most 0.01% of a file's rows. Each answer is a value of the file.
    """
    q = F.percentile_approx("token_sentence", [0.5, 0.9, 0.99], accuracy)
    return (with_file_name(corpus).groupBy("file_name").agg(q.alias("_q"))
            .select("file_name", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def vector_rejection_reason(width: int, max_tokens: int = MAX_TOKENS):
    vec, tokens = F.col("embedding_sentence"), F.col("token_sentence")
    bad_element = F.exists(vec, lambda x: x.isNull() | F.isnan(x))
    return (F.when(F.size(vec) != width, F.lit("width"))
            .when(bad_element, F.lit("element"))
            .when((tokens < 2) | (tokens > max_tokens), F.lit("tokens")))


def validate_corpus_vectors(corpus: DataFrame, width: int = 64,
                            max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Every corpus row with ``width`` (its vector length) and ``reason`` (null if it passes)."""
    return (corpus.withColumn("reason", vector_rejection_reason(width, max_tokens))
            .withColumn("width", F.size("embedding_sentence")))
