"""Operators over a saved evaluation set (vectors stored as printed text).

Columns: ``row_index, sentence, embedding_sentence, token_sentence, metadata,
rewrited_sentence, rewrited_sentence_embedding``; the vector columns are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.functions.vectors import (cls_pool, concat_pool, cosine_similarity,
                                      euclidean_distance, inner_product, manhattan_distance,
                                      mean_pool, parse_vector, wrapped_token_count)
from sentra.operators.retrieval import strip_trailing_cr


def parse_vector_text(eval_pairs: DataFrame) -> DataFrame:
    """Both vector columns as ``array<double>`` (null when malformed) and the wrapped count."""
    return eval_pairs.select(
        "row_index", "sentence",
        parse_vector(F.col("embedding_sentence")).alias("embedding"),
        parse_vector(F.col("rewrited_sentence_embedding")).alias("rewrited_embedding"),
        wrapped_token_count(F.col("rewrited_sentence_embedding")).alias("rewrited_tokens"))


def pair_measures(eval_pairs: DataFrame) -> DataFrame:
    """Four measures between each original vector and its paraphrase vector.

    Rows where either vector does not parse, or the widths differ, give no row.
    """
    a, b = F.col("embedding"), F.col("rewrited_embedding")
    return (parse_vector_text(eval_pairs)
            .filter(a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)))
            .select("row_index", "sentence",
                    cosine_similarity(a, b).alias("cosine"),
                    inner_product(a, b).alias("inner_product"),
                    euclidean_distance(a, b).alias("euclidean"),
                    manhattan_distance(a, b).alias("manhattan")))


def validate_eval_set(eval_pairs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per row: do both vectors parse, how many corpus rows hold its sentence, index repeats.

    Both counts are partial aggregates joined back on their key, so a sentence or
    an index held by many rows never lands in one window partition.
    """
    truth = (corpus.groupBy(F.col("sentence").alias("_truth"))
             .agg(F.count(F.lit(1)).alias("truth_rows")))
    repeats = (eval_pairs.groupBy("row_index")
               .agg(F.count(F.lit(1)).alias("index_repeats")))
    rows = eval_pairs.select(
        "*", strip_trailing_cr(F.col("sentence")).alias("_truth"),
        parse_vector(F.col("embedding_sentence")).isNotNull().alias("original_ok"),
        parse_vector(F.col("rewrited_sentence_embedding")).isNotNull().alias("probe_ok"))
    return (rows.join(truth, "_truth", "left").join(repeats, "row_index", "left")
            .withColumn("truth_rows", F.coalesce("truth_rows", F.lit(0)).cast("long"))
            .drop("_truth"))


def pool_token_vectors(matrices: DataFrame, tokens: str = "tokens",
                       mask: str = "mask") -> DataFrame:
    """Add ``mean_pool``, ``cls_pool`` and ``concat_pool`` of a token-vector matrix.

    Padding rows (mask 0) are ignored, so adding or removing them changes nothing.
    """
    t, m = F.col(tokens), F.col(mask)
    return matrices.select("*", mean_pool(t, m).alias("mean_pool"),
                           cls_pool(t, m).alias("cls_pool"), concat_pool(t, m).alias("concat_pool"))
