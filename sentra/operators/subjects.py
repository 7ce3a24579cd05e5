"""Subjects of questions, learned from the words of textbooks whose subject is known.

A naive Bayes model: a subject's weight for a word is the word's share of the
subject's text, with one occurrence added for every word. The weights are a table
of one row per word and subject, so labelling is a join and new questions can be
labelled without reading the textbooks again. Subjects are as few as the
catalogue's, so a word or question can hold a column or a short list of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.operators.keyword_search import counted_words, text_words
from sentra.session import scratch_path
from sentra.sources.tables import materialize

#: Log weights nearer than this tie; the first subject in code-point order wins.
TIE = 1e-6

WEIGHTS = "word string, subject string, log_weight double"


def learn_word_weights(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The log weight of every word for every subject, written as a table.

    ``lines`` has ``file_name`` and ``value``; repeated lines all count. Files
    without a subject in ``catalog`` teach nothing, and subjects without words drop out.
    """
    spark = lines.sparkSession
    known = catalog.where("subject is not null").select("file_name", "subject")
    words = lines.select("file_name", F.explode(text_words(F.col("value"))).alias("word")).groupBy("file_name", "word").count()
    counts = materialize(words.join(known, "file_name").groupBy("subject", "word").agg(F.sum("count").alias("n")),
                         scratch_path(spark, "subject-words"))
    totals = counts.groupBy("subject").agg(F.sum("n").alias("n")).orderBy("subject").collect()
    if not totals:
        return spark.createDataFrame([], WEIGHTS)
    vocabulary = counts.select("word").distinct().count()
    by_word = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("subject", "n"))).alias("seen"))
    subjects = F.array(*(F.struct(F.lit(t.subject).alias("subject"), F.lit(float(t.n + vocabulary)).alias("total")) for t in totals))
    every = by_word.select("word", "seen", F.explode(subjects).alias("s"))
    seen = F.coalesce(F.try_element_at("seen", F.col("s.subject")), F.lit(0))
    return materialize(every.select("word", "s.subject", F.log((seen + 1) / F.col("s.total")).alias("log_weight")),
                       scratch_path(spark, "subject-word-weights"))


def label_questions(questions: DataFrame, weights: DataFrame) -> DataFrame:
    """The likeliest subject of every distinct question and its probability.

    Null questions are left out; both results are null for a question without a known word.
    """
    asked = questions.select("question").where("question is not null").distinct().withColumn("id", F.md5("question"))
    subjects = [row.subject for row in weights.select("subject").distinct().orderBy("subject").collect()]
    if not subjects:
        return asked.select("question", F.lit(None).cast("string").alias("subject"), F.lit(None).cast("double").alias("probability"))
    columns = [f"subject_{i}" for i in range(len(subjects))]
    by_word = weights.groupBy("word").agg(
        *(F.sum(F.when(F.col("subject") == s, F.col("log_weight"))).alias(c) for s, c in zip(subjects, columns)))
    words = counted_words(asked.withColumn("n_words", F.size(text_words(F.col("question")))), "question", "id")
    # Words go to their question before they are added up: before that, a task has words of nearly all questions
    # and few of each, so its sums would fill memory and save little.
    scores = (words.join(by_word, "word").repartition("id").groupBy("id")
              .agg(*(F.sum(F.col("count") * F.col(c)).alias(c) for c in columns)))
    every = F.array(*(F.struct(F.lit(s).alias("subject"), F.col(c).alias("score")) for s, c in zip(subjects, columns)))
    rated = scores.select("id", F.filter(every, lambda s: s.score.isNotNull()).alias("all")).withColumn("top", F.array_max("all.score"))
    best = F.array_min(F.filter("all", lambda s: s.score >= F.col("top") - TIE))
    share = 1 / F.aggregate("all", F.lit(0.0), lambda total, s: total + F.exp(s.score - F.col("best.score")))
    labels = rated.withColumn("best", best).select("id", "best.subject", share.alias("probability"))
    return asked.join(labels, "id", "left").select("question", "subject", "probability")
