"""Live counts of paraphrase requests per model and request hour.

Requests are deduplicated by id with streaming state, then counted per hour of
``requested_at``; outcomes logged late update their hour's counts in a later
micro-batch (update mode). An optional watermark bounds the state when outcomes
later than that are not expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentra.operators.rewrite_log import usable
from sentra.streaming.sinks import batch_writer, read_latest_per_key

LOG_SCHEMA = ("request_id long, sentence_key string, attempt int, requested_at timestamp, "
              "logged_at timestamp, status string, rewrited_sentence string, model string, "
              "latency_ms int")


def start_rewrite_monitor(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          watermark: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    log = spark.readStream.schema(LOG_SCHEMA).parquet(landing)
    if watermark:
        log = log.withWatermark("requested_at", watermark)
        log = log.dropDuplicatesWithinWatermark(["request_id"])
    else:
        log = log.dropDuplicates(["request_id"])
    counts = (log.groupBy(F.window("requested_at", "1 hour").alias("w"), "model")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.sum(usable().cast("long")).alias("ok"))
              .select(F.col("w.start").alias("window_start"), "model", "requests", "ok"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    latest = read_latest_per_key(spark, table_path, ["window_start", "model"])
    return latest.select("window_start", "model", "requests", "ok",
                         (F.col("requests") - F.col("ok")).alias("failed"))
