"""Conversation turns in a fixed order, and digests of texts too long to hold."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def turn_digest(role: Column, text: Column) -> Column:
    """SHA-256 of one turn in hex; the role's length keeps role and text apart."""
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)


def turn_order() -> list[Column]:
    """The order of a conversation's rows: by turn, null first; rows of one turn by role and ``digest``."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def ordered_digests(rows: DataFrame, key: list[str], order: list[str], texts: list[str], separator: str = "") -> DataFrame:
    """SHA-256 in hex, per key, of each text column's values joined in order.

    Null texts are left out, without a separator. Rows stream through the task
    that has their key, so a key may have any number of them.
    """
    fields = [rows.schema[name] for name in key] + [StructField(name, StringType()) for name in texts]
    between = separator.encode()

    def run(batches):
        current, hashes, begun, done = None, [], [], []

        def finished():
            return (*current, *(h.hexdigest() for h in hashes))

        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            for row in zip(*columns):
                if row[:len(key)] != current:
                    if current is not None:
                        done.append(finished())
                    current = row[:len(key)]
                    hashes, begun = [hashlib.sha256() for _ in texts], [False] * len(texts)
                for i, text in enumerate(row[len(key):]):
                    if text is not None:
                        hashes[i].update(between + text.encode() if begun[i] else text.encode())
                        begun[i] = True
            yield _batch(done, batch.schema)
            done = []
        if current is not None:
            yield _batch([finished()], batch.schema)

    ready = rows.repartition(*key).sortWithinPartitions(*key, *order).select(*key, *texts)
    return ready.mapInArrow(run, StructType(fields))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names=schema.names)
