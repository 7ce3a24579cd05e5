"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, so that equal texts are neighbours,
then by a hash of the row. Shard boundaries are found by counting the exact
bytes between evenly spaced probe keys on all partitions, and probing again
inside the gaps that hold a boundary, until every boundary is near enough to
its share of the bytes. Only then do the rows move, once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentra.llm.store import free_name, saved

#: Bits of the key that one round of probes resolves, and bits of a key part.
PROBE_BITS, KEY_BITS = 9, 63
#: Every row costs this much beyond its text.
ROW_BYTES = 16
#: Rows that are numbered together within a shard, about.
PIECE_ROWS = 20_000


def row_bytes(text: Column) -> Column:
    """Bytes of a row: its text in UTF-8 (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _key(*columns) -> Column:
    return F.xxhash64(*columns).bitwiseAND((1 << KEY_BITS) - 1)


def _refine(keys: DataFrame, part: str, goals: dict[int, float], slack: float) -> dict[int, tuple[int, float, bool]]:
    """For each goal the key below which about that many bytes lie.

    Returns the key, the bytes below it, and whether one single key holds more
    than can be placed on one side.
    """
    gaps = {goal: (0, 0.0) for goal in goals}  # a gap's number at the current width, the bytes below it
    shift, found = KEY_BITS, {}
    while gaps:
        narrow = max(0, shift - PROBE_BITS)
        wide = F.shiftright(part, shift) if shift < KEY_BITS else F.lit(0).cast("long")
        counts: dict[int, list] = {}
        inside = keys.where(wide.isin(sorted({gap for gap, _ in gaps.values()})))
        for row in inside.groupBy(F.shiftright(part, narrow).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), F.min(part).alias("first"), F.max(part).alias("last")).collect():
            counts.setdefault(row.cell >> (shift - narrow), []).append(row)
        unsettled = {}
        for goal, (gap, below) in gaps.items():
            cells = sorted(counts.get(gap, []), key=lambda row: row.cell)
            for row in cells:
                if below + row.bytes >= goals[goal] or row is cells[-1]:
                    break
                below += row.bytes
            under, over = goals[goal] - below, below + row.bytes - goals[goal]
            if min(under, over) <= slack:
                found[goal] = (row.first, below, False) if under <= over else (row.last + 1, below + row.bytes, False)
            elif row.first == row.last:
                found[goal] = (row.first, below, True)
            else:
                unsettled[goal] = (row.cell, below)
        gaps, shift = unsettled, narrow
    return found


def boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The first key (``text``, ``row``) of every shard but the first.

    ``keys`` has ``text``, ``row`` and ``bytes``. A boundary is off by at most
    ``tolerance`` of a shard, or by half of the row that lies across it. Equal texts
    stay together unless that would exceed the tolerance.
    """
    total = keys.agg(F.sum("bytes")).first()[0]
    if not total:
        return []
    slack = tolerance * total / shards
    goals = {k: k * total / shards for k in range(1, shards)}
    found = _refine(keys, "text", goals, slack)
    result = {goal: (key, 0) for goal, (key, _, split) in found.items() if not split}
    heavy: dict[int, dict[int, float]] = {}
    for goal, (key, below, split) in found.items():
        if split:
            heavy.setdefault(key, {})[goal] = goals[goal] - below
    for text, inner in heavy.items():
        same = keys.where(F.col("text") == text)
        for goal, (key, below, split) in _refine(same, "row", inner, slack).items():
            if split:  # one row, or exact repeats of it: take the nearer side
                weight = same.where(F.col("row") == key).agg(F.sum("bytes")).first()[0]
                key += int(inner[goal] - below > weight / 2)
            result[goal] = (text, key)
    return [result[k] for k in sorted(result)]


def _shard(text: Column, row: Column, limits: list[tuple[int, int]], first: int = 0) -> Column:
    """The number of boundaries at or below a key, by binary search."""
    if not limits:
        return F.lit(first)
    middle = len(limits) // 2
    above = (text > limits[middle][0]) | ((text == limits[middle][0]) & (row >= limits[middle][1]))
    return F.when(above, _shard(text, row, limits[middle + 1:], first + middle + 1)).otherwise(
        _shard(text, row, limits[:middle], first))


def shard_rows(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards differ in bytes by ``tolerance`` at most, unless single rows are
    larger than that. Null texts count as empty. With few rows some shards stay
    empty. Existing columns of the new names are kept; the new ones then get an
    underscore.
    """
    text, row = _key("text"), _key(*docs.columns)
    keys = saved(docs.select(text.alias("text"), row.alias("row"), row_bytes(F.col("text")).alias("bytes")), "shard-keys")
    limits = boundaries(keys, shards, tolerance)
    pieces = max(8, math.ceil(keys.count() / shards / PIECE_ROWS))
    shard = _shard(F.col("text"), F.col("row"), limits)
    # Rows are numbered in pieces of a shard; a piece starts where the one before ends.
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy(shard.alias("shard"), F.pmod("row", F.lit(pieces)).alias("piece")).count()
    starts = sizes.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    names = [free_name(docs, name) for name in ("shard", "slot")]
    moved = docs.select(F.struct("*").alias("doc"), text.alias("text"), row.alias("row")).select(
        "doc", "text", "row", shard.alias("shard"), F.pmod("row", F.lit(pieces)).alias("piece"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("text", "row")) - 1
    return moved.withColumn("place", place).join(starts, ["shard", "piece"]).select(
        "doc.*", F.col("shard").alias(names[0]), (F.col("start") + F.col("place")).alias(names[1]))


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shard_rows(docs, shards=40).select(
        "doc_id", row_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
