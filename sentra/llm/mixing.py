"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document's expected copies are
its source's target over its size, usually a fraction. Two documents of a
source meet and one passes words to the other, in a random direction that keeps
both expectations, until either takes whole copies; the other goes on. So the
words of a source stay equal to its target but for one last document.
Documents meet first within buckets, spread over the cluster; what a
bucket leaves over meets in a reduction tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentra.llm.store import saved
from sentra.llm.words import mix

#: Buckets of a source, and buckets (or nodes) that meet in a node of the tree.
BUCKETS, FAN_IN = 1024, 32


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, weigh ``weights`` in turn and divide ``share`` times all words. No
    target exceeds ``most`` times its source's words; the excess goes to the
    others by weight. Returns source, source_no, source_size and target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") - 1) % len(weights)))
    # In order of how soon a source fills up, each step gives the level at which
    # the rest would share what the filled ones leave; the highest level holds.
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(limit / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weighing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = totals.withColumn("level", left / weighing)
    target = F.least(limit, F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the documents of each node meet in order; rows come node by node.

    ``words`` is what a document takes beyond its whole copies. ``up`` tells
    whether that became another copy, and is null for the one left over.
    """
    held_row: pa.Table | None = None
    last_node, met = None, 0  # the node of the last row, and how many of its rows came before this batch
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held_row is not None:
            table = pa.concat_tables([held_row, table])
        if not table.num_rows:
            continue
        source, node, size, words, order = (table.column(c).to_numpy() for c in ("source_no", "node", "size", "words", "order"))
        same = np.append(False, (source[1:] == source[:-1]) & (node[1:] == node[:-1]))
        # A draw for every meeting, from the row that joins. Its place tells equal rows apart.
        index = np.arange(len(node)) - (held_row is not None)
        place = index - np.maximum.accumulate(np.where(same, index[0], index))
        first = np.logical_and.accumulate(np.append(True, same[1:]))
        if (source[0], node[0]) == last_node:
            place[first] += met
        last_node, met = (source[-1], node[-1]), int(place[-1]) + 1
        chance = (mix(order.view(np.uint64) ^ mix(place.astype(np.uint64))) >> np.uint64(11)).astype(np.float64) / 2.0 ** 53
        same = same.tolist()
        size, words, chance = size.tolist(), words.tolist(), chance.tolist()
        up: list[bool | None] = [None] * len(size)

        def settled(i: int) -> bool:
            if words[i] <= 1e-9 * size[i]:
                up[i] = False
            elif words[i] >= (1 - 1e-9) * size[i]:
                up[i] = True
            return up[i] is not None

        held = None
        for i in range(len(size)):
            if not same[i]:
                held = None
            if settled(i):
                continue
            if held is None:
                held = i
                continue
            gain = min(size[held] - words[held], words[i])
            loss = min(words[held], size[i] - words[i])
            move = gain if chance[i] * (gain + loss) < loss else -loss
            words[held] += move
            words[i] -= move
            open_ = [x for x in (held, i) if not settled(x)]
            held = open_[0] if open_ else None
        place = table.schema.get_field_index("words")
        table = table.set_column(place, "words", pa.array(words, pa.float64()))
        held_row = None if held is None else table.slice(held, 1)
        done = table.append_column("up", pa.array(up, pa.bool_()))
        if held is not None:
            done = pa.concat_tables([done.slice(0, held), done.slice(held + 1)])
        yield from done.combine_chunks().to_batches()
    if held_row is not None:
        yield from held_row.append_column("up", pa.nulls(1, pa.bool_())).to_batches()


def _met(rows: DataFrame) -> DataFrame:
    """Longest first: documents that meet are of like length, and a short one is left over."""
    rows = rows.repartition("source_no", "node").sortWithinPartitions("source_no", "node", F.desc("size"), "order")
    return rows.mapInArrow(_meet, rows.withColumn("up", F.lit(None).cast("boolean")).schema)


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, size: Column | None = None) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``source``, and ``text`` unless ``size`` gives its words. All its
    columns travel with it, so leave out texts that the result needn't hold. Returns ``row`` (all its columns as
    a struct), ``size`` in words, ``source_size``, ``target`` and ``copies``.
    No document is taken more than ``most`` times, rounded up. The outcome
    depends on the rows alone, not on how they are spread over tasks. Texts
    without words take what their source takes whole of every document. Repeated rows
    are documents of their own; a null source is a source.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), (word_count(F.col("text")) if size is None else size).alias("size"),
                       F.xxhash64(*docs.columns).alias("order"))
    targets = saved(source_targets(rows.select(F.col("of").alias("source"), "size"), weights, share, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.join(targets, F.col("of").eqNullSafe(F.col("source"))).withColumns(
        {"whole": F.floor(rate).cast("int"), "words": (rate - F.floor(rate)) * F.col("size"),
         "node": F.pmod("order", F.lit(BUCKETS)).cast("int")})
    columns = ["row", "size", "source_size", "target", "whole", "source_no", "node", "order", "words"]
    leaves = saved(_met(rows.select(columns)), "mix-leaves")

    left = leaves.where("up is null").select("source_no", F.col("node").alias("leaf"), "node", "order", "size", "words")
    decided = None
    nodes = BUCKETS
    while nodes > 1:
        nodes //= FAN_IN
        left = left.withColumns({"node": F.floor(F.col("node") / FAN_IN).cast("int"), "order": F.xxhash64("order")})
        level = saved(_met(left), "mix-nodes")
        ready = level.where("up is not null").select("source_no", "leaf", "up")
        decided = ready if decided is None else decided.union(ready)
        left = level.where("up is null").drop("up")
    # The last document of a source is taken as often as its share says.
    chance = F.shiftrightunsigned(F.xxhash64("order"), 11) / F.lit(2.0 ** 53)
    decided = decided.union(left.select("source_no", "leaf", chance * F.col("size") < F.col("words")))
    last = leaves.where("up is null").drop("up").join(
        decided.withColumnRenamed("leaf", "node"), ["source_no", "node"])
    columns = ["row", "size", "source_size", "target", (F.col("whole") + F.col("up").cast("int")).alias("copies")]
    return leaves.where("up is not null").select(columns).union(last.select(columns))


def mixed(docs: DataFrame, weights: list[float], share: float, most: float = 2.0) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged.

    Sizes and hashes of the rows decide; the texts join only those that are taken.
    """
    key = F.xxhash64(*docs.columns)
    taken = mix_sources(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")), weights, share, most, F.col("size"))
    copies = taken.groupBy(F.col("row.key").alias("key")).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    found = docs.select(F.struct("*").alias("row"), key.alias("key")).join(copies, "key")
    alike = found.where("rows > 1").dropDuplicates(["key"])
    return found.where("rows = 1").union(alike).select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def source_mix(spark, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 3, 1, 2 in turn and half as many words again are wanted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes, [3, 1, 2], share=1.5, size=F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
