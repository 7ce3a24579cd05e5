"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.llm.store import saved


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row.n, row.x


def _hook(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Point neighbours at the least node around each node.

    With ``keep_smaller`` a node moves its smaller neighbours and itself, else
    its larger neighbours. The minimum is a partial aggregate and the join can
    be split, so a node with very many neighbours needs no large task.
    """
    if keep_smaller:
        ways = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        ways = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = ways.join(least, "u")
    if keep_smaller:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node that has an edge.

    ``edges`` has two columns of one ordered type, in any direction, repeats
    and self-links allowed; nulls are no nodes. Returns ``node`` and ``root``
    for every node but the roots themselves. Alternating large-star and
    small-star steps, a distributed union-find, end when an
    iteration changes no edge; every iteration is a table in the shared folder.
    """
    a, b = edges.columns
    stars = saved(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "edges")
    before = _fingerprint(stars)
    while before[0]:
        stars = saved(_hook(_hook(stars, keep_smaller=False), keep_smaller=True), "edges")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
