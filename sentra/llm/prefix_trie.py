"""The trie of turns that conversations share from their start.

Conversations that branched off others are stored as a reference: so many turns
of a base conversation, then turns of their own. Their texts are never rebuilt.
Every turn is a number, and a sequence of turns has the fingerprint
``sum(turn[i] * r**i)`` modulo a prime. Fingerprints form a monoid: that of two
sequences in a row is ``left + r**len(left) * right``. So running sums over the
stored turns give the fingerprint of every prefix of every rebuilt conversation,
and equal prefixes meet by fingerprint.

Sums over subtrees need no walk through the trie. A node belongs to the smallest
conversation through it, so what a conversation owns is the end of its own path.
Summing along each path from its end, then over the conversations through a
node, counts every node below it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentra.llm.store import saved
from sentra.llm.turns import ordered_digests, turn_digest, turn_order

PRIME = 2**31 - 1
#: Four independent fingerprints, as products of two numbers below the prime fit a long.
BASES = (1103515245, 1566083941, 950706376, 742938285)
LANES = [f"f{i}" for i in range(len(BASES))]
NODE = ["depth", "high", "low"]
#: Ids within one range of this width are joined to one string before they are hashed.
ID_RANGE = 4096


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents from 0 to 2**32 - 1.

    Every hexadecimal digit of the exponent picks its factor from a table.
    """
    result = F.lit(1).cast("long")
    for shift in range(0, 32, 4):
        table = F.expr(f"array({', '.join(f'{pow(base, digit << shift, PRIME)}L' for digit in range(16))})")
        result = result * F.get(table, F.shiftright(exponent, shift).bitwiseAND(15).cast("int")) % PRIME
    return result


def _hex(digest: str, start: int, digits: int) -> Column:
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("long")


def _running(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Each turn's place in its own conversation, with the fingerprints of all turns
    up to it (``f``) and of those after the turns that its fork replaces (``own``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    light = turns.select("conv_id", "turn", role.alias("role"), turn_digest(role, text).alias("digest"),
                         F.length(text).cast("long").alias("chars")).where("conv_id is not null")
    path = Window.partitionBy("conv_id").orderBy(*turn_order())
    placed = light.join(forks.select("conv_id", "skipped"), "conv_id", "left").withColumn(
        "place", F.row_number().over(path).cast("long"))
    terms = [(_hex("digest", 8 * i + 1, 8) % PRIME) * _power(base, F.col("place")) % PRIME for i, base in enumerate(BASES)]
    placed = placed.withColumns(dict(zip(LANES, terms)))
    so_far = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = F.col("place") > F.coalesce("skipped", F.lit(0))
    return placed.select(
        "conv_id", "place", "chars", _hex("digest", 33, 15).alias("ref_a"), _hex("digest", 48, 15).alias("ref_b"),
        *[(F.sum(f).over(so_far) % PRIME).alias(f) for f in LANES],
        *[(F.sum(F.when(later, F.col(f)).otherwise(0)).over(so_far) % PRIME).alias(f"own_{f}") for f in LANES])


def _members(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for every conversation and depth: the node, its parent and its last turn."""
    lengths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.count("*").alias("length"))
    forks = forks.join(lengths, "conv_id", "left").join(
        lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length")), "base_id", "left")
    head = F.least("skipped", F.coalesce("base_length", F.lit(0)))
    own = F.greatest(F.coalesce("length", F.lit(0)) - F.col("skipped"), F.lit(0))
    forks = saved(forks.select("conv_id", "base_id", "skipped", head.alias("head"), (head + own).alias("total")), "forks")
    running = saved(_running(turns, forks), "turn-sums")

    last_turn = ["chars", "ref_a", "ref_b"]
    heads = forks.where("head > 0").join(running.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head")
    joints = heads.where("place = head").select("conv_id", *[F.col(f).alias(f"head_{f}") for f in LANES])
    rest = running.join(forks, "conv_id").where("place > skipped").join(joints, "conv_id", "left")
    # An own turn moves up by what the base lacks, so its power of r shrinks.
    moved = [(F.coalesce(f"head_{f}", F.lit(0)) + F.col(f"own_{f}") * _power(pow(base, -1, PRIME), F.col("skipped") - F.col("head")))
             % PRIME for f, base in zip(LANES, BASES)]
    paths = forks.select("conv_id", "total", F.lit(0).cast("long").alias("depth"),
                         *[F.lit(0).cast("long").alias(c) for c in (*last_turn, *LANES)]).unionByName(
        heads.select("conv_id", "total", F.col("place").alias("depth"), *last_turn, *LANES)).unionByName(
        rest.select("conv_id", "total", (F.col("place") - F.col("skipped") + F.col("head")).alias("depth"), *last_turn,
                    *[m.alias(f) for m, f in zip(moved, LANES)]))
    pair = [F.shiftleft(F.col(a), 31).bitwiseOR(F.col(b)) for a, b in (LANES[:2], LANES[2:])]
    up = Window.partitionBy("conv_id").orderBy("depth")
    return paths.select("conv_id", "total", "depth", *last_turn, pair[0].alias("high"), pair[1].alias("low")).withColumns(
        {"parent_high": F.lag("high").over(up), "parent_low": F.lag("low").over(up)})


def _nodes(members: DataFrame) -> DataFrame:
    """The nodes with their own figures.

    Members of a node must agree in the digest of their last turn and in the
    node above. If ever two different prefixes have one fingerprint, the job fails.
    """
    alike = F.lit(True)
    for name in ("ref_a", "ref_b", "parent_high", "parent_low"):
        alike &= F.min(name).eqNullSafe(F.max(name))
    clash = F.raise_error(F.lit("two different prefixes have the same fingerprint; choose other BASES")).cast("long")
    return members.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.max(F.col("total") > F.col("depth")).alias("goes_on"),
        F.when(alike, (F.count("*") - 1) * F.max("chars")).otherwise(clash).alias("saved"))


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are empty, null turns come first. ``forks`` names every conversation
    once, with ``base_id`` and ``skipped``: it takes that many first turns from its
    base (all, if fewer; none, if it is absent or null) and has its own turns after as
    many. Conversations that ``forks`` lacks are no part of the trie, but may be bases.

    Returns ``conv_id`` (the smallest conversation through the node), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes below, itself included, where no conversation goes on),
    ``saved_tokens`` (characters that storing each node below once saves) and
    ``ends_sha256`` (digest of the ids that end here, ascending, comma-joined).
    An empty table of forks gives no row.
    """
    members = saved(_members(turns, forks.select("conv_id", "base_id", F.col("skipped").cast("long").alias("skipped"))), "prefixes")
    nodes = saved(_nodes(members), "trie-nodes")

    owned = nodes.select(F.col("owner").alias("conv_id"), "depth", (~F.col("goes_on")).cast("long").alias("leaf"), "saved",
                         F.lit(1).alias("owns"))
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    to_end = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = members.join(owned, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, "parent_high", "parent_low", F.coalesce(F.lag("owns").over(down), F.lit(0)).alias("child"),
        F.coalesce(F.sum("leaf").over(to_end), F.lit(0)).alias("leaves"), F.coalesce(F.sum("saved").over(to_end), F.lit(0)).alias("saved"))
    trie = sums.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))

    ranges = members.where("depth = total").groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ends_sha256"))
    ends = ordered_digests(ranges, NODE, ["range"], ["ends_sha256"], ",")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("owner").alias("parent_conv_id"))
    return trie.join(ends, NODE, "left").join(parents, ["depth", "parent_high", "parent_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
