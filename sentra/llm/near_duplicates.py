"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets form one
class; one member of each class enters the join. Every tree sends a class down
nodes named by selected minwise tokens: a node picks its own token positions
(1 / similarity of them on average), and classes that agree on a token meet
again in the child. Small nodes are compared exhaustively on minwise
signatures, and the most similar partners become candidate links. Independent
trees raise the recall. Every link is confirmed on the full shingle sets before
a distributed union-find joins the classes. Nodes that still hold several groups are then
settled inside their tasks: every pair of classes from different groups that looks
similar is compared on the full sets, and only links that join two groups leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentra.llm.components import connected_components
from sentra.llm.store import saved
from sentra.llm.words import mix, sequence_hashes, word_hashes

#: Minwise tokens in a signature, 16 bits of each; the longer signature is for
#: links between groups, and tells similarities twice as sharply.
POSITIONS, MANY_POSITIONS = 64, 256
#: Independent trees; a pair at 0.8 survives one tree two levels deep with
#: about 0.7, so eight trees miss fewer than one such pair in ten thousand.
TREES = 8
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 128
#: Nodes up to this size are split inside one task, larger ones by another shuffle.
TASK_NODE = 4096
#: Splits after which a node holds close copies and is cut into blocks instead.
MAX_DEPTH = 6
#: Standard deviations below the wanted similarity at which the share of equal
#: signature positions rules a pair out; of pairs at 0.8 this misses one in 3000.
MARGIN = 3.5

_MULTIPLIERS = mix(np.arange(1, MANY_POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def _signature(shingles: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """The size of a set in two places, then 16 bits of each minwise token."""
    least = np.full(positions, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[None, start:start + 4096] * _MULTIPLIERS[:positions, None]
        np.minimum(least, values.min(axis=1), out=least)
    size = np.array([len(shingles)], dtype=np.uint32).view(np.uint16)
    return np.concatenate([size, (least >> np.uint64(48)).astype(np.uint16)])


def _profiles(width: int):
    """Per text: the size of its shingle set, 128 bits that name the set, a signature."""
    salt = np.uint64(0xA0761D6478BD642F)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, splits = word_hashes(batch.column("text"))
            sizes, names, signatures = [], [], []
            for begin, end in zip(splits[:-1], splits[1:]):
                shingles = np.unique(sequence_hashes(words[begin:end], width))
                sizes.append(len(shingles))
                if not len(shingles):
                    names.append(None)
                    signatures.append(None)
                    continue
                name = np.array([mix(shingles).sum(), mix(shingles ^ salt).sum()], dtype=np.uint64)
                names.append(name.tobytes())
                signatures.append(_signature(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "class", "signature"])

    return run


def _branches(path: np.ndarray, share: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """The token positions that nodes select, ``1 / share`` of them on average."""
    chance = np.uint64(int((1 / share - 1) * 65536))
    first = path % np.uint64(POSITIONS)
    second = (path >> np.uint64(8)) % np.uint64(POSITIONS)
    return [(np.ones(len(path), dtype=bool), first),
            (((path >> np.uint64(20)) % np.uint64(65536) < chance) & (second != first), second)]


def _child(path: np.ndarray, position: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(path ^ mix(position * np.uint64(65536) + token.astype(np.uint64) + np.uint64(1)))


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and minwise tokens of signatures."""
    both = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), -1)
    return np.ascontiguousarray(both[:, :2]).view(np.uint32)[:, 0].astype(np.int64), both[:, 2:]


def _alike(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, share: float) -> np.ndarray:
    """Equal positions of each pair, and -1 where it cannot be similar enough."""
    positions = signatures.shape[1]
    least = positions * share - MARGIN * np.sqrt(positions * share * (1 - share))
    fits = np.minimum(sizes[a], sizes[b]) >= share * np.maximum(sizes[a], sizes[b])
    equal = np.full(len(a), -1)
    equal[fits] = (signatures[a[fits]] == signatures[b[fits]]).sum(axis=1)
    return np.where(equal >= least, equal, -1)


def _descend(share: float, from_root: bool):
    """Rows of the child nodes: of every tree's root, or of the nodes in ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, signatures = _matrix(batch.column("signature"))
            if from_root:
                paths = [np.full(batch.num_rows, mix(np.array([tree + 1], dtype=np.uint64))[0]) for tree in range(TREES)]
            else:
                paths = [batch.column("path").to_numpy().view(np.uint64)]
            for path in paths:
                for chosen, position in _branches(path, share):
                    rows = np.flatnonzero(chosen)
                    child = _child(path[rows], position[rows], signatures[rows, position[rows].astype(np.int64)])
                    part = batch.select(["class", "signature"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), *part.columns],
                                                     names=["path", "class", "signature"])

    return run


def _leaves(path: int, rows: np.ndarray, signatures: np.ndarray, share: float) -> Iterator[np.ndarray]:
    """Split one node's rows by further tokens until every part is small.

    Close copies, which no token tells apart, are cut into blocks around the first of them.
    """
    open_nodes = [(np.array([path], dtype=np.uint64), rows, 0)]
    while open_nodes:
        path, rows, depth = open_nodes.pop()
        if len(rows) <= SMALL_NODE:
            yield rows
        elif depth == MAX_DEPTH:
            for start in range(1, len(rows), SMALL_NODE - 1):
                yield np.append(rows[:1], rows[start:start + SMALL_NODE - 1])
        else:
            for chosen, position in _branches(path, share):
                if not chosen[0]:
                    continue
                tokens = signatures[rows, int(position[0])]
                order = np.argsort(tokens, kind="stable")
                cuts = np.flatnonzero(np.diff(tokens[order])) + 1
                for part in np.split(order, cuts):
                    if len(part) > 1:
                        part = np.sort(part)
                        child = _child(path, position, tokens[part[:1]])
                        open_nodes.append((child, rows[part], depth + 1))


def _partners(node: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, share: float) -> np.ndarray:
    """Candidate links of rows that lie node by node.

    Each row is linked to its most similar predecessor in the node and to its
    most similar partner on either side, so the links grow with the rows.
    """
    before, before_share = np.full(len(node), -1), np.zeros(len(node), dtype=np.int64)
    other, other_share = before.copy(), before_share.copy()
    for gap in range(1, min(SMALL_NODE, len(node))):
        low = np.flatnonzero(node[:-gap] == node[gap:])
        if not len(low):
            break
        for start in range(0, len(low), 65536):
            a = low[start:start + 65536]
            b = a + gap
            equal = _alike(a, b, sizes, signatures, share)
            hit = equal >= before_share[b]
            before[b[hit]], before_share[b[hit]] = a[hit], equal[hit]
            for x, y in ((a, b), (b, a)):
                hit = equal > other_share[x]
                other[x[hit]], other_share[x[hit]] = y[hit], equal[hit]
    ends = np.arange(len(node))
    links = np.concatenate([np.stack([ends, before], 1), np.stack([ends, other], 1)])
    return links[links[:, 1] >= 0]


def _by_node(handle):
    """Apply ``handle`` to tables of whole nodes; rows come sorted by path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(batch)
            if batch.column("path")[-1].as_py() == kept[0].column("path")[0].as_py():
                continue
            table = pa.Table.from_batches(kept)
            path = table.column("path").to_numpy()
            last = int(np.searchsorted(path, path[-1]))
            yield handle(table.slice(0, last))
            kept = table.slice(last).to_batches()
        if kept:
            yield handle(pa.Table.from_batches(kept))

    return run


def _pairs(table: pa.Table, links: np.ndarray) -> pa.RecordBatch:
    names = table.column("class").combine_chunks()
    return pa.RecordBatch.from_arrays([names.take(pa.array(links[:, 0])), names.take(pa.array(links[:, 1]))], names=["a", "b"])


def _compare(share: float):
    """Candidate links within nodes."""

    def links(table: pa.Table) -> pa.RecordBatch:
        path = table.column("path").to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.diff(path, prepend=~path[:1]))
        counts = np.diff(np.append(starts, len(path)))
        shared = np.repeat((counts > 1) & (counts <= SMALL_NODE), counts)
        rows, nodes = [np.flatnonzero(shared)], [np.repeat(np.arange(len(starts)), counts)[shared]]
        sizes, signatures = _matrix(table.column("signature").combine_chunks())
        number = len(starts)
        for start, count in zip(starts[counts > SMALL_NODE], counts[counts > SMALL_NODE]):
            for leaf in _leaves(int(path[start]), np.arange(start, start + count), signatures, share):
                rows.append(leaf)
                nodes.append(np.full(len(leaf), number))
                number += 1
        row = np.concatenate(rows)
        found = row[_partners(np.concatenate(nodes), sizes[row], signatures[row], share)]
        return _pairs(table, np.unique(np.sort(found, axis=1), axis=0))

    return _by_node(links)


def _unsettled(share: float):
    """The rows that look similar to a row of another group in their node, which is compared whole."""

    def rows(table: pa.Table) -> pa.RecordBatch:
        sizes, signatures = _matrix(table.column("signature").combine_chunks())
        path, group = table.column("path").to_numpy(), table.column("group").to_numpy()
        unsettled = np.zeros(len(group), dtype=bool)
        for gap in range(1, len(path)):
            same = path[:-gap] == path[gap:]
            if not same.any():
                break
            low = np.flatnonzero(same & (group[:-gap] != group[gap:]))
            for start in range(0, len(low), 65536):
                a = low[start:start + 65536]
                a = a[_alike(a, a + gap, sizes, signatures, share) >= 0]
                unsettled[a] = unsettled[a + gap] = True
        rows = pa.array(np.flatnonzero(unsettled))
        return pa.RecordBatch.from_arrays([table.column(name).combine_chunks().take(rows) for name in ("path", "class")],
                                          names=["path", "class"])

    return _by_node(rows)


def _joins(group: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], share: float, percent: int):
    """Links of one node that join groups: a forest over its groups, each link true on the full sets."""
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes.ravel(), np.cumsum([len(s) for s in sets])[:-1])
    group, marked = group.copy(), np.zeros(len(shingles), dtype=bool)
    for i in range(1, len(group)):
        others = np.flatnonzero(group[:i] != group[i])
        others = others[_alike(others, np.full(len(others), i), sizes, signatures, share) >= 0]
        if not len(others):
            continue
        marked[codes[i]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(marked[np.concatenate([codes[j] for j in others])].astype(np.int64), starts)
        marked[codes[i]] = False
        for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, j


def _settle(share: float, percent: int):
    """True links between the groups of each node, at most one less than it has rows."""

    def links(table: pa.Table) -> pa.RecordBatch:
        path, group = table.column("path").to_numpy(), table.column("group").to_numpy()
        sizes, signatures = _matrix(table.column("signature").combine_chunks())
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        starts = np.flatnonzero(np.diff(path, prepend=~path[:1]))
        found = [(start + i, start + j) for start, end in zip(starts, np.append(starts[1:], len(path)))
                 for i, j in _joins(group[start:end], sizes[start:end], signatures[start:end], sets[start:end], share, percent)]
        return _pairs(table, np.array(found, dtype=np.int64).reshape(-1, 2))

    return _by_node(links)


def _nodes(classes: DataFrame, share: float) -> tuple[DataFrame, DataFrame | None]:
    """The classes in every node of every tree that one task can hold.

    Nodes that stay larger at the last level hold close copies. They are cut into
    blocks, and also returned whole (``path`` and ``class``), if there are any.
    """
    shape = "path long, class binary, signature binary"
    nodes = classes.select("class", "signature").mapInArrow(_descend(share, from_root=True), shape)
    ready = None
    for depth in range(MAX_DEPTH):
        crowded = saved(nodes.groupBy("path").count().where(F.col("count") > TASK_NODE), "crowded-nodes")
        if crowded.isEmpty():
            break
        small = nodes.join(crowded, "path", "left_anti")
        ready = small if ready is None else ready.union(small)
        crowd = nodes.join(crowded, "path")
        if depth < MAX_DEPTH - 1:
            nodes = saved(crowd.select("path", "class", "signature").mapInArrow(_descend(share, from_root=False), shape),
                          "nodes")
            continue
        # The node's least class joins every block.
        blocks = F.ceil(F.col("count") / (TASK_NODE // 2))
        first = crowd.groupBy("path", "count").agg(F.min(F.struct("class", "signature")).alias("least"))
        nodes = crowd.select(F.xxhash64("path", F.pmod(F.xxhash64("class"), blocks)).alias("path"), "class", "signature").union(
            first.select("path", "least", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
            .select(F.xxhash64("path", "block"), "least.class", "least.signature"))
        return (nodes if ready is None else ready.union(nodes)), crowd.select("path", "class")
    return (nodes if ready is None else ready.union(nodes)), None


def _block_pairs(crowd: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes too large for a task as pairs of blocks that hold several groups.

    A large group has blocks of its own, and these aren't paired with each other.
    """
    half = TASK_NODE // 2
    placed = crowd.join(groups, "class")
    sizes = placed.groupBy("path", "group").count()
    small = sizes.where(F.col("count") < half).groupBy("path").agg(F.sum("count").alias("rest"))
    sizes = sizes.join(small, "path", "left").select(
        "path", "group", F.when(F.col("count") >= half, F.col("group")).alias("own"),
        F.ceil(F.when(F.col("count") >= half, F.col("count")).otherwise(F.col("rest")) / half).alias("parts"))
    blocked = placed.join(sizes, ["path", "group"]).select(
        "path", "class", "own", F.xxhash64(F.coalesce("own", F.lit(0)), F.pmod(F.xxhash64("class"), "parts")).alias("block"))
    blocks = blocked.select("path", "own", "block").distinct()
    other = blocks.select("path", F.col("own").alias("other_own"), F.col("block").alias("other"))
    pairs = blocks.join(other, "path").where("block <= other and (own is null or other_own is null or own <> other_own)").select(
        "path", F.xxhash64("path", "block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return blocked.join(pairs, ["path", "block"]).select(F.col("pair").alias("path"), "class")


def _in_nodes(rows: DataFrame, handle, schema: str) -> DataFrame:
    return rows.repartition("path").sortWithinPartitions("path", "class").mapInArrow(handle, schema)


def _confirm(width: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [word_hashes(batch.column(name)) for name in ("text_a", "text_b")]
            keep = []
            for row in range(batch.num_rows):
                a, b = (np.unique(sequence_hashes(words[splits[row]:splits[row + 1]], width)) for words, splits in sides)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _member_texts(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of one member of each wanted class."""
    wanted = wanted.join(classes, "class").select(
        "class", F.col("member.doc_id").alias("member_id"), F.col("member.text_key").alias("member_key"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("member_id")) & (F.col("text_key") == F.col("member_key")))
    return texts.select("class", "text").dropDuplicates(["class"])


def _full_sets(width: int, positions: int | None):
    """Per class a signature, or the whole set of shingles if no positions are given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, splits = word_hashes(batch.column("text"))
            sets = (np.unique(sequence_hashes(words[a:b], width)) for a, b in zip(splits[:-1], splits[1:]))
            values = [(_signature(s, positions) if positions else s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(values, pa.binary())],
                                             names=["class", "signature" if positions else "shingles"])

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that hold on the whole texts of one member of either class."""
    return (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(width, percent), "a binary, b binary"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without ASCII white space, A-Z lower-cased; a text shorter than a
    shingle is one shingle. Returns per row ``doc_id``, ``text_key`` (a hash of
    the text), ``n_shingles``, ``component_key`` (names the group, null without
    words), ``component_id`` (the least doc_id reachable over links) and
    ``kept`` (whether the row has that id).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a doc_id with another text are documents of their own.
    Rows without an id take part; a group of only such rows has a null
    ``component_id``, and they all count as kept.
    """
    profiles = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
            _profiles(shingle_words),
            "doc_id long, text_key long, n_shingles long, class binary, signature binary"), "profiles")
    classes = saved(
        profiles.where("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("member"),
            F.first("signature").alias("signature")), "classes")
    share = percent / 100
    nodes, crowd = _nodes(classes, share)
    pairs = saved(_in_nodes(nodes, _compare(share), "a binary, b binary").distinct(), "candidate-pairs")
    members = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    texts = saved(_member_texts(members, classes, docs), "member-texts")
    links = saved(_confirmed(pairs, texts, shingle_words, percent), "links")
    roots = connected_components(links)

    # A link that is the likeliest of neither end may still join two groups. Whatever
    # looks similar to anything has a partner by now, and so a text here.
    sharper = texts.mapInArrow(_full_sets(shingle_words, MANY_POSITIONS), "class binary, signature binary")
    sharper = saved(sharper.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "signature", F.xxhash64(F.coalesce("root", "class")).alias("group")), "signatures")
    groups = sharper.select("class", "group")
    places = nodes.select("path", "class")
    if crowd is not None:
        places = places.union(_block_pairs(crowd, groups))
    placed = saved(places.join(groups, "class"), "places")
    mixed = placed.groupBy("path").agg(F.min("group").alias("least"), F.max("group").alias("greatest")).where("least < greatest")
    again = placed.join(mixed, "path", "left_semi").select("path", "class").join(sharper, "class")
    unsettled = saved(_in_nodes(again, _unsettled(share), "path long, class binary"), "unsettled")
    sets = texts.join(unsettled.select("class").distinct(), "class", "left_semi").mapInArrow(
        _full_sets(shingle_words, None), "class binary, shingles binary")
    links = saved(_in_nodes(unsettled.join(sharper, "class").join(sets, "class"), _settle(share, percent), "a binary, b binary"), "links")
    roots = connected_components(roots.union(links))

    rooted = classes.select("class", "least_id").join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "least_id", F.coalesce("root", "class").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.join(least, "root").select("class", "root", "component_id")
    columns = ["doc_id", "text_key", "n_shingles", F.col("root").alias("component_key"), "component_id"]
    grouped = profiles.where("class is not null").join(components, "class").select(columns)
    alone = profiles.where("class is null").withColumns(
        {"root": F.lit(None).cast("binary"), "component_id": F.col("doc_id")}).select(columns)
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, columns unchanged.

    The row with the least id stays; of rows that share it, the one with the
    least text hash. Ids count before missing ids. Texts without words all stay.
    """
    found = near_duplicates(docs, shingle_words, percent)
    rows = found.groupBy("component_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "copies")
    stay = rows.where("component_key is not null").groupBy("component_key").agg(F.min(order).alias("stay")).select("stay.*")
    blank = rows.where("component_key is null").select(F.lit(False).alias("no_id"), "doc_id", "text_key",
                                                       F.lit(1).cast("long").alias("copies"))
    stay = stay.union(blank).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "copies")
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key")).join(
        stay, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")))
    repeated = marked.where("copies > 1").dropDuplicates(["row_id", "row_key"])
    return marked.where("copies = 1").union(repeated).select("row.*")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=2).drop("text_key", "component_key")
