"""Exact top-k search by inner product in an M-tree.

Vectors of grid-rounded components get one more coordinate that makes all of
them equally long, so that a larger inner product with a query means a smaller
distance. The tree's root holds a bounded number of routing vectors with
covering radii; every vector belongs to the nearest one. Below it lie pages of
vectors in order of their stored distance to that parent. A block of queries
visits routes and pages best first. The triangle inequality on the stored
distances rules out routes, pages and vectors before any product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentra.llm.store import saved

#: Vectors drawn by hash to be routes and to give queries their first thresholds.
ROUTES, PROBES = 64, 2048
#: Vectors of a page, queries of a block, and vectors of a route that one task packs.
PAGE, BLOCK, SLICE = 1024, 512, 65_536
#: Components are rounded down to multiples of one over this.
GRID = 256


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _rounded(width: int):
    """Each vector on the grid, as 64-bit floats; short ones end in zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = np.diff(lists.offsets.to_numpy())
            x = np.zeros((len(lists), width))
            x[np.arange(width) < lengths[:, None]] = np.floor(GRID * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((x * x).sum(axis=1)), pa.array(np.abs(x).max(axis=1, initial=0.0)),
                 pa.array([row.tobytes() for row in x], pa.binary())], names=["vec_id", "norm", "largest", "x"])

    return run


class Tree:
    """What every task knows: the routes, and how vectors are stored."""

    def __init__(self, probes: np.ndarray, norm: float, largest: float):
        self.probes, self.norm, self.width = probes, norm, probes.shape[1]
        self.routes = np.unique(probes[:ROUTES], axis=0)
        self.stored = np.dtype("<i2" if largest < 2 ** 15 else "<i4" if largest < 2 ** 31 else "<f8")

    def unpack(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, dtype=self.stored).reshape(-1, self.width).astype(np.float64)

    def _lift(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.norm - (x * x).sum(axis=1), 0))

    def between(self, x: np.ndarray) -> np.ndarray:
        """Distances of stored vectors to all routes."""
        product = x @ self.routes.T + np.outer(self._lift(x), self._lift(self.routes))
        return np.sqrt(np.maximum(2 * (self.norm - product), 0))

    def from_queries(self, q: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Distances of queries to stored vectors, which all have the same length."""
        return np.sqrt(np.maximum((q * q).sum(axis=1)[:, None] + self.norm - 2 * q @ to.T, 0))

    def reach(self, q: np.ndarray, score: np.ndarray) -> np.ndarray:
        """How far a vector may lie from each query to score that much; rounding is allowed for."""
        squared = (q * q).sum(axis=1) + self.norm
        return np.sqrt(np.maximum(squared - 2 * score, 0) + 1e-9 * squared + 1) + 1e-6


def _assign(tree: Tree):
    """The nearest route of every vector and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), dtype=np.float64).reshape(-1, tree.width)
            distance = tree.between(x)
            route = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(route.astype(np.int32)), pa.array(distance[np.arange(len(x)), route]),
                 pa.array([row.tobytes() for row in x.astype(tree.stored)], pa.binary())],
                names=["vec_id", "route", "distance", "x"])

    return run


def _packed(rows: int):
    """Rows of each group and order, ``rows`` at a time, as one row of arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(part: pa.Table) -> pa.RecordBatch:
            distance = part.column("distance").to_numpy()
            arrays = [part.column("vec_id").to_numpy().tobytes(), b"".join(part.column("x").to_pylist()), distance.tobytes()]
            return pa.RecordBatch.from_arrays(
                [part.column("route")[:1].combine_chunks(), part.column("slice")[:1].combine_chunks(),
                 *(pa.array([a], pa.binary()) for a in arrays)], names=["route", "slice", "ids", "vectors", "distances"])

        left: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            left = table if left is None else pa.concat_tables([left, table])
            key = left.column("route").to_numpy().astype(np.int64) << 32 | left.column("slice").to_numpy()
            ends = np.append(np.flatnonzero(np.diff(key)) + 1, len(key))
            start = 0
            for end in ends:
                while end - start >= rows or (end < len(key) and end > start):
                    stop = min(start + rows, end)
                    yield pack(left.slice(start, stop - start))
                    start = stop
            left = left.slice(start)
        if left is not None and left.num_rows:
            yield pack(left)

    return run


def _pack(points: DataFrame, rows: int) -> DataFrame:
    spread = points.repartition("route", "slice").sortWithinPartitions("route", "slice", "distance", "vec_id")
    return spread.select("vec_id", "route", "slice", "distance", "x").mapInArrow(
        _packed(rows), "route int, slice int, ids binary, vectors binary, distances binary")


def _itinerary(tree: Tree, rings: dict[int, tuple[float, float, int]], keep: int):
    """The routes that a query block must visit, with the distance by which each could miss."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, ids, vectors in zip(*(batch.column(c).to_pylist() for c in ("block", "ids", "vectors"))):
                q = tree.unpack(vectors)
                scores = q @ tree.probes.T
                floor = (np.sort(scores, axis=1)[:, -keep] if scores.shape[1] >= keep else np.full(len(q), -np.inf))
                reach = np.where(np.isfinite(floor), tree.reach(q, np.where(np.isfinite(floor), floor, 0)), np.inf)
                distance = tree.from_queries(q, tree.routes)
                visits = []
                for route, (low, high, slices) in rings.items():
                    gap = np.maximum(np.maximum(distance[:, route] - high, low - distance[:, route]), 0)
                    if (gap <= reach).any():
                        visits += [(route, part, float(gap.min())) for part in range(slices)]
                columns = list(zip(*visits)) or [(), (), ()]
                n = len(visits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n, pa.int64()), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                     pa.array(columns[2], pa.float64()), *(pa.array([v] * n, pa.binary()) for v in (ids, vectors, floor.tobytes()))],
                    names=["block", "route", "slice", "gap", "query_ids", "queries", "floor"])

    return run


def _visit(tree: Tree, keep: int):
    """The best ``keep`` vectors that each query meets in this task; rows come block by block, nearest first."""

    def best(found: np.ndarray) -> np.ndarray:
        found = found[np.lexsort([found["id"], -found["score"], found["query"]])]
        first = np.searchsorted(found["query"], found["query"])
        return found[np.arange(len(found)) - first < keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])
        block, ids, q, floor, found = None, None, None, None, np.zeros(0, kind)

        def result() -> pa.RecordBatch:
            own = (found["id"] == ids[found["query"]]) & (found["score"] == (q * q).sum(axis=1)[found["query"]])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), block)), pa.array(found["query"]), pa.array(ids[found["query"]]),
                 pa.array(found["id"]), pa.array(found["score"].astype(np.int64)), pa.array(own)],
                names=["block", "query", "query_id", "vec_id", "score", "own"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    if block is not None:
                        yield result()
                    block, found = row["block"], np.zeros(0, kind)
                    ids, q = np.frombuffer(row["query_ids"], dtype=np.int64), tree.unpack(row["queries"])
                    floor = np.frombuffer(row["floor"], dtype=np.float64).copy()
                reach = np.where(np.isfinite(floor), tree.reach(q, np.where(np.isfinite(floor), floor, 0)), np.inf)
                to_parent = tree.from_queries(q, tree.routes[row["route"]:row["route"] + 1])[:, 0]
                distance = np.frombuffer(row["distances"], dtype=np.float64)
                start = np.searchsorted(distance, to_parent - reach)
                stop = np.searchsorted(distance, to_parent + reach, side="right")
                open_ = np.flatnonzero(start < stop)
                if not len(open_):
                    continue
                low, high = start[open_].min(), stop[open_].max()
                size = tree.width * tree.stored.itemsize
                x = tree.unpack(row["vectors"][low * size:high * size])
                scores = q[open_] @ x.T
                hit, place = np.nonzero(scores >= floor[open_][:, None])
                new = np.zeros(len(hit), kind)
                new["query"], new["score"] = open_[hit], scores[hit, place]
                new["id"] = np.frombuffer(row["ids"], dtype=np.int64)[low + place]
                found = best(np.concatenate([found, new]))
                last = np.searchsorted(found["query"], np.arange(len(q)), side="right") - 1
                full = np.bincount(found["query"], minlength=len(q)) == keep
                floor[full] = np.maximum(floor[full], found["score"][last[full]])
        if block is not None:
            yield result()

    return run


def top_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    its rows. Components are rounded down to 1/256, as whole numbers of that
    unit, so scores are exact integers (below 2**53). A query does not find its own row, but
    does find repeats of it. Ties go to the smaller id; with fewer than ``k`` others all
    are returned. Rows without id, with a null vector or a null or infinite component take no
    part; shorter vectors count as ending in zeros.
    """
    spark = vectors.sparkSession
    shape = "query_id long, rank int, vec_id long, score long"
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(_usable(F.col("vector")) & F.col("vec_id").isNotNull())
    width = good.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], shape)
    asks = good.where("asks").select("vec_id").distinct()
    points = saved(good.select("vec_id", "vector").mapInArrow(_rounded(width), "vec_id long, norm double, largest double, x binary"), "points")
    extent = points.agg(F.max("norm").alias("norm"), F.max("largest").alias("largest")).first()
    probes = points.orderBy(F.xxhash64("vec_id", "x"), "vec_id").limit(PROBES).select("x").collect()
    tree = Tree(np.frombuffer(b"".join(p.x for p in probes), dtype=np.float64).reshape(-1, width), extent.norm, extent.largest)
    keep = k + 1  # one more, as a query may meet its own row

    assigned = saved(points.select("vec_id", "x").mapInArrow(_assign(tree), "vec_id long, route int, distance double, x binary"), "assigned")
    rings = {r.route: (r.low, r.high, -(-r.n // SLICE)) for r in assigned.groupBy("route").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("n")).collect()}
    slices = F.get(F.array(*(F.lit(rings.get(route, (0, 0, 1))[2]) for route in range(len(tree.routes)))), F.col("route"))
    pages = _pack(assigned.withColumn("slice", F.pmod(F.xxhash64("vec_id"), slices).cast("int")), PAGE)

    asking = assigned.join(asks, "vec_id", "left_semi")
    parts = -(-asking.count() // BLOCK)
    if not parts:
        return spark.createDataFrame([], shape)
    # Blocks of queries from neighbouring places; their route is of no meaning.
    blocks = _pack(asking.withColumns({"slice": F.pmod(F.xxhash64("vec_id", "x"), F.lit(parts)).cast("int"), "route": F.lit(0)}), BLOCK)
    blocks = saved(blocks.select(F.monotonically_increasing_id().alias("block"), "ids", "vectors"), "query-blocks")
    visits = blocks.mapInArrow(_itinerary(tree, rings, keep),
                               "block long, route int, slice int, gap double, query_ids binary, queries binary, floor binary")
    met = visits.join(pages, ["route", "slice"]).sortWithinPartitions("block", "gap").mapInArrow(
        _visit(tree, keep), "block long, query long, query_id long, vec_id long, score long, own boolean")

    of_query = Window.partitionBy("block", "query")
    place = F.row_number().over(of_query.orderBy(F.desc("score"), "vec_id"))
    ranked = met.withColumn("place", place).withColumn("self", F.min(F.when(F.col("own"), F.col("place"))).over(of_query))
    ranked = ranked.where("self is null or place <> self").withColumn(
        "rank", (F.col("place") - F.coalesce((F.col("place") > F.col("self")).cast("int"), F.lit(0))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
