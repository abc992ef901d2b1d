"""Approximate nearest neighbours, with bounded work per point in each of a few rounds.

A start graph comes from sorting: each point gets a code of sign bits, one per
random direction in which the data vary, and points that follow each other in
the order of codes are compared in blocks of fixed size.  Then the graph
improves itself, since a neighbour of a neighbour is likely to be one too
(after Dong, Moses and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures", WWW 2011): the points around each point are
compared with each other, until few lists change.  Points that are near in the
first order have their surroundings compared in the same task, since they share
most of them: each task gets a vector once, and returns a pair once.

No group grows with the data.  Blocks have a fixed size, however many points
are alike, and a point that is near to very many others takes part in the
comparisons of its own nearest ones and of those that list it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .neighbors import PAIRS_AT_ONCE, exact_pair_distance, expansion_tolerance, pair_distances, unit_rows
from .numbering import numbered
from .svd import gram_vector

#: Orders of the points for the start graph, each by other directions.
ORDERS = 4
#: Points that are compared with each other in each order, at least.
BLOCK = 128
#: Sign bits in a code; the order uses as many of them as the data need.
CODE_BITS = 62
#: Points whose surroundings are compared in one task. Tables are cut into ``PARTS`` parts at least, unless these get very small.
POINTS_PER_PART, LEAST_POINTS = 1 << 14, 1 << 8
PARTS = 32
#: Points whose surroundings are compared before repeated pairs are dropped.
CENTERS_AT_ONCE = 1 << 10
#: Another round follows while more than this share of all list entries is new.
SETTLED = 0.1

#: Pairs come with the parts that their points belong to.
_FOUND = "pid long, nid long, distance double, part int, npart int"


def _codes(points: DataFrame, seed: int) -> DataFrame:
    """``(turn, code, pid)``: each point once for every order."""
    gram = np.asarray(gram_vector(points.select(F.concat("v", F.array(F.lit(1.0))).alias("v")), "v").first()["gram"])
    width = int(len(gram) ** 0.5)
    gram = gram.reshape(width, width)
    mean = gram[-1, :-1] / gram[-1, -1]
    spread = gram[:-1, :-1] / gram[-1, -1] - np.outer(mean, mean)
    directions = spread @ np.random.default_rng(seed).normal(size=(width - 1, ORDERS * CODE_BITS))
    weights = 1 << np.arange(CODE_BITS, dtype=np.int64)[::-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = (_vectors(batch.column("v")) - mean) @ directions > 0
                codes = signs.reshape(-1, CODE_BITS) @ weights
                offsets = np.arange(0, len(codes) + 1, ORDERS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("pid"), pa.ListArray.from_arrays(offsets, codes)], ["pid", "codes"])

    coded = points.select("pid", "v").mapInArrow(encode, "pid long, codes array<long>")
    return coded.select(F.posexplode("codes").alias("turn", "code"), "pid")


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _near_pairs(v: np.ndarray, reach: np.ndarray, keep: int, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``keep`` nearest rows to each row of ``v``, as far as they lie within its ``reach``."""
    rough = pair_distances(v, v, metric)
    slack = expansion_tolerance(v, v) if metric == "euclidean" else np.full(len(v), 1e-12)
    np.fill_diagonal(rough, np.inf)
    near = np.argsort(rough, axis=1, kind="stable")[:, :keep]
    a, b = np.nonzero(np.take_along_axis(rough, near, 1) <= np.minimum(reach + slack, 1e300)[:, None])
    return a, near[a, b]


def _found(points: pa.Table, x: np.ndarray, a: np.ndarray, b: np.ndarray, metric: str) -> pa.Table:
    ids, part = points.column("pid").to_numpy(), points.column("part").to_numpy()
    distance = [exact_pair_distance(x[a[i: i + PAIRS_AT_ONCE]], x[b[i: i + PAIRS_AT_ONCE]], metric) for i in range(0, len(a), PAIRS_AT_ONCE)]
    return pa.table({"pid": ids[a], "nid": ids[b], "distance": np.concatenate([np.zeros(0), *distance]), "part": part[a], "npart": part[b]})


def _nearest_in_groups(key: str, keep: int, metric: str):
    """Compare the points of each group of equal ``key`` with each other; a point gets its ``keep`` nearest there."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(key, "ascending"), ("pid", "ascending")])
        x, reach = _vectors(table.column("v")), np.full(table.num_rows, np.inf)
        ends = np.append(np.flatnonzero(np.diff(table.column(key).to_numpy())) + 1, table.num_rows)
        found = [(start + a, start + b) for start, end in zip(np.append(0, ends[:-1]), ends)
                 for a, b in [_near_pairs(x[start:end], reach[start:end], keep, metric)]]
        return _found(table, x, *map(np.concatenate, zip(*found)), metric)

    return compare


def _nearest_around(keep: int, metric: str):
    """Compare the points ``around`` each center with each other; a point gets the ``keep`` nearest of all, within its ``reach``."""
    def compare(centers: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("pid")
        x, ids, reach = _vectors(points.column("v")), points.column("pid").to_numpy(), points.column("reach").to_numpy()
        around = centers.sort_by("center").column("around").combine_chunks()
        rows = np.searchsorted(ids, around.flatten().to_numpy())
        ends = np.cumsum(around.value_lengths().to_numpy())
        starts, pairs = np.append(0, ends[:-1]), np.zeros(0, np.int64)
        for first in range(0, len(ends), CENTERS_AT_ONCE):
            new = [pairs]
            for start, end in zip(starts[first: first + CENTERS_AT_ONCE], ends[first: first + CENTERS_AT_ONCE]):
                own = rows[start:end]
                a, b = _near_pairs(x[own], reach[own], keep, metric)
                new.append(own[a] * len(ids) + own[b])
            pairs = np.unique(np.concatenate(new))
        found = _found(points, x, *np.divmod(pairs, max(1, len(ids))), metric).sort_by([(c, "ascending") for c in ("pid", "distance", "nid")])
        of = found.column("pid").to_numpy()
        return found.filter(pa.array(np.arange(len(of)) - np.searchsorted(of, of) < keep))

    return compare


def _best(found: DataFrame, keep: int, of: str = "pid", other: str = "nid") -> DataFrame:
    """The ``keep`` nearest for each point, with their ``rank``; each task first drops what can't be among them."""
    order = Window.partitionBy(of).orderBy("distance", other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _refined(points: DataFrame, graph: DataFrame, keep: int, metric: str) -> DataFrame:
    """One round: the points around each point are compared with each other."""
    listed = graph.select(F.col("pid").alias("center"), "part", F.col("nid").alias("pid"))
    listing = _best(graph, keep, "nid", "pid").select(F.col("nid").alias("center"), F.col("npart").alias("part"), "pid")
    itself = points.select(F.col("pid").alias("center"), "part", "pid")
    around = listed.union(listing).union(itself)
    centers = around.groupBy("center").agg(F.first("part").alias("to"), F.sort_array(F.collect_set("pid")).alias("around"))
    reach = graph.groupBy("pid").agg(F.when(F.count("*") >= keep, F.max("distance")).otherwise(F.lit(float("inf"))).alias("reach"))
    wanted = around.groupBy("pid").agg(F.collect_set("part").alias("to"))
    sent = points.join(reach, "pid").join(wanted, "pid").select(F.explode("to").alias("to"), "pid", "v", "part", "reach")
    found = centers.groupBy("to").cogroup(sent.groupBy("to")).applyInArrow(_nearest_around(keep, metric), _FOUND)
    both = found.withColumn("new", F.lit(1)).unionByName(graph.drop("rank", "new").withColumn("new", F.lit(0)))
    return _best(both.groupBy("pid", "nid").agg(*(F.min(c).alias(c) for c in ("distance", "part", "npart", "new"))), keep)


def approximate_knn(df: DataFrame, id_col: str, vec_col: str, k: int = 10, metric: str = "cosine", seed: int = 7) -> DataFrame:
    """For every point about its ``k`` nearest other points: ``(id_col, rank, neighbor_id, distance)``.

    Every distance is that of its pair, ranks follow (distance, neighbor_id),
    and a point has ``k`` neighbours wherever there are as many others.  Rows
    with a null id, or a null or (for cosine) all-zero vector are not points; of
    rows that share an id, the smallest vector is the point.
    """
    ship_package(df.sparkSession)
    keep = 2 * k
    rows = unit_rows(df, id_col, vec_col, metric).where(F.col("pid").isNotNull())
    points = materialize(rows.groupBy("pid").agg(F.min("v").alias("v")), "points")
    n = points.count()
    if not n:
        return df.sparkSession.createDataFrame([], f"`{id_col}` long, rank int, neighbor_id long, distance double")
    blocks = max(1, n // max(BLOCK, 2 * keep))
    parts = max(1, min(PARTS, n // LEAST_POINTS), -(-n // POINTS_PER_PART))
    placed = materialize(numbered(_codes(points, seed), ["code", "pid"], ["turn"], "place").select("turn", "place", "pid"), "orders")
    first = placed.where("turn = 0").select("pid", F.expr(f"int((place - 1) * {parts} div {n})").alias("part"))
    points = materialize(points.join(first, "pid"), "points")
    placed = placed.join(points, "pid").withColumn("block", F.expr(f"(place - 1) * {blocks} div {n} + turn * {blocks}L"))
    found = placed.select(F.expr("block div 16").alias("task"), "block", "pid", "v", "part").groupBy("task").applyInArrow(
        _nearest_in_groups("block", keep, metric), _FOUND)
    graph = materialize(_best(found.distinct(), keep), "neighbor-graph")
    changed = 1.0 if blocks > 1 else 0.0
    while changed > SETTLED:
        graph = materialize(_refined(points, graph, keep, metric), "neighbor-graph")
        changed = graph.agg(F.avg("new")).first()[0]
    return graph.where(F.col("rank") <= k).select(F.col("pid").alias(id_col), "rank", F.col("nid").alias("neighbor_id"), "distance")
