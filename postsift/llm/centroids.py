"""k-means over integer vectors with a vector-approximation file.

Next to each full vector stands its approximation: for each component, one of 16
cells, two components to a byte.  For every centroid, lookup tables say how near
and how far the vectors of a cell can be, so that a few table lookups give an
interval for each distance.  The full vector is only used where the intervals of
several centroids overlap, or where a vector changes its cluster: a round takes
the vector out of the old cluster's sums and adds it to the new one's.

Both forms lie in one row of a written table.  Fetching a full vector therefore
moves nothing between machines, and rounds exchange no more than one row of sums
per cluster and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package

#: Cells per component; their borders are equally probable values of a normal distribution.
CELLS = 16
_QUANTILES = np.array([-1.5341, -1.1503, -0.8871, -0.6745, -0.4888, -0.3186, -0.1573, 0.0,
                       0.1573, 0.3186, 0.4888, 0.6745, 0.8871, 1.1503, 1.5341])
#: Components beyond it could make a squared distance overflow 64 bits.
LARGEST = 1 << 26


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The binary values of a column, all of one length, as the rows of a matrix."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]: ends[-1]].view(kind).reshape(-1, width)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    return pa.array(rows.view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel().tolist(), pa.binary())


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(``scale`` * x) of each component as 32-bit integers, for the vectors that can be used."""
    parts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall(F.col(vector_col).cast("array<double>"),
                      lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < LARGEST), F.lit(False)))
    rows = table.where((F.size(vector_col) == size) & usable).select(F.col(id_col).cast("long").alias("id"), parts.alias("parts"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts").flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(parts.astype(np.int32))], ["id", "vector"])

    return rows.mapInArrow(pack, "id long, vector binary")


def cell_borders(vectors: DataFrame, size: int) -> np.ndarray:
    """For each component its least value, the 15 borders between cells and its greatest value."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, n, sums, squares = np.full(size, LARGEST), np.full(size, -LARGEST), 0, np.zeros(size), np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"), np.int32, size).astype(float)
                low, high = np.minimum(low, rows.min(0)), np.maximum(high, rows.max(0))
                n, sums, squares = n + len(rows), sums + rows.sum(0), squares + (rows * rows).sum(0)
        yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(float)) for x in (low, high, np.full(size, n), sums, squares)), pa.array(range(size), pa.int32())],
                                         ["low", "high", "n", "sum", "squares", "component"])

    found = vectors.select("vector").mapInArrow(measure, "low double, high double, n double, sum double, squares double, component int")
    sums = found.groupBy("component").agg(F.min("low").alias("low"), F.max("high").alias("high"), *(F.sum(c).alias(c) for c in ("n", "sum", "squares")))
    low, high, n, total, squares = np.array([tuple(r)[1:] for r in sums.orderBy("component").collect()]).T
    n = np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))
    inner = np.clip(np.ceil((total / n)[:, None] + spread[:, None] * _QUANTILES), low[:, None], high[:, None])
    return np.column_stack([low, inner, high]).astype(np.int64)


def approximations(vectors: DataFrame, borders: np.ndarray) -> DataFrame:
    """``id``, ``cells`` and ``vector``; a component's cell is the number of inner borders at or below it."""
    size = len(borders)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), np.int32, size)
            cells = np.stack([np.searchsorted(borders[k, 1:-1], rows[:, k], "right") for k in range(size)], 1).astype(np.uint8)
            if size % 2:
                cells = np.pad(cells, ((0, 0), (0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(cells[:, ::2] * CELLS + cells[:, 1::2]), batch.column("vector")],
                                             ["id", "cells", "vector"])

    return vectors.mapInArrow(place, "id long, cells binary, vector binary")


class DistanceIntervals:
    """Nearest centroids of vectors, from their cells where those decide it."""

    def __init__(self, borders: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        size, k = len(borders), len(centroids)
        low, high = borders[:, :-1, None], np.maximum(borders[:, 1:, None] - 1, borders[:, :-1, None])  # of each cell
        high[:, -1] = borders[:, -1:]
        at = centroids.T[:, None, :]
        near = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        far = np.maximum(np.abs(at - low), np.abs(at - high)) ** 2
        table = np.concatenate([near, far], 2)
        if size % 2:
            table = np.concatenate([table, np.zeros((1, CELLS, 2 * k), np.int64)])
        self.tables = (table[::2, :, None] + table[1::2, None]).reshape(-1, CELLS * CELLS, 2 * k)  # for each byte of two cells

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """Each row's nearest centroid, the first of equally near ones, and how many full vectors were needed."""
        k = len(self.centroids)
        bounds = np.zeros((len(cells), 2 * k), np.int64)
        for place, table in enumerate(self.tables):
            bounds += table[cells[:, place]]
        near, far = bounds[:, :k], bounds[:, k:]
        possible = near <= far.min(1, keepdims=True)
        found = possible.argmax(1)
        open_rows = np.flatnonzero(possible.sum(1) > 1)
        if len(open_rows):
            full = vectors[open_rows].astype(np.int64)
            distances = np.stack([((full - c) ** 2).sum(1) for c in self.centroids], 1)
            found[open_rows] = distances.argmin(1)
        return found, len(open_rows)


def _moved_sums(table: DataFrame, borders: np.ndarray, old: np.ndarray | None, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each cluster gains in rows and in its sum when ``new`` centroids take the place of ``old`` ones."""
    size, k = len(borders), len(new)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, before = DistanceIntervals(borders, new), None if old is None else DistanceIntervals(borders, old)
        rows, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            cells, vectors = _matrix(batch.column("cells"), np.uint8, (size + 1) // 2), _matrix(batch.column("vector"), np.int32, size)
            to, _ = after.nearest(cells, vectors)
            came = np.arange(len(to))
            if before:
                was, _ = before.nearest(cells, vectors)
                came = np.flatnonzero(was != to)
                rows -= np.bincount(was[came], minlength=k)
                np.subtract.at(sums, was[came], vectors[came])
            rows += np.bincount(to[came], minlength=k)
            for cluster in range(k) if before is None else ():
                sums[cluster] += vectors[to == cluster].sum(0, dtype=np.int64)
            if before:
                np.add.at(sums, to[came], vectors[came])
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(rows), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = table.select("cells", "vector").mapInArrow(add, "cluster int, n long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums"))
    found = total.orderBy("cluster").collect()
    if not found:
        return np.zeros(k, np.int64), np.zeros((k, size), np.int64)
    return np.array([r.n for r in found]), np.array([r.sums for r in found], np.int64)


def first_centroids(table: DataFrame, size: int, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 after ``seed`` and a colon, in that order."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id")), 256)
    rows = table.where("id is not null").orderBy(order, "vector").select("vector").limit(clusters).collect()
    return np.array([np.frombuffer(r.vector, np.int32) for r in rows], np.int64).reshape(-1, size)


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Components count as floor(``scale`` * x), and all sums and distances are
    exact, so the result depends neither on the order of rows nor on how they
    are spread.  A centroid becomes the floor of its vectors' mean; one without
    vectors stays.  Of equally near centroids the first is taken.

    Returns the id, ``cluster``, ``distance`` (squared Euclidean),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (of its components, joined by commas).

    Vectors that are null, of another length, or hold a null, a non-finite
    component or one beyond ``LARGEST`` / ``scale`` are left out.  Rows with a null
    id are assigned but give no first centroid; if all ids are null, the result is
    empty.  Repeated rows count each time.  With fewer vectors than clusters, each
    is a centroid.  Other columns are not used.
    """
    ship_package(table.sparkSession)
    vectors = materialize(integer_vectors(table, id_col, vector_col, size, scale), "vectors")
    centroids, old = first_centroids(vectors, size, clusters, seed), None
    if not len(centroids):
        return table.sparkSession.createDataFrame([], f"`{id_col}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    borders = cell_borders(vectors, size)
    approximated = materialize(approximations(vectors, borders), "approximations")
    n, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
    for _ in range(rounds):
        gained = _moved_sums(approximated, borders, old, centroids)
        n, sums = n + gained[0], sums + gained[1]
        old, centroids = centroids, np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intervals = DistanceIntervals(borders, centroids)
        for batch in batches:
            full = _matrix(batch.column("vector"), np.int32, size)
            found, _ = intervals.nearest(_matrix(batch.column("cells"), np.uint8, (size + 1) // 2), full)
            distance = ((full.astype(np.int64) - centroids[found]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = materialize(approximated.mapInArrow(assign, "id long, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters_table = table.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters_table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
