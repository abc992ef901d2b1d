"""k-NN joins, the fuzzy graph, the mutual-reachability tree and density clusters against brute force."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cluster_oracle import cluster_labels
from postsift.operators import neighbor_graph
from postsift.operators.neighbor_graph import approximate_knn


def _points(spark, x, ids=None):
    ids = list(range(len(x))) if ids is None else ids
    return spark.createDataFrame([(int(i), row.tolist()) for i, row in zip(ids, x)], "pid long, v array<double>")


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(0)
    centers = np.array([[0.0, 0.0, 0.0], [8.0, 0.0, 0.0], [0.0, 8.0, 0.0]])
    x = np.concatenate([c + rng.normal(scale=0.5, size=(60, 3)) for c in centers])
    x = np.concatenate([x, x[:5], rng.uniform(-20, 28, size=(10, 3))])  # copies and scattered outliers
    truth = np.array([0] * 60 + [1] * 60 + [2] * 60 + [0] * 5 + [-1] * 10)
    return x, truth


def _brute(x, metric):
    if metric == "cosine":
        u = x / np.linalg.norm(x, axis=1)[:, None]
        d = 1 - u @ u.T
    else:
        d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    d[np.abs(d) < 1e-12] = 0
    np.fill_diagonal(d, np.inf)
    return d


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_approximate_knn_recall(spark, metric):
    # Made-up vectors: groups of uneven size, and 300 copies of one vector, more than a block holds.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 12))[rng.integers(0, 30, 1500) // rng.integers(1, 6, 1500)] + rng.normal(scale=0.4, size=(1500, 12))
    x = np.concatenate([x, np.repeat(x[:1], 300, axis=0)])
    got = approximate_knn(_points(spark, x), "pid", "v", k=10, metric=metric).toPandas()
    d = _brute(x, metric)
    kth = np.sort(d, axis=1)[:, 9]
    assert len(got) == 10 * len(x) and not got.duplicated(["pid", "neighbor_id"]).any()
    assert np.allclose(got.distance, d[got.pid, got.neighbor_id], atol=1e-7)
    assert (got.distance <= kth[got.pid] + 1e-7).mean() >= 0.9
    ranked = got.sort_values(["pid", "distance", "neighbor_id"])
    assert (ranked["rank"].to_numpy().reshape(-1, 10) == np.arange(1, 11)).all()


def test_overlapping_surroundings_share_vectors_and_return_a_pair_once():
    x = np.random.default_rng(5).normal(size=(60, 4))
    flat = pa.array(x.ravel())
    points = pa.table({"pid": np.arange(60), "v": pa.ListArray.from_arrays(np.arange(0, 241, 4, dtype=np.int32), flat),
                       "part": np.zeros(60, np.int32), "reach": np.full(60, np.inf)})
    centers = pa.table({"center": np.arange(40), "around": [list(range(c, c + 20)) for c in range(40)]})
    found = neighbor_graph._nearest_around(5, "euclidean")(centers, points).to_pandas()
    assert not found.duplicated(["pid", "nid"]).any() and (found.groupby("pid").size() == 5).all()
    d = _brute(x, "euclidean")
    assert np.allclose(found.distance, d[found.pid, found.nid])
    near = [d[i, max(0, i - 19): i + 20].min() for i in range(19, 40)]  # all of these were around a center with i
    assert np.allclose(found.groupby("pid").distance.min()[19:40], near)


def test_approximate_knn_of_odd_tables(spark):
    columns = "pid long, v array<double>, distance string"
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "b"), (2, [1.0, 1.0], None), (3, [0.0, 0.0], "c"), (4, None, "d"), (None, [1.0, 2.0], "e")]
    got = approximate_knn(spark.createDataFrame(rows, columns), "pid", "v", k=3).collect()
    assert {(r.pid, r["rank"], r.neighbor_id) for r in got} == {(1, 1, 2), (2, 1, 1)}
    assert approximate_knn(spark.createDataFrame([], columns), "pid", "v").count() == 0
    assert approximate_knn(spark.createDataFrame(rows[:1], columns), "pid", "v").count() == 0


def _prim(w):
    n = len(w)
    seen = np.zeros(n, bool)
    seen[0] = True
    best = w[0].copy()
    total, top = 0.0, 0.0
    for _ in range(n - 1):
        best[seen] = np.inf
        j = int(np.argmin(best))
        total, top = total + best[j], max(top, best[j])
        seen[j] = True
        best = np.minimum(best, w[j])
    return total, top


def test_condensed_tree_small_cases():
    ids = np.array([1, 2, 3])
    edges = pd.DataFrame({"a": [1, 2], "b": [2, 3], "weight": [1.0, 2.0]})
    labels, _ = cluster_labels(ids, edges, 5)
    assert list(labels) == [-1, -1, -1]
