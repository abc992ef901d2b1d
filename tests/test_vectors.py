"""Word-vector means, the cross-product matrix and the truncated SVD against NumPy."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift.operators.embedding import WordVectorEmbedder, _mean_vectors
from postsift.operators.svd import TruncatedSVD, gram_entries


@pytest.fixture(scope="module")
def vocab(spark):
    return spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "token string, vector array<float>")


@pytest.mark.parametrize("limit", [None, 1])
def test_mean_vectors(spark, vocab, limit):
    emb = WordVectorEmbedder(inputCol="t", outputCol="e").setVocabulary(vocab)
    if limit:
        emb.set(emb.maxBroadcastBytes, limit)  # forces the join path
    df = spark.createDataFrame([(1, "a b"), (2, "a zz"), (3, ""), (4, None), (5, "A"), (6, "a b")], "id int, t string")
    got = {r.id: r.e for r in emb.transform(df).collect()}
    assert got[1] == [0.5, 0.5] and got[6] == [0.5, 0.5]
    assert got[2] == [0.5, 0.0]
    assert got[3] == [0.0, 0.0] and got[5] == [0.0, 0.0]
    assert got[4] is None


def test_large_batches_need_little_memory():
    texts, matrix = pd.Series([["a", "b"] * 25] * 10_000), np.vstack([np.eye(2, 48), np.zeros(48)])
    tracemalloc.start()
    means = _mean_vectors(texts, pd.Index(["a", "b"]), matrix)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all((mean == matrix[:2].mean(0)).all() for mean in means)
    assert peak < 50e6  # all token vectors at once are 192 MB


def test_filtered_vectors_are_computed_once(spark, vocab, capsys):
    texts = spark.range(3).select(F.col("id").cast("string").alias("t"))
    WordVectorEmbedder(inputCol="t", outputCol="e").setVocabulary(vocab).transform(texts).where("e is not null").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 16)) + 2.0
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, v array<double>")
    model = TruncatedSVD(inputCol="v", outputCol="p", k=3).fit(df.repartition(4))
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    comps = model.components()
    for c in range(3):
        ref = vt[c] if vt[c][np.argmax(np.abs(vt[c]))] > 0 else -vt[c]
        assert np.allclose(comps[c], ref, atol=1e-8)
        assert comps[c][np.argmax(np.abs(comps[c]))] > 0
    assert np.allclose(model.getOrDefault(model.singularValues), s[:3], rtol=1e-9)
    proj = np.array([r.p for r in model.transform(df).orderBy("id").collect()])
    assert np.allclose(proj, x @ comps.T, atol=1e-9)


def test_gram_entries(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 4))
    df = spark.createDataFrame([(row.tolist(),) for row in x] + [(None,)], "v array<double>")
    g = {(r.i, r.j): r.value for r in gram_entries(df.repartition(3), "v").collect()}
    ref = x.T @ x
    assert len(g) == 16 and all(abs(g[(i, j)] - ref[i, j]) < 1e-9 for i in range(4) for j in range(4))


def test_projection_null_and_zero(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0]), (4, None)], "id int, v array<double>")
    model = TruncatedSVD(inputCol="v", outputCol="p", k=2).fit(df)
    got = {r.id: r.p for r in model.transform(df).collect()}
    assert got[3] == [0.0, 0.0] and got[4] is None
