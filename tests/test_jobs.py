"""Whole jobs on the labelled posts against plain Python and NumPy versions."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import text_oracle as oracle
from pyspark.sql import functions as F

from postsift.plans import quality, recipe_svd
from postsift.plans.common import DataFolder
from postsift.streaming import run_until_caught_up


@pytest.fixture(scope="module")
def posts(spark, sf001):
    """(table, id, label, text, cleaned text) of every labelled post."""
    folder = DataFolder(spark, sf001)
    folds = dict(spark.read.parquet(f"{sf001}/ascii_folds.parquet").select("source", "target").collect())
    emoji = dict(spark.read.parquet(f"{sf001}/emoji_names.parquet").select("sequence", "name").collect())
    return [(name, r._unit_id, r.is_relevant, r.message, oracle.normalize(r.message, folds, emoji))
            for name, df in (("train_posts", folder.train()), ("test_posts", folder.test()))
            for r in df.select("_unit_id", "is_relevant", "message").collect()]


def test_text_hash_split_follows_the_hash_of_the_cleaned_text(spark, sf001, posts):
    def side(text):
        return "train" if int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 5 else "test"

    wanted = Counter((name, i, side(norm)) for name, i, _, text, norm in posts if text is not None)
    assert Counter(map(tuple, quality.text_hash_split(spark, sf001).collect())) == wanted


def test_train_test_overlap_lists_copied_texts(spark, sf001, posts):
    train = Counter((norm, label) for name, _, label, _, norm in posts if name == "train_posts" and norm)
    copies = Counter()
    for (norm, _), n in train.items():
        copies[norm] += n
    wanted = {i: (copies[norm], label is not None and (norm, label) in train)
              for name, i, label, _, norm in posts if name == "test_posts" and norm in copies}
    found = {r._unit_id: (r.train_copies, r.same_label) for r in quality.train_test_overlap(spark, sf001).collect()}
    assert wanted and found == wanted


def test_attach_features_loses_no_post(spark, sf001, posts):
    found = recipe_svd.attach_features(spark, sf001).collect()
    assert Counter((r._unit_id, r.message) for r in found) == Counter((p[1], p[3]) for p in posts if p[0] == "train_posts")
    assert all((r.embedding is None) == (r.message is None) for r in found)


def test_svd_project_is_the_product_with_the_training_basis(spark, sf001):
    basis = np.zeros((5, 48))
    for r in recipe_svd.svd_basis(spark, sf001).collect():
        basis[r.component - 1, r.dim] = r.weight
    assert np.allclose(basis @ basis.T, np.eye(5), atol=1e-6)
    folder = DataFolder(spark, sf001)
    held_out = folder.test().where(F.col("message").isNotNull()).select("_unit_id", "message")
    vectors = {r._unit_id: r.embedding for r in recipe_svd.embed_posts(folder, held_out).collect()}
    found = {r[0]: r[1:] for r in recipe_svd.svd_project(spark, sf001).collect()}
    for i, vector in vectors.items():
        assert np.allclose(found[i], basis @ np.array(vector), atol=1e-6)


def test_training_table_holds_every_post_of_both_splits(spark, sf001, posts):
    found = recipe_svd.training_table_svd(spark, sf001).collect()
    wanted = Counter((name.removesuffix("_posts"), i, text is None) for name, i, _, text, _ in posts)
    assert Counter((r.split, r._unit_id, r.svd01 is None) for r in found) == wanted


def test_attach_features_does_not_broadcast_all_vectors(spark, sf001, capsys):
    recipe_svd.attach_features(spark, sf001).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


class CountingModel:
    """Judges posts with an even id relevant, and counts how many it judged."""

    def __init__(self, spark):
        self.judged = spark.sparkContext.accumulator(0)

    def transform(self, posts):
        judged = self.judged

        @F.pandas_udf("double")
        def judge(ids):
            judged.add(len(ids))
            return (ids % 2 == 0).astype(float)

        return posts.select("*", F.col("message").alias("message_norm"), judge("_unit_id").alias("is_relevant_pred"),
                            F.lit(0.5).alias("probability_relevant"))


def test_filter_relevant_posts_judges_each_post_once(spark, sf001, monkeypatch):
    model, live = CountingModel(spark), DataFolder(spark, sf001).live_aligned()
    monkeypatch.setattr(recipe_svd, "relevance_model", lambda *_: model)
    found = recipe_svd.filter_relevant_posts(spark, sf001)
    assert model.judged.value == live.count()
    assert found.count() == live.where("_unit_id % 2 = 0").count() > 0


def test_posts_of_one_arriving_file_are_scored_in_parallel(spark, sf001, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "scored", "progress"))
    live = DataFolder(spark, sf001).live()
    live.coalesce(1).write.parquet(landing)
    run_until_caught_up(spark, CountingModel(spark), landing, out, progress)
    scored = spark.read.parquet(out)
    assert scored.count() == live.count()
    assert scored.select(F.input_file_name()).distinct().count() == spark.sparkContext.defaultParallelism
