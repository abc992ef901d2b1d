"""Evaluation, NULL-safe classifiers and whole-pipeline persistence."""

import tempfile

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from postsift.operators.classify import exact_auc, forest, masked_classifier
from postsift.operators.columns import VectorToColumns
from postsift.operators.embedding import WordVectorEmbedder
from postsift.operators.svd import TruncatedSVD
from postsift.plans.common import DataFolder


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert exact_auc(df, "y", "s") == (2, 2, 0.875)
    hard = spark.createDataFrame([(0, 0.0), (0, 1.0), (1, 1.0), (1, 1.0), (1, 0.0)], "y int, s double")
    # With a 0/1 score the area is the mean of the true positive and true negative rates.
    assert abs(exact_auc(hard, "y", "s")[2] - (2 / 3 + 1 / 2) / 2) < 1e-12
    assert exact_auc(spark.createDataFrame([(1, 0.3)], "y int, s double"), "y", "s")[2] is None


def test_masked_classifier_keeps_null_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(x), float(x > 0)) for i, x in enumerate(rng.normal(size=80))]
    df = spark.createDataFrame(rows, "id long, f double, y double")
    model = masked_classifier(["f"], forest(num_trees=5)).fit(df.withColumnRenamed("y", "is_relevant_label"))
    new = spark.createDataFrame([(100, 1.5), (101, None)], "id long, f double")
    out = {r.id: r for r in model.transform(new).collect()}
    assert out[100].is_relevant_pred == 1.0 and out[100].probability_relevant > 0.5
    assert out[101].is_relevant_pred is None and out[101].probability_relevant is None


def test_whole_pipeline_saves_and_loads(spark, sf001):
    folder = DataFolder(spark, sf001)
    train = folder.train().where(F.col("message").isNotNull()).select("_unit_id", "is_relevant", "message")
    train = train.withColumn("is_relevant_label", (F.col("is_relevant") == "relevant").cast("int"))
    stages = [folder.normalizer(),
              WordVectorEmbedder(inputCol="message_norm", outputCol="embedding").setVocabulary(folder.word_vectors()),
              TruncatedSVD(inputCol="embedding", outputCol="svd", k=5), VectorToColumns(inputCol="svd", k=5, prefix="svd")]
    feats = Pipeline(stages=stages).fit(train)
    cols = [f"svd{i:02d}" for i in range(1, 6)]
    clf = masked_classifier(cols, forest(num_trees=5)).fit(feats.transform(train).where("is_relevant_label IS NOT NULL"))
    model = PipelineModel([feats, clf])
    test = folder.test().select("_unit_id", "message")
    before = model.transform(test).select("_unit_id", "is_relevant_pred", "probability_relevant")
    path = tempfile.mkdtemp(prefix="postsift-model-")
    model.write().overwrite().save(path)
    after = PipelineModel.load(path).transform(test).select("_unit_id", "is_relevant_pred", "probability_relevant")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    nulls = after.join(test.where("message IS NULL"), "_unit_id")
    assert nulls.where("is_relevant_pred IS NOT NULL OR probability_relevant IS NOT NULL").count() == 0
