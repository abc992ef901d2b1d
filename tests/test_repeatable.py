"""Results that must not depend on how a table is split, and must follow the tables when they change."""

import os

from pyspark.sql import functions as F

from postsift.functions.labels import encode_labels
from postsift.operators.classify import FOREST_PARTITIONS, forest, masked_classifier, stable_order
from postsift.plans.common import training_version
from postsift.plans.recipe_svd import save_load_relevance_model, train_relevance_svd


def test_a_forest_does_not_depend_on_the_split_of_its_rows(spark):
    rows = spark.range(5_000).select(F.col("id").alias("_unit_id"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    rows = rows.withColumn("is_relevant_label", (F.col("a") + F.col("b") > 1).cast("int")).toPandas()
    found = []
    for parts in (2, 7):
        frame = spark.createDataFrame(rows).repartition(parts)
        train = stable_order(frame, spread_to=FOREST_PARTITIONS)
        assert train.rdd.getNumPartitions() == 5
        model = masked_classifier(["a", "b"], forest(num_trees=10)).fit(train)
        found.append({r._unit_id: r.probability_relevant for r in model.transform(frame).collect()})
    assert found[0] == found[1]


def test_large_integer_labels_pass_unchanged(spark):
    frame = spark.createDataFrame([(3_000_000_000,), (1,), (None,)], "y long")
    out = frame.select(encode_labels(F.col("y"), {1: 0}, frame.schema["y"].dataType).alias("y"))
    assert [r.y for r in out.collect()] == [3_000_000_000, 0, None]


def test_changed_tables_have_another_version(spark, sf001, tmp_path):
    names = ("train_posts", "market_topics", "word_vectors", "ascii_folds", "emoji_names")
    for name in names:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = training_version(spark, str(tmp_path))
    assert before == training_version(spark, sf001)
    spark.read.parquet(os.path.join(sf001, "train_posts.parquet")).limit(1).write.mode("append").parquet(str(tmp_path / "train_posts.parquet"))
    assert before != training_version(spark, str(tmp_path))


def test_hold_out_quality_and_the_saved_model(spark, sf001):
    quality = {r.split: r for r in train_relevance_svd(spark, sf001).collect()}
    assert quality["test"].auc_probability > 0.7
    scored = save_load_relevance_model(spark, sf001)
    assert scored.where("probability_relevant between 0 and 1").count() > 100
