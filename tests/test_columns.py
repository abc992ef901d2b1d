"""Column stages: selection, renaming, label codes, vector spreading, assembly, wrapping and chaining."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from postsift.operators.columns import (ColumnSelector, LabelEncoder, NewColumnsOnly, NullSafeAssembler,
                                        VectorToColumns)
from postsift.plans import recipe_svd
from postsift.plans.common import DataFolder


def test_missing_column_fails_before_reading(spark):
    df = spark.createDataFrame([(1, "a")], "_unit_id long, message string")
    with pytest.raises(ValueError):
        ColumnSelector(columns=["_unit_id", "Message"]).transform(df)


def test_label_codes(spark):
    df = spark.createDataFrame([("relevant",), ("irrelevant",), ("maybe",), (None,), ("Relevant",), ("irrelevant ",)],
                               "is_relevant string")
    got = [r[0] for r in LabelEncoder(inputCol="is_relevant", outputCol="y").transform(df).select("y").collect()]
    assert got == [1, 0, None, None, None, None]


def test_integer_labels_pass_through(spark):
    df = spark.createDataFrame([(1,), (7,)], "y int")
    enc = LabelEncoder(inputCol="y", outputCol="code", keys=["1"], codes=[0])
    assert [r[0] for r in enc.transform(df).select("code").collect()] == [0, 7]


def test_vector_to_columns_short_and_null(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("b", None)], "t string, v array<float>")
    out = VectorToColumns(inputCol="v", k=3, prefix="c").transform(df).orderBy("t").collect()
    assert out[0].asDict() == {"t": "a", "c01": 1.0, "c02": 2.0, "c03": None}
    assert out[1].asDict() == {"t": "b", "c01": None, "c02": None, "c03": None}


def test_assembler_keeps_null_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0)], "a double, b double")
    out = NullSafeAssembler(inputCols=["b", "a"], outputCol="f").transform(df).collect()
    assert out[0].f == Vectors.dense([2.0, 1.0]) and out[1].f is None


def test_new_columns_only(spark, sf001):
    folder = DataFolder(spark, sf001)
    posts = folder.train().select("_unit_id", "message")
    assert NewColumnsOnly(folder.normalizer()).transform(posts).columns == ["message_norm"]
    assert NewColumnsOnly(folder.normalizer(), passthrough=True).transform(posts).columns == \
        ["_unit_id", "message", "message_norm"]
    in_place = NewColumnsOnly(folder.normalizer("message", "message")).transform(posts)
    assert in_place.columns == []


def test_attach_features_keeps_every_row(spark, sf001):
    folder = DataFolder(spark, sf001)
    posts = folder.train().select("_unit_id", "message").withColumn("id", F.lit(42)).repartition(3)
    feats = recipe_svd.word_vector_embed(spark, sf001).repartition(5)
    joined = posts.join(feats, "_unit_id", "left")
    assert joined.count() == posts.count()
    assert joined.select("_unit_id").distinct().count() == posts.count()
    assert joined.where(F.col("id") != 42).count() == 0
