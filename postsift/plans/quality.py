"""Data-quality jobs on the labelled posts: split by text hash, with or without the class balance kept, and train/test leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import LabelEncoder
from ..operators.numbering import numbered
from ..session import materialize, work_dir
from .common import DataFolder


def text_hash_bucket(text: Column, buckets: int = 5) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, read as an unsigned integer, modulo ``buckets``."""
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets))


def text_hash_split(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """Assign every labelled post to train or test by a hash of its cleaned text.

    Copies of one text always land on the same side, so hold-out scores are
    not flattered by reposts.  A pure per-row expression: no shuffle.
    """
    folder = DataFolder(spark, data_dir)
    posts = (folder.train().select(F.lit("train_posts").alias("source"), "_unit_id", "message")
             .unionByName(folder.test().select(F.lit("test_posts").alias("source"), "_unit_id", "message"))
             .where(F.col("message").isNotNull()))
    cleaned = folder.normalize(posts)
    split = F.when(text_hash_bucket(F.col("message_norm"), buckets) == 0, "test").otherwise("train")
    return cleaned.select("source", "_unit_id", split.alias("split"))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out posts whose cleaned text also occurs among the training posts.

    Training texts are first reduced to one row per (text, label) with its
    count, so a heavily copied text is one row per label before the join.
    """
    folder = DataFolder(spark, data_dir)
    train = folder.normalize(folder.train().select("is_relevant", "message"))
    train_texts = (train.where(F.col("message_norm").isNotNull() & (F.col("message_norm") != ""))
                   .groupBy("message_norm", F.col("is_relevant").alias("train_label"))
                   .agg(F.count(F.lit(1)).alias("n")))
    test = folder.normalize(folder.test().select("_unit_id", "is_relevant", "message"))
    matched = test.join(train_texts, "message_norm", "inner")
    same = F.coalesce(F.col("is_relevant") == F.col("train_label"), F.lit(False))
    return (matched.groupBy("_unit_id")
            .agg(F.sum("n").cast("long").alias("train_copies"), F.max(same).alias("same_label")))


def stratified_text_split(spark: SparkSession, data_dir: str, every: int = 5, balance_dir: str | None = None) -> DataFrame:
    """Assign every labelled post to train or test so that each topic keeps its share of relevant posts on both sides.

    Copies of a cleaned text stay together: a text counts with the market, topic
    and label of its post with the smallest id.  The texts of a topic are ordered
    by label and by a hash, and the second of each ``every`` goes to the test side.
    Also writes the class balance per market, topic and side, and fails if a
    topic with two texts or more is missing on one side.
    """
    folder = DataFolder(spark, data_dir)
    columns = ["_unit_id", "category", "topic", "is_relevant", "message"]
    posts = (folder.train().select(F.lit("train_posts").alias("source"), *columns)
             .unionByName(folder.test().select(F.lit("test_posts").alias("source"), *columns)).where(F.col("message").isNotNull()))
    posts = LabelEncoder(inputCol="is_relevant", outputCol="code").transform(folder.normalize(posts).drop("message"))
    posts = materialize(posts, "labelled-posts")
    first = F.min(F.struct("_unit_id", "source", "category", "topic", "code"))  # of equal ids, the test post comes first
    texts = posts.groupBy("message_norm").agg(first.alias("first")).select("message_norm", "first.category", "first.topic", "first.code")
    texts = numbered(texts.withColumn("hash", F.md5("message_norm")), by=["category", "topic"], order=["code", "hash"])
    side = F.when(F.col("number") % every == 2 % every, "test").otherwise("train")
    texts = materialize(texts.select("message_norm", "category", "topic", "code", side.alias("split")), "split-texts")

    balance_path = balance_dir or work_dir(spark, "class_balance")
    texts.groupBy("category", "topic", "split").agg(
        F.count("*").alias("texts"), *(F.count_if(F.col("code") == c).alias(n) for c, n in ((1, "relevant"), (0, "irrelevant")))).write.parquet(balance_path)
    sides = spark.read.parquet(balance_path).groupBy("category", "topic").agg(F.sum("texts").alias("texts"), F.count("*").alias("sides"))
    missing = sides.where("texts > 1 and sides < 2").first()
    if missing:
        raise ValueError(f"all texts of topic {missing.topic!r} in {missing.category!r} are on one side")
    return posts.join(texts.select("message_norm", "split"), "message_norm").select("source", "_unit_id", "split")
