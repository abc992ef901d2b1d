"""Shared pieces of the jobs: the data folder's tables and the stages built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.text import TextNormalizer
from ..sources import read_emoji, read_folds, read_labelled_posts, read_live_aligned, read_live_posts, read_table
from ..sources import schemas


class DataFolder:
    """The tables of one data folder (``<name>.parquet`` files) and stages built from its lookups."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def train(self) -> DataFrame:
        return read_labelled_posts(self.spark, self.data_dir, "train_posts")

    def test(self) -> DataFrame:
        return read_labelled_posts(self.spark, self.data_dir, "test_posts")

    def live(self) -> DataFrame:
        return read_live_posts(self.spark, self.data_dir)

    def live_aligned(self) -> DataFrame:
        return read_live_aligned(self.spark, self.data_dir)

    def word_vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "word_vectors", schemas.WORD_VECTORS)

    def market_topics(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "market_topics", schemas.MARKET_TOPICS)

    @cached_property
    def folds(self):
        return read_folds(self.spark, self.data_dir)

    @cached_property
    def emoji(self):
        return read_emoji(self.spark, self.data_dir)

    def normalizer(self, inputCol: str = "message", outputCol: str = "message_norm") -> TextNormalizer:
        return TextNormalizer.from_tables(self.folds, self.emoji, inputCol=inputCol, outputCol=outputCol)

    def normalize(self, df: DataFrame, inputCol: str = "message", outputCol: str = "message_norm") -> DataFrame:
        return self.normalizer(inputCol, outputCol).transform(df)


def labelled_splits(folder: DataFolder) -> DataFrame:
    """Training and hold-out posts in one table with a ``split`` column ('train' / 'test')."""
    return (folder.train().withColumn("split", F.lit("train"))
            .unionByName(folder.test().withColumn("split", F.lit("test"))))


def training_version(spark: SparkSession, data_dir: str) -> tuple:
    """A digest of the tables that models learn from: what is remembered about a folder ends when they change."""
    version = []
    for name in ("train_posts", "market_topics", "word_vectors", "ascii_folds", "emoji_names"):
        table = read_table(spark, data_dir, name)
        version += table.agg(F.count("*"), F.bit_xor(F.xxhash64(*table.columns))).first()
    return tuple(version)
