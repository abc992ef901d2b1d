"""Readers for the post tables.

Tables are read with an explicit schema wherever one is known, so that no
inference job runs and a drifted file fails loudly instead of silently
changing types.  Parquet scans keep Spark's column pruning and filter
pushdown: callers select what they need after reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster when it yields fewer splits than there are cores.

    A table stored as one large row group is read by a single task, and
    every per-row stage after it would run in that task too.  Large tables
    of many files already have enough splits and are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_labelled_posts(spark: SparkSession, data_dir: str, name: str = "train_posts") -> DataFrame:
    """Labelled posts, read with the labelled-post schema (nested mentions included)."""
    return spread(read_table(spark, data_dir, name, schemas.LABELLED_POSTS))


def read_live_posts(spark: SparkSession, data_dir: str, name: str = "live_posts") -> DataFrame:
    """The unlabelled live table as stored (id column ``source_id``)."""
    return spread(read_table(spark, data_dir, name, schemas.LIVE_POSTS))


def align_live_id(live: DataFrame) -> DataFrame:
    """Rename the live table's ``source_id`` to the training schema's ``_unit_id``."""
    return live.withColumnsRenamed({"source_id": "_unit_id"})


def read_live_aligned(spark: SparkSession, data_dir: str, name: str = "live_posts") -> DataFrame:
    return align_live_id(read_live_posts(spark, data_dir, name))


def read_posts_json(spark: SparkSession, path: str, schema: T.StructType | None = schemas.LABELLED_POSTS) -> DataFrame:
    """Posts stored as UTF-8 JSON lines.  With ``schema=None`` the schema is inferred (one extra pass)."""
    reader = spark.read.option("encoding", "UTF-8").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
