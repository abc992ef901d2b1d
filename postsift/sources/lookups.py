"""The small lookup tables that parameterise text cleaning and scoring.

Lookup tables (ASCII folds, emoji names, market topics) are fixed in size and
are compiled into Spark expressions or model parameters.  Each read is bounded:
a table larger than its limit raises instead of being pulled to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from . import schemas
from .readers import read_table

MAX_LOOKUP_ROWS = 20_000


def bounded_rows(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list:
    """Collect a lookup table, refusing one with more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table has more than {limit} rows; it is not a lookup table")
    return rows


@dataclass(frozen=True)
class FoldTable:
    sources: tuple[str, ...]
    targets: tuple[str, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FoldTable":
        rows = sorted((r["source"], r["target"]) for r in bounded_rows(df.select("source", "target")))
        return cls(tuple(r[0] for r in rows), tuple(r[1] for r in rows))


@dataclass(frozen=True)
class EmojiTable:
    sequences: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "EmojiTable":
        rows = sorted((r["sequence"], r["name"]) for r in bounded_rows(df.select("sequence", "name")))
        return cls(tuple(r[0] for r in rows), tuple(r[1] for r in rows))


def read_folds(spark: SparkSession, data_dir: str) -> FoldTable:
    return FoldTable.from_frame(read_table(spark, data_dir, "ascii_folds", schemas.ASCII_FOLDS))


def read_emoji(spark: SparkSession, data_dir: str) -> EmojiTable:
    return EmojiTable.from_frame(read_table(spark, data_dir, "emoji_names", schemas.EMOJI_NAMES))


def read_market_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market topics, one row per (category, topic); the table repeats equal rows."""
    return read_table(spark, data_dir, "market_topics", schemas.MARKET_TOPICS).dropDuplicates(["category", "topic"])
