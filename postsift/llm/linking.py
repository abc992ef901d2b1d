"""Links between similar sets of shingles that stand in common lists.

A list is any group of documents that may hold similar ones, and two similar
documents must share at least one.  Members of long lists are not compared pair
by pair:

1. each document is compared with the smallest id among all of its lists;
2. then with the smallest of each list, as far as it is in another component;
3. documents in lists that still hold several components are compared with
   those that share one of their rarest shingles.

The third step rests on the order of shingles by the number of these documents
that hold them: of two sets with similarity t, the rarest n - ceil(t n) + 1
shingles of each have one in common.  Documents that share a long passage and
differ in the rest have rarer shingles than those of the passage, so they never
meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..operators.components import connected_components
from .frames import text_blocks, texts_of
from .hashing import normal_words, shingle_hashes, word_hashes


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    return shingle_hashes(*word_hashes([normal_words(t) for t in texts]), size)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, threshold_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold.  An id that stands for several texts counts with each."""
    both = (pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text_a"):
            sets = []
            for name in ("text_a", "text_b"):
                unique = block.column(name).fill_null("").dictionary_encode()
                shingles = shingle_sets(unique.dictionary.to_pylist(), shingle_words)
                sets.append([shingles[i] for i in unique.indices.to_pylist()])
            keep = []
            for a, b in zip(*sets):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common > 0 and 100 * common >= threshold_percent * (len(a) + len(b) - common))
            yield block.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def rarest_shingles(docs: DataFrame, shingle_words: int, threshold_percent: int) -> DataFrame:
    """(shingle, id) for those of the rarest shingles of each (id, text) that another one holds."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sets = shingle_sets(texts_of(block, "text"), shingle_words)
            sizes = [len(s) for s in sets]
            owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays([block.column("id").take(owner), pa.array(np.repeat(sizes, sizes).astype(np.int64)),
                                              pa.array(np.concatenate(sets).view(np.int64))], ["id", "n", "shingle"])

    held = materialize(docs.select("id", "text").mapInArrow(explode, "id long, n long, shingle long"), "shingles")
    held_by = held.groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1")
    shared = held.join(held_by, "shingle").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("held_by", "shingle")))["shingle"].alias("shared"))
    # Shingles of one document alone come first and match nothing.
    length = F.col("n") - F.ceil(F.col("n") * threshold_percent / 100) + 1 - (F.col("n") - F.size("shared"))
    return shared.where(length > 0).select("id", F.explode(F.slice("shared", F.lit(1), length.cast("int"))).alias("shingle"))


def links_in_lists(lists: DataFrame, features: DataFrame, docs: DataFrame, possible: Callable[[str, str], Column],
                   shingle_words: int, threshold_percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents which share a list, directly or through others.

    ``lists`` has (list, id), ``docs`` (id, text) and ``features`` an id and what ``possible`` needs to rule out a pair,
    given the names of two sides.
    """
    heads = lists.groupBy("list").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head != last").select("list", "head")
    shared = materialize(lists.join(heads, "list"), "lists")

    def linked(pairs: DataFrame) -> DataFrame:
        likely = (pairs.join(features.alias("x"), F.col("a") == F.col("x.id")).join(features.alias("y"), F.col("b") == F.col("y.id"))
                  .where(possible("x", "y")).select("a", "b").distinct())
        return materialize(confirmed(materialize(likely, "candidates"), docs, shingle_words, threshold_percent), "links")

    def placed(rows: DataFrame, links: DataFrame) -> DataFrame:
        groups = connected_components(links).withColumnRenamed("node", "id")
        return rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    nearest = materialize(shared.where("id != head").groupBy(F.col("id").alias("a")).agg(F.min("head").alias("b")), "pairs")
    links = linked(nearest)
    groups = materialize(placed(shared.select("id").distinct(), links), "groups")
    others = (shared.join(groups, "id").join(groups.select(F.col("id").alias("head"), F.col("component").alias("head_component")), "head")
              .where("component != head_component").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct())
    links = links.union(linked(others.join(nearest, ["a", "b"], "left_anti")))

    groups = materialize(placed(shared.select("id").distinct(), links), "groups")
    members = shared.join(groups, "id")
    split = members.groupBy("list").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("list")
    still_open = materialize(members.join(split, "list").select("id", "component").distinct(), "open")
    rare = rarest_shingles(docs.join(still_open, "id", "left_semi"), shingle_words, threshold_percent)
    rare = materialize(rare.join(still_open, "id").join(features, "id"), "rare-shingles")
    x, y = rare.alias("x"), rare.alias("y")
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id"))
                    & (F.col("x.component") != F.col("y.component")) & possible("x", "y"))
    across = materialize(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "candidates")
    return links.union(materialize(confirmed(across, docs, shingle_words, threshold_percent), "links"))
