"""Documents with nearly equal sets of word n-grams, by a join that depends on the size of the sets.

Two sets of similarity t differ in few n-grams.  Small sets therefore list all of
their subsets that can be what two similar sets have in common: subsets of a
fixed size, one for each way to leave out up to (1 - t) n of n elements.  Similar
sets meet in the list of a common subset, and there each one only has to be
linked to the smallest.

For large sets there are too many subsets.  Their n-grams are dealt to one part
more than two similar sets of that size can differ in, so one part at least is
equal, and each part has an inverted list of the sets that hold it.  Scanning
these lists leaves the sets that can have partners; see ``linking`` for how the
partners are found without comparing all members of a list.

The border between small and large is where the number of subsets to list exceeds
that of list entries to scan, measured on the sizes of the sets at hand.  Any
border gives the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..operators.components import connected_components
from .frames import text_blocks, texts_of
from .hashing import mix
from .linking import confirmed, links_in_lists, shingle_sets
from .minhash import PARITY_BITS, parity_sketch

#: Largest size of a small set; its subsets are counted in thousands.
LARGEST_SMALL = 40
#: Entries read for each part of a large set, next to one for each subset of a small one.
SCAN_COST = 8


def left_out(size: int, threshold_percent: int) -> int:
    """How many elements of a set can be missing from what it has in common with a similar one."""
    return size * (100 - threshold_percent) // 100


def n_subsets(size: int, threshold_percent: int) -> int:
    return sum(comb(size, k) for k in range(left_out(size, threshold_percent) + 1))


@cache
def _choices(size: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(size), k)), np.int64).reshape(comb(size, k), k)


def subset_keys(elements: np.ndarray, threshold_percent: int) -> np.ndarray:
    """A key for each subset that can be common to a similar set; its lowest 8 bits are the subset's size."""
    mixed = mix(elements.copy())
    total, n, keys = mixed.sum(dtype=np.uint64), len(elements), []
    for k in range(left_out(n, threshold_percent) + 1):
        sums = total - mixed[_choices(n, k)].sum(1, dtype=np.uint64)
        keys.append(mix(sums + np.uint64(n - k)) & ~np.uint64(255) | np.uint64(n - k))
    return np.concatenate(keys)


@cache
def size_classes(threshold_percent: int, largest: int) -> np.ndarray:
    """Lower ends of classes of sizes, such that similar sets are in the same or in neighbouring classes."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // threshold_percent + 1)
    return np.array([*ends, ends[-1] * 100 // threshold_percent + 1, 0])


def part_keys(elements: np.ndarray, threshold_percent: int) -> np.ndarray:
    """A key for each part of a set, once for the pairs with the next larger class and once for those with the smaller one."""
    ends = size_classes(threshold_percent, 1 << max(10, len(elements).bit_length()))
    own, keys = int(np.searchsorted(ends[:-1], len(elements), "right")) - 1, []
    for level in (own - 1, own):
        largest = int(ends[level + 2]) - 1
        parts = 2 * largest * (100 - threshold_percent) // (100 + threshold_percent) + 1
        mixed = mix(elements + np.uint64(level + 1))
        place = (mixed % np.uint64(parts)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(mixed[order]), dtype=np.uint64)])
        ends_of = np.cumsum(np.bincount(place, minlength=parts))
        sums = sums[ends_of] - sums[np.append(0, ends_of[:-1])]
        keys.append(mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(level + 1 << 32))) & ~np.uint64(255))
    return np.concatenate(keys)


def border_by_cost(sizes: dict[int, int], threshold_percent: int) -> int:
    """The size from which on sets are large, given the number of sets by size (up to those that are near ``LARGEST_SMALL``)."""
    def cost(border: int) -> int:
        listed = sum(n * n_subsets(size, threshold_percent) for size, n in sizes.items() if size * threshold_percent <= (border - 1) * 100)
        return listed + sum(n * len(part_keys(np.arange(size, dtype=np.uint64), threshold_percent)) * SCAN_COST for size, n in sizes.items() if size >= border)

    return min(range(2, LARGEST_SMALL + 2), key=cost)


def _sets(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit digest and the parity sketch of the set of each (id, text)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sets = shingle_sets(texts_of(block, "text"), shingle_words)
            digests = np.array([[s.sum(dtype=np.uint64), mix(s.copy()).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            parity = np.concatenate([parity_sketch(s) for s in sets])
            starts = np.arange(len(sets) + 1, dtype=np.int32) * (PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]),
                                              pa.array(digests[:, 1]), pa.ListArray.from_arrays(starts, parity)],
                                             ["id", "n_shingles", "digest_a", "digest_b", "parity"])

    return rows.mapInArrow(sign, "id long, n_shingles long, digest_a long, digest_b long, parity array<long>")


def _lists(rows: DataFrame, border: int, shingle_words: int, threshold_percent: int) -> DataFrame:
    """``id`` and the keys of all lists that the set of each (id, text) belongs to."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            keys = []
            for elements in shingle_sets(texts_of(block, "text"), shingle_words):
                n, own = len(elements), [np.zeros(0, np.uint64)]
                if 0 < n * threshold_percent <= (border - 1) * 100:
                    own.append(subset_keys(elements, threshold_percent))
                if n >= border:
                    own.append(part_keys(elements, threshold_percent))
                keys.append(np.concatenate(own).view(np.int64))
            starts = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.ListArray.from_arrays(starts, np.concatenate(keys))], ["id", "keys"])

    return rows.mapInArrow(find, "id long, keys array<long>")


def _possible(threshold_percent: int):
    def check(a: str, b: str) -> Column:
        """Whether sizes and parity sketches leave it possible that two sets are similar."""
        n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
        unshared = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64))
        return (100 * F.least(n, m) >= threshold_percent * F.greatest(n, m)) & (unshared * (100 + threshold_percent) <= (n + m) * (100 - threshold_percent))

    return check


def join_similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                      threshold_percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle_words``-grams have a Jaccard similarity of ``threshold_percent`` or more.

    Words end at ASCII white space and compare in lower case (A-Z); a text with
    fewer words is one n-gram of all of them.  Returns one row per row of
    ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id that
    can be reached over links.

    A null, empty or blank text has an empty set and is linked with nothing.  A
    row with a null id is its own group, with a null ``component_id``.  Rows that
    share an id are one document that holds the texts of all of them.  Ids must
    be integers; other columns are not used.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(_sets(rows, shingle_words), "sets")
    known, equal = sets.where("id is not null and n_shingles > 0"), ["n_shingles", "digest_a", "digest_b"]
    first = known.groupBy(*equal).agg(F.min("id").alias("first"))
    copies = materialize(known.select("id", *equal).join(first, equal).select("id", "n_shingles", "first").distinct(), "copies")
    distinct = copies.select(F.col("first").alias("id"), "n_shingles").distinct()
    small = distinct.where(F.col("n_shingles") * threshold_percent <= LARGEST_SMALL * 100)
    border = border_by_cost({r.n_shingles: r["count"] for r in small.groupBy("n_shingles").count().collect()}, threshold_percent)

    texts = rows.where("id is not null")
    found = _lists(texts, border, shingle_words, threshold_percent).join(distinct, "id")
    lists = materialize(found.select("id", "n_shingles", F.explode("keys").alias("list")), "lists")
    common = F.col("list").bitwiseAND(F.lit(255))
    subsets = lists.where(common > 0)
    least = subsets.groupBy("list").agg(F.min(F.struct("n_shingles", "id")).alias("least"), F.count("*").alias("n")).where("n > 1")
    union = F.col("n_shingles") + F.col("least.n_shingles") - common
    near = (subsets.join(least, "list").where((F.col("id") != F.col("least.id")) & (100 * common >= threshold_percent * union))
            .select(F.col("id").alias("a"), F.col("least.id").alias("b")).distinct())
    links = materialize(confirmed(near, texts, shingle_words, threshold_percent), "links")

    features = known.join(distinct.select("id"), "id", "left_semi").select("id", "n_shingles", "parity")
    links = links.union(links_in_lists(lists.where(common == 0).select("list", "id"), features, texts, _possible(threshold_percent),
                                       shingle_words, threshold_percent))
    links = links.union(copies.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = connected_components(links).withColumnRenamed("node", "id")
    return sets.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
