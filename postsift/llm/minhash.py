"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every document gets ``HASHES`` minima over its shingles.  Bands of
``BAND_ROWS`` whole minima bring candidates together; of each minimum only the
two lowest bits are kept, packed into 64-bit planes, so that two documents'
likeness is estimated by counting bits.  A parity sketch of the set then gives
a sure lower bound of how many shingles two documents don't share, which ends
most comparisons between edited copies of one text that differ a little too
much.  What passes is compared on the full sets.  Two documents of similarity 0.8 share no band with a probability of
3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..operators.components import connected_components
from .frames import packed_rows, text_blocks, texts_of, unpacked
from .hashing import mix, normal_words, shingle_hashes, word_hashes
from .linking import links_in_lists

HASHES = 192
BAND_ROWS = 5
BANDS = HASHES // BAND_ROWS
PLANES = HASHES // 64
#: Bits of the parity sketch; it decides best for sets of up to about twice as many shingles.
PARITY_BITS = 1024
#: Standard errors below the threshold at which an estimate still leads to a comparison of full sets.
MARGIN = 5.5

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_TERMS = mix(np.arange(1_001, HASHES + 1_001, dtype=np.uint64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of 64-bit shingle hashes."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at: at + 512, None] * _FACTORS
        part += _TERMS
        part ^= part >> np.uint64(29)
        np.minimum(least, part.min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; different bands never share one but by accident."""
    rows = least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS]
    return mix(rows.sum(axis=1) + _TERMS[:BANDS]).view(np.int64)


def bit_planes(least: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, then their second bits, 64 to an integer."""
    mixed = mix(least.copy())
    bits = np.stack([mixed & np.uint64(1), mixed >> np.uint64(1) & np.uint64(1)]).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` buckets of shingles, whether it holds an odd number of them, 64 to an integer.

    A shingle in both of two sets changes both sketches alike, so they differ
    in at most as many bits as there are shingles in one set only.
    """
    held = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit digest of the set, band keys, bit planes and parity sketch of each row of (id, text)."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words, counts = word_hashes([normal_words(t) for t in texts_of(block, "text")])
            n, first, second, bands, planes, parity = [], [], [], [], [], []
            for shingles in shingle_hashes(words, counts, shingle_words):
                n.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64))
                second.append(mix(shingles.copy()).sum(dtype=np.uint64))
                least = minima(shingles)
                bands.append(band_keys(least) if n[-1] else np.zeros(0, np.int64))
                planes.append(bit_planes(least))
                parity.append(parity_sketch(shingles))
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(n, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)),
                 pa.ListArray.from_arrays(ends, np.concatenate(bands)),
                 *(pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * len(x[0]), np.concatenate(x))
                   for x in (planes, parity))],
                ["id", "n_shingles", "digest_a", "digest_b", "bands", "planes", "parity"])

    return docs.mapInArrow(sign, "id long, n_shingles long, digest_a long, digest_b long, "
                                 "bands array<long>, planes array<long>, parity array<long>")


def estimated_likeness(a: str, b: str):
    """Jaccard similarity estimated from two ``planes`` columns, corrected for bits that agree by chance (1 in 4)."""
    differ = F.lit(0)
    for k in range(PLANES):
        low, high = (F.col(f"{a}.planes")[i].bitwiseXOR(F.col(f"{b}.planes")[i]) for i in (k, k + PLANES))
        differ = differ + F.bit_count(low.bitwiseOR(high))
    return 1 - differ * (4 / 3 / HASHES)


def _similar(a: str, b: str, threshold_percent: int) -> Column:
    """Whether set sizes, estimate and parity sketches leave it possible that two rows reach the threshold."""
    threshold = threshold_percent / 100
    agree = threshold + (1 - threshold) / 4
    lowest = threshold - MARGIN * (4 / 3) * (agree * (1 - agree) / HASHES) ** 0.5
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    unshared = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64))
    return ((100 * F.least(*sizes) >= threshold_percent * F.greatest(*sizes)) & (estimated_likeness(a, b) >= lowest)
            & (unshared * (100 + threshold_percent) <= (sizes[0] + sizes[1]) * (100 - threshold_percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, threshold_percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of ``threshold_percent`` or more.

    Words end at ASCII white space and compare in lower case (A-Z).  Returns one
    row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links) and ``kept`` (whether that is
    the row's own id).

    Each group of equal sets takes part once; ``linking`` says how the documents
    of a band's bucket are compared.

    A null, empty or blank text has no shingles and is linked with nothing.  A
    row with a null id is its own group: ``component_id`` null, ``kept`` true.
    Rows that share an id are one document that holds the texts of all of them.
    Ids must be integers.  Other columns are not returned.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(signatures(rows, shingle_words), "signatures")
    known = signed.where("id is not null and n_shingles > 0")
    equal = ["n_shingles", "digest_a", "digest_b"]
    first = known.groupBy(*equal).agg(F.min("id").alias("first"))
    copies = materialize(known.select("id", *equal).join(first, equal).select("id", "first").distinct(), "copies")
    alone = known.join(copies.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    features = alone.select("id", "n_shingles", "planes", "parity")
    buckets = alone.select(F.explode("bands").alias("list"), "id")
    links = links_in_lists(buckets, features, rows.where("id is not null"), partial(_similar, threshold_percent=threshold_percent),
                           shingle_words, threshold_percent)
    labels = connected_components(links.union(copies.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return (signed.select("id", "n_shingles").join(labels.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 5, threshold_percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    That is the one with the smallest id.  Of several rows with that id, one of
    each text stays.  Rows with a null id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, threshold_percent)
    gone = groups.where("not kept").select(F.col(id_col).cast("long").alias("gone")).distinct()
    rows = packed_rows(docs, id=id_col, text=text_col)
    left = rows.join(gone, F.col("id").cast("long") == F.col("gone"), "left_anti")
    repeated = left.groupBy("id").count().where("id is not null and count > 1").select("id")
    once = left.join(repeated, "id", "left_semi").groupBy("id", F.sha2("text", 256)).agg(F.min("row").alias("row"))
    return unpacked(left.join(repeated, "id", "left_anti").select("row").unionByName(once.select("row")), docs.columns)
