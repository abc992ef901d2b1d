"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed letter pairs and triples, normalised
to length 1.  Each language's sample is clustered into ``CENTROIDS`` groups
(spherical k-means), since texts of one language may be of several sorts.  A
text gets the language of the centroid with the highest cosine; below
``MIN_COSINE`` the answer counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .frames import text_blocks, texts_of

DIMENSIONS = 2048
CENTROIDS = 4
#: Training texts per language; more don't move the centroids. A language with fewer uses all it has.
SAMPLE_PER_LANGUAGE = 2_000
ROUNDS = 10
MIN_COSINE = 0.2
UNDETERMINED = "und"

#: Texts per array of vectors in a worker.
_ROWS = 512
_NOT_TEXT = {ord(c): " " for c in "0123456789.,;:!?#*$%&|<>()[]{}\"'=+-_/\\@\n\t\r"}


def gram_counts(texts: list[str]) -> np.ndarray:
    """For each text the log-damped counts of its letter pairs and triples, hashed to ``DIMENSIONS`` places."""
    data = [" ".join(t.lower().translate(_NOT_TEXT).split()).encode() for t in texts]
    letters = np.frombuffer(b"  " + b"  ".join(data) + b"   ", np.uint8).astype(np.uint32)
    sizes = np.array([len(d) + 2 for d in data])
    row = np.repeat(np.arange(len(texts)), sizes)
    n = len(row)
    pairs = letters[1: n + 1] << np.uint32(8) | letters[2: n + 2]
    triples = letters[:n] << np.uint32(16) | pairs
    out = np.zeros(len(texts) * DIMENSIONS)
    for grams, factor in ((pairs, 0x9E3779B1), (triples, 0x85EBCA6B)):
        place = (grams * np.uint32(factor)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
        out += np.bincount(row * DIMENSIONS + place, minlength=len(out))
    return np.log1p(out).reshape(len(texts), DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, each started at the vector farthest from those before."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres


def fit_centroids(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, centroids and inverse document frequencies from labelled (id, text, lang)."""
    labelled = docs.where("text is not null and lang is not null")
    shares = labelled.groupBy("lang").count().select("lang", (F.lit(SAMPLE_PER_LANGUAGE) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text")  # one row per language

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            for at in range(0, block.num_rows, _ROWS):
                part = block.slice(at, _ROWS)
                rows = gram_counts(texts_of(part, "text")).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "vector"])

    sample = materialize(sample.mapInArrow(vectors, "lang string, vector binary"), "language-sample")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for v in batch.column("vector"):
                total += np.frombuffer(v.as_buffer(), np.float32) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(np.append(total, n))], ["place", "docs"])

    counted = sample.select("vector").mapInArrow(present, "place long, docs double").groupBy("place").agg(F.sum("docs").alias("docs"))
    counted = np.array([r.docs for r in counted.orderBy("place").collect()])
    if not len(counted) or not counted[-1]:
        return [], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS)
    idf = np.log((1 + counted[-1]) / (1 + counted[:-1])) + 0.1

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        rows = _unit(np.stack([np.frombuffer(v, np.float32) for v in group["vector"]]) * idf)
        centres = cluster(rows, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "vector": [c.tolist() for c in centres]})

    centres = sample.groupBy("lang").applyInPandas(centre, "lang string, vector array<double>").toPandas()
    centres = centres.sort_values(["lang"], kind="stable")
    return centres["lang"].tolist(), np.array(centres["vector"].tolist()), idf


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """The language of every whole text, learned from the rows of ``training`` that have a language.

    Returns the id, ``lang_pred``, ``score`` (cosine with the nearest centroid,
    0 to 1) and ``accepted`` (whether that is close enough to be trusted).  A
    null text or one without a letter is ``und`` with score 0, and so is every
    text if there is nothing to learn from.  Rows with a null or repeated id are
    judged like any other; other columns are not returned.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    shared = docs.sparkSession.sparkContext.broadcast(fit_centroids(rows.where("training").select("id", "text", "lang")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centres, idf = shared.value
        for block in text_blocks(batches, "text"):
            for at in range(0, block.num_rows, _ROWS):
                part = block.slice(at, _ROWS)
                spelled = np.array(part.column("spelled").to_pylist())
                if languages:
                    cosines = _unit(gram_counts(texts_of(part, "text")) * idf) @ centres.T
                    best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1) * spelled
                    names = [languages[i] if ok else UNDETERMINED for i, ok in zip(best, spelled)]
                else:
                    names, score = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(score),
                                                  pa.array(score >= MIN_COSINE)], ["id", "lang_pred", "score", "accepted"])

    id_type = rows.schema["id"].dataType.simpleString()
    spelled = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spelled")
    out = rows.select("id", "text", spelled).mapInArrow(predict, f"id {id_type}, lang_pred string, score double, accepted boolean")
    return out.withColumnRenamed("id", id_col)
