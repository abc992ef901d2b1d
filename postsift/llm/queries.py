"""The corpus operators over the whole ``documents`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns the operator's full
result, reduced to ids, numbers and digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .boilerplate import drop_shared_lines
from .byte_pairs import encoding_digests
from .centroids import cluster_vectors
from .language import identify_languages
from .minhash import near_duplicates
from .packing import pack_documents
from .quality import COUNTS, judge_quality
from .repeats import remove_repeats
from .suffix_tree import score_texts
from .set_join import join_similar_sets
from .surrogates import replace_personal_data

#: Key of the surrogates unless the environment variable SURROGATE_KEY holds a secret one.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "surrogates")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a public tokenizer's file; its folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of four words, and whether the document represents it."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to, as digests."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def held_out(column: str, parts: int, part: int):
    """Whether a row belongs to the held-out part, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == part, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a suffix-tree model that learned from nine tenths of them."""
    test = held_out("doc_id", 10, 0)
    scores = score_texts(read_table(spark, data_dir, "documents"), ~test)
    return scores.select("doc_id", test.alias("held_out"), *scores.columns[1:])


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    test = held_out("doc_id", 3, 1)
    found = identify_languages(read_table(spark, data_dir, "documents"), ~test)
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score", "accepted")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, distances from the language's usual text and the verdict for each document."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return drop_shared_lines(read_table(spark, data_dir, "documents"), removed_col="n_removed_lines")


def with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), SURROGATE_KEY, replaced_col="n_replaced")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for each vector, after three rounds of k-means."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def nearly_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of documents whose shingles of three words agree by nine tenths."""
    return join_similar_sets(read_table(spark, data_dir, "documents"), shingle_words=3, threshold_percent=90)
