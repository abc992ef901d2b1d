"""From raw documents to training sequences.

``run`` applies the stages of ``STAGES`` in order to the ``documents`` table of
a data folder.  Each stage takes what the one before kept, as a table on disk:

1. documents that fail the quality rules go;
2. lines that many sites share go, and with them documents of nothing else;
3. one document of each group of near duplicates stays;
4. personal data and secrets get surrogates;
5. the documents are tokenised and packed into sequences of 1,024 tokens; each
   piece comes with its token ids and its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.boilerplate import drop_shared_lines
from postsift.llm.frames import free_name
from postsift.llm.minhash import distinct_documents
from postsift.llm.packing import pack_documents
from postsift.llm.quality import good_documents
from postsift.llm.queries import SURROGATE_KEY, tokenizer_file
from postsift.llm.surrogates import replace_personal_data
from postsift.session import materialize
from postsift.sources import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    removed = free_name(docs, "removed")
    cut = drop_shared_lines(docs, removed_col=removed)
    return _measured(cut.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).drop(removed))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return distinct_documents(docs)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _measured(replace_personal_data(docs, SURROGATE_KEY))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
