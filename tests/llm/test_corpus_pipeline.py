"""All stages in order, over documents with nulls and repeated rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsift.llm.queries import tokenizer_file
from postsift.session import materialize


def test_stages_keep_the_columns_and_lose_no_good_document(spark, odd):
    docs = source = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = materialize(stage(spark, docs, odd), "stage")
        assert docs.columns == source.columns
        assert 0.7 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.count()

    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    pieces = packed.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "token_ids"))).alias("pieces"))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in pieces.limit(100).collect():  # the sequences hold the cleaned texts, each followed by its end
        ids = [i for piece in row.pieces for i in piece.token_ids]
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1], skip_special_tokens=False) == texts[row.doc_id]
