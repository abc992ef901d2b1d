"""Mean static word vector per post.

Tokens are extracted natively (``regexp_extract_all``).  The vector lookup
and the mean run in Arrow batches: with a vocabulary whose size is checked
against ``maxBroadcastBytes`` the matrix is broadcast once per executor and
each batch is one vectorised gather + segmented sum, so scoring needs no
shuffle at all.  A larger vocabulary takes the join path instead: distinct
texts are exploded into tokens, joined to the vocabulary and summed per
text, and the vectors are joined back by text (equal texts, equal vectors).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .columns import require_columns
from .persist import TableStateReadWrite

TOKEN_PATTERN = "[A-Za-z0-9_']+"
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: Rows whose token vectors a worker holds at once.
ROWS_AT_ONCE = 512


def tokens(text):
    """Maximal runs of ASCII letters, digits, ``_`` and ``'``, in order and with repeats."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _mean_vectors(token_lists: pd.Series, vocab: pd.Index, matrix: np.ndarray) -> pd.Series:
    """Mean of looked-up vectors per row; unknown tokens count as zero vectors, no tokens give zeros."""
    n, dim = len(token_lists), matrix.shape[1]
    present = token_lists.notna().to_numpy()
    lists = token_lists.to_numpy()
    lens = np.zeros(n, dtype=np.int64)
    lens[present] = [len(x) for x in lists[present]]
    means = np.zeros((n, dim), dtype=np.float64)
    nonempty = np.flatnonzero(lens)
    for start in range(0, len(nonempty), ROWS_AT_ONCE):
        rows = nonempty[start: start + ROWS_AT_ONCE]
        idx = vocab.get_indexer(np.concatenate([np.asarray(x, dtype=object) for x in lists[rows]]))
        idx[idx < 0] = matrix.shape[0] - 1  # the last row is the zero vector
        starts = np.cumsum(lens[rows]) - lens[rows]
        means[rows] = np.add.reduceat(matrix[idx], starts, axis=0) / lens[rows][:, None]
    out = [row for row in means]
    return pd.Series([o if p else None for o, p in zip(out, present)], index=token_lists.index, dtype=object)


class WordVectorEmbedder(Transformer, HasInputCol, HasOutputCol, TableStateReadWrite):
    """Append ``outputCol``: the element-wise mean of the token vectors of ``inputCol`` (array<double>).

    NULL text gives NULL; a text without tokens gives a zero vector.  Token
    matching is exact and case-sensitive.  The vocabulary is a
    ``(token string, vector array<float>)`` table with unique tokens.
    """

    dim = Param(Params._dummy(), "dim", "vector length", TypeConverters.toInt)
    maxBroadcastBytes = Param(Params._dummy(), "maxBroadcastBytes",
                              "largest vocabulary matrix shipped to executors", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="message_norm", outputCol="embedding", dim=None,
                 maxBroadcastBytes=DEFAULT_MAX_BROADCAST_BYTES):
        super().__init__()
        self._setDefault(inputCol="message_norm", outputCol="embedding",
                         maxBroadcastBytes=DEFAULT_MAX_BROADCAST_BYTES)
        self._set(**self._input_kwargs)
        self._vocabulary: DataFrame | None = None
        self._broadcast = None
        self._broadcast_ctx = None

    # -- state
    def setVocabulary(self, vocabulary: DataFrame) -> "WordVectorEmbedder":
        self._vocabulary = vocabulary.select(F.col("token").cast("string"), F.col("vector"))
        if not self.isSet(self.dim):
            first = self._vocabulary.select(F.size("vector").alias("n")).first()
            if first is None:
                raise ValueError("vocabulary is empty")
            self._set(dim=int(first["n"]))
        self._broadcast = None
        self._vocab_rows = None
        return self

    def state_names(self):
        return ["vocabulary"]

    def state_tables(self):
        return {"vocabulary": self._vocabulary}

    def set_state_tables(self, tables):
        self.setVocabulary(tables["vocabulary"])

    def copy(self, extra=None):
        that = super().copy(extra)
        that._vocabulary = self._vocabulary
        that._broadcast, that._broadcast_ctx = self._broadcast, self._broadcast_ctx
        that._vocab_rows = getattr(self, "_vocab_rows", None)
        return that

    # -- planning
    def _vocabulary_fits(self) -> bool:
        if getattr(self, "_vocab_rows", None) is None:
            self._vocab_rows = self._vocabulary.count()
        size = self._vocab_rows * (self.getOrDefault(self.dim) + 1) * 8
        return size <= self.getOrDefault(self.maxBroadcastBytes)

    def _shipped_vocabulary(self, spark):
        sc = spark.sparkContext
        if self._broadcast is not None and self._broadcast_ctx is sc:
            return self._broadcast
        pdf = self._vocabulary.toPandas()
        dim = self.getOrDefault(self.dim)
        if len(pdf) and not pdf["vector"].map(len).eq(dim).all():
            raise ValueError(f"vocabulary vectors are not all of length {dim}")
        if pdf["token"].duplicated().any():
            raise ValueError("vocabulary repeats a token")
        matrix = np.zeros((len(pdf) + 1, dim), dtype=np.float64)
        if len(pdf):
            matrix[:-1] = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
        self._broadcast = sc.broadcast((pd.Index(pdf["token"].to_numpy(dtype=object)), matrix))
        self._broadcast_ctx = sc
        return self._broadcast

    def _transform(self, df: DataFrame) -> DataFrame:
        if self._vocabulary is None:
            raise ValueError("WordVectorEmbedder has no vocabulary; call setVocabulary")
        name, out = self.getInputCol(), self.getOutputCol()
        require_columns(df, [name])
        if self._vocabulary_fits():
            ship_package(df.sparkSession)
            shipped = self._shipped_vocabulary(df.sparkSession)

            @F.pandas_udf(T.ArrayType(T.DoubleType()))
            def embed(token_lists: pd.Series) -> pd.Series:
                vocab, matrix = shipped.value
                return _mean_vectors(token_lists, vocab, matrix)

            # Otherwise a later filter on the vectors would clean and embed every text a second time, before this.
            return df.withColumn(out, embed.asNondeterministic()(tokens(F.col(name))))
        return self._transform_by_join(df, name, out)

    def _transform_by_join(self, df: DataFrame, name: str, out: str) -> DataFrame:
        dim = self.getOrDefault(self.dim)
        zeros = F.array(*[F.lit(0.0)] * dim)
        texts = df.select(F.col(name).alias("_text")).where(F.col("_text").isNotNull()).distinct()
        exploded = texts.select("_text", F.explode_outer(tokens(F.col("_text"))).alias("token"))
        vocab = self._vocabulary.select("token", F.col("vector").cast("array<double>").alias("_vec"))
        joined = exploded.join(vocab, "token", "left")
        vec = F.when(F.col("token").isNull(), None).otherwise(F.coalesce(F.col("_vec"), zeros))
        summed = (joined.groupBy("_text")
                  .agg(Summarizer.sum(array_to_vector(F.coalesce(vec, zeros))).alias("_sum"),
                       F.count("token").alias("_n")))
        mean = F.when(F.col("_n") == 0, zeros).otherwise(
            F.transform(vector_to_array(F.col("_sum")), lambda x: x / F.col("_n")))
        per_text = summed.select("_text", mean.alias(out))
        return df.join(per_text, df[name] == per_text["_text"], "left").drop("_text")
