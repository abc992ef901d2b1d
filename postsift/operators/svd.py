"""Truncated SVD of a table of vectors, fitted once and stored.

Fitting sums the uncentred cross-product matrix XᵀX: each Arrow batch adds
its own d×d block (one matrix product), each partition emits one row, and
Spark's ``Summarizer`` adds the partition rows in a partial/final
aggregation.  Only the d×d result reaches the driver, where its
eigen-decomposition gives the right singular vectors and singular values.
Projection is a dot product per component, in native expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import dot_literal
from ..session import ship_package
from .columns import require_columns


def _partial_gram(batches):
    total = None
    for batch in batches:
        col = batch.column(0)
        if col.null_count:
            col = col.filter(col.is_valid())
        if len(col) == 0:
            continue
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        x = flat.reshape(len(col), -1)
        block = x.T @ x
        total = block if total is None else total + block
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], type=pa.list_(pa.float64()))], ["g"])


def gram_vector(df: DataFrame, input_col: str) -> DataFrame:
    """One row, column ``gram``: XᵀX of the non-NULL vectors of ``input_col``, flattened row-major."""
    ship_package(df.sparkSession)
    vectors = df.select(F.col(input_col).cast("array<double>").alias("v")).where(F.col("v").isNotNull())
    partial = vectors.mapInArrow(_partial_gram, "g array<double>")
    return partial.select(vector_to_array(Summarizer.sum(array_to_vector("g"))).alias("gram"))


def gram_entries(df: DataFrame, input_col: str) -> DataFrame:
    """XᵀX as rows ``(i, j, value)`` of 0-based dimensions."""
    g = gram_vector(df, input_col)
    d = F.sqrt(F.size("gram")).cast("int")
    exploded = g.select(d.alias("d"), F.posexplode("gram").alias("pos", "value"))
    return exploded.select((F.col("pos") / F.col("d")).cast("int").alias("i"),
                           F.pmod(F.col("pos"), F.col("d")).cast("int").alias("j"), "value")


def top_right_singular_vectors(gram: np.ndarray, k: int):
    """Top-k right singular vectors and singular values from XᵀX; each vector's largest entry is positive."""
    sym = (gram + gram.T) / 2.0
    values, vectors = np.linalg.eigh(sym)
    order = np.argsort(values)[::-1][:k]
    basis = vectors[:, order].T.copy()
    for row in basis:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1.0
    singular = np.sqrt(np.clip(values[order], 0.0, None))
    return basis, singular


class TruncatedSVD(Estimator, HasInputCol, HasOutputCol):
    """Fit the top ``k`` right singular vectors of the (uncentred) vectors in ``inputCol``."""

    k = Param(Params._dummy(), "k", "number of components", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="embedding", outputCol="svd_features", k=5):
        super().__init__()
        self._setDefault(inputCol="embedding", outputCol="svd_features", k=5)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TruncatedSVDModel":
        require_columns(df, [self.getInputCol()])
        row = gram_vector(df, self.getInputCol()).first()
        if row is None or row["gram"] is None:
            raise ValueError("no non-NULL vectors to fit")
        flat = np.asarray(row["gram"], dtype=np.float64)
        # Partition sums arrive in any order; without the last digits the fitted basis doesn't depend on it.
        unit = float(np.abs(flat).max()) or 1.0
        flat = np.round(flat / unit, 12) * unit
        d = int(round(np.sqrt(flat.size)))
        basis, singular = top_right_singular_vectors(flat.reshape(d, d), self.getOrDefault(self.k))
        model = TruncatedSVDModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                  dim=d, basis=basis.ravel().tolist(), singularValues=singular.tolist())
        return self._copyValues(model)


class TruncatedSVDModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Project vectors onto a stored basis: ``outputCol`` is the array of component scores (no centring)."""

    dim = Param(Params._dummy(), "dim", "input vector length", TypeConverters.toInt)
    basis = Param(Params._dummy(), "basis", "components, row-major k×dim", TypeConverters.toListFloat)
    singularValues = Param(Params._dummy(), "singularValues", "singular values", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol="embedding", outputCol="svd_features", dim=None, basis=None, singularValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def components(self) -> np.ndarray:
        d = self.getOrDefault(self.dim)
        return np.asarray(self.getOrDefault(self.basis), dtype=np.float64).reshape(-1, d)

    def _transform(self, df: DataFrame) -> DataFrame:
        name = self.getInputCol()
        require_columns(df, [name])
        v = F.col(name)
        scores = F.array(*[dot_literal(v, row) for row in self.components()])
        checked = F.when(F.size(v) != self.getOrDefault(self.dim),
                         F.raise_error(F.lit(f"vector length differs from the fitted {self.getOrDefault(self.dim)}")))
        return df.withColumn(self.getOutputCol(), F.when(v.isNotNull(), F.coalesce(checked, scores)))
