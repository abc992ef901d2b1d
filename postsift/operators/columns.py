"""Column-shaping pipeline stages.

All stages are Spark ML Transformers with Params, so they nest in a
``Pipeline``/``PipelineModel`` and save and load with it.  Each does one
``select`` (a single projection Catalyst can collapse and prune through).
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import RELEVANCE_CODES, encode_labels
from ..functions.vectors import element


def require_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


class ColumnSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the listed columns in list order; a name the table lacks is an error."""

    columns = Param(Params._dummy(), "columns", "columns to keep, in order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, columns=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.columns)
        require_columns(df, cols)
        return df.select(*[F.col(f"`{c}`") for c in cols])


class ColumnRenamer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Rename columns (``existing[i]`` -> ``renamed[i]``), leaving all else as it is."""

    existing = Param(Params._dummy(), "existing", "names to rename", TypeConverters.toListString)
    renamed = Param(Params._dummy(), "renamed", "new names", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, existing=None, renamed=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        old, new = self.getOrDefault(self.existing), self.getOrDefault(self.renamed)
        require_columns(df, old)
        return df.withColumnsRenamed(dict(zip(old, new)))


class LabelEncoder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Map label values to integer codes by a fixed dictionary.

    A string miss gives NULL; an integer input passes a miss through unchanged.
    """

    keys = Param(Params._dummy(), "keys", "label values", TypeConverters.toList)
    codes = Param(Params._dummy(), "codes", "their integer codes", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, keys=None, codes=None):
        super().__init__()
        self._setDefault(keys=list(RELEVANCE_CODES), codes=list(RELEVANCE_CODES.values()))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        name = self.getInputCol()
        require_columns(df, [name])
        mapping = dict(zip(self.getOrDefault(self.keys), self.getOrDefault(self.codes)))
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.IntegralType):
            mapping = {int(k): v for k, v in mapping.items() if str(k).lstrip("-").isdigit()}
        return df.withColumn(self.getOutputCol(), encode_labels(F.col(name), mapping, dtype))


class VectorToColumns(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Spread the first ``k`` elements into ``<prefix>01..`` double columns and drop the vector."""

    k = Param(Params._dummy(), "k", "number of elements", TypeConverters.toInt)
    prefix = Param(Params._dummy(), "prefix", "output column prefix", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol=None, k=5, prefix="vec"):
        super().__init__()
        self._setDefault(k=5, prefix="vec")
        self._set(**self._input_kwargs)

    def output_columns(self) -> list[str]:
        p, k = self.getOrDefault(self.prefix), self.getOrDefault(self.k)
        return [f"{p}{i + 1:02d}" for i in range(k)]

    def _transform(self, df: DataFrame) -> DataFrame:
        name = self.getInputCol()
        require_columns(df, [name])
        arr = F.col(name)
        if isinstance(df.schema[name].dataType, VectorUDT):
            arr = vector_to_array(arr)
        keep = [F.col(f"`{c}`") for c in df.columns if c != name]
        spread = [element(arr, i).alias(c) for i, c in enumerate(self.output_columns())]
        return df.select(*keep, *spread)


class NullSafeAssembler(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pack numeric columns into one vector; a row with any NULL input gets a NULL vector and is kept."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to pack, in order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        require_columns(df, cols)
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        packed = array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))
        return df.withColumn(self.getOutputCol(), F.when(complete, packed))


class FillMissingVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Substitute a zero vector for a NULL one and record which rows were filled.

    Spark's predictors do not accept NULL features; the mask lets
    ``MaskColumns`` turn those rows' predictions back into NULL.
    """

    size = Param(Params._dummy(), "size", "vector length", TypeConverters.toInt)
    maskCol = Param(Params._dummy(), "maskCol", "flag column for filled rows", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="features_filled", size=None, maskCol="features_missing"):
        super().__init__()
        self._setDefault(maskCol="features_missing")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        name, n = self.getInputCol(), self.getOrDefault(self.size)
        zeros = array_to_vector(F.array(*[F.lit(0.0)] * n))
        return (df.withColumn(self.getOrDefault(self.maskCol), F.col(name).isNull())
                  .withColumn(self.getOutputCol(), F.coalesce(F.col(name), zeros)))


class MaskColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Set the listed columns to NULL where the mask column is true, then drop the mask."""

    columns = Param(Params._dummy(), "columns", "columns to mask", TypeConverters.toListString)
    maskCol = Param(Params._dummy(), "maskCol", "mask column", TypeConverters.toString)
    dropCols = Param(Params._dummy(), "dropCols", "helper columns to drop", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, columns=None, maskCol="features_missing", dropCols=None):
        super().__init__()
        self._setDefault(maskCol="features_missing", dropCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        mask = F.col(self.getOrDefault(self.maskCol))
        masked = {c: F.when(~mask, F.col(c)) for c in self.getOrDefault(self.columns) if c in df.columns}
        drop = [self.getOrDefault(self.maskCol)] + list(self.getOrDefault(self.dropCols))
        return df.withColumns(masked).drop(*drop)


class ProbabilityOfClass(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Extract one class's probability from a probability vector as a double column."""

    index = Param(Params._dummy(), "index", "class index", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="probability", outputCol="probability_relevant", index=1):
        super().__init__()
        self._setDefault(index=1)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col(self.getInputCol()))
        return df.withColumn(self.getOutputCol(), F.get(arr, self.getOrDefault(self.index)))


class NewColumnsOnly(Transformer):
    """Run a stage and keep only the columns it produced.

    Every input column is dropped by name, including one the stage overwrote
    in place, unless ``passthrough`` is set.
    """

    def __init__(self, stage: Transformer, passthrough: bool = False):
        super().__init__()
        self.stage = stage
        self.passthrough = passthrough

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.stage.transform(df)
        if self.passthrough:
            return out
        return out.drop(*df.columns)


def stage_chain(stages) -> PipelineModel:
    """An ordered, possibly nested list of stages as one unfitted-apply ``PipelineModel``.

    Inner lists become inner chains; an empty list is the identity.  The chain
    builds a plan only; nothing runs until the result is read.
    """
    built = [stage_chain(s) if isinstance(s, (list, tuple)) else s for s in stages]
    return PipelineModel(built)


def feature_names_out(chain: Transformer, dataset: DataFrame | None = None) -> list[str] | None:
    """Output column names of ``chain`` on ``dataset``; ``None`` when there is no input yet."""
    if dataset is None:
        return None
    return list(chain.transform(dataset).columns)
