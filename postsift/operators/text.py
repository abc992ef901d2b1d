"""Text cleaning as a pipeline stage."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..sources.lookups import EmojiTable, FoldTable
from .columns import require_columns


class TextNormalizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Append the cleaned text of ``inputCol`` as ``outputCol`` (see ``functions.text.normalize_text``).

    The fold and emoji tables are Params, so a saved pipeline carries the exact
    tables it was built with.  The stage compiles to native expressions only.
    """

    foldSources = Param(Params._dummy(), "foldSources", "characters to fold", TypeConverters.toListString)
    foldTargets = Param(Params._dummy(), "foldTargets", "their ASCII replacements", TypeConverters.toListString)
    emojiSequences = Param(Params._dummy(), "emojiSequences", "emoji sequences", TypeConverters.toListString)
    emojiNames = Param(Params._dummy(), "emojiNames", "emoji names", TypeConverters.toListString)
    urlPattern = Param(Params._dummy(), "urlPattern", "Java regex of links to delete", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="message", outputCol="message_norm", foldSources=None, foldTargets=None,
                 emojiSequences=None, emojiNames=None, urlPattern=tx.URL_PATTERN):
        super().__init__()
        self._setDefault(inputCol="message", outputCol="message_norm", urlPattern=tx.URL_PATTERN)
        self._set(**self._input_kwargs)

    @classmethod
    def from_tables(cls, folds: FoldTable, emoji: EmojiTable, inputCol="message", outputCol="message_norm"):
        return cls(inputCol=inputCol, outputCol=outputCol, foldSources=list(folds.sources),
                   foldTargets=list(folds.targets), emojiSequences=list(emoji.sequences),
                   emojiNames=list(emoji.names))

    def expression(self, col):
        return tx.normalize_text(col, self.getOrDefault(self.foldSources), self.getOrDefault(self.foldTargets),
                                 self.getOrDefault(self.emojiSequences), self.getOrDefault(self.emojiNames),
                                 self.getOrDefault(self.urlPattern))

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.getInputCol()])
        return tx.normalize_column(df, self.getInputCol(), self.getOutputCol(),
                                   self.getOrDefault(self.foldSources), self.getOrDefault(self.foldTargets),
                                   self.getOrDefault(self.emojiSequences), self.getOrDefault(self.emojiNames),
                                   self.getOrDefault(self.urlPattern))
