"""Schemas of the post tables and the lookup tables."""

from pyspark.sql import types as T

MENTION = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
])

_POST_FIELDS = [
    T.StructField("category", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("topic", T.StringType()),
]
_POST_TAIL = [
    T.StructField("inclusion", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("taxonomies_lenses", T.StringType()),
    T.StructField("taxonomies", T.ArrayType(MENTION)),
]

# Labelled posts (training and hold-out tables).
LABELLED_POSTS = T.StructType(
    [T.StructField("_unit_id", T.LongType())]
    + _POST_FIELDS
    + [T.StructField("is_relevant", T.StringType())]
    + _POST_TAIL
)

# Unlabelled posts to score; the id is called source_id and is not unique.
LIVE_POSTS = T.StructType([T.StructField("source_id", T.LongType())] + _POST_FIELDS + _POST_TAIL)

WORD_VECTORS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

EMOJI_NAMES = T.StructType([
    T.StructField("sequence", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("code_points", T.IntegerType()),
])

ASCII_FOLDS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
])

MARKET_TOPICS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("zero_shot_label", T.StringType()),
    T.StructField("hypothesis_template", T.StringType()),
])
