"""Finding the posts that name a market's topics, the step before relevance scoring."""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_dir
from ..sources.lookups import bounded_rows
from .common import DataFolder

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
HITS = "array<struct<category:string,topic:string,start:long,end:long,mention:string>>"


def keyword_automaton(topics: list[tuple[str, str]]) -> ahocorasick.Automaton:
    """An automaton that finds all (category, topic) pairs in one pass over a text, however many there are."""
    automaton, named = ahocorasick.Automaton(), {}
    for category, topic in topics:
        if topic:
            named.setdefault(topic.translate(_LOWER), []).append((category, topic))
    for word, pairs in named.items():
        automaton.add_word(word, (len(word), pairs))
    automaton.make_automaton()
    return automaton


def _in_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal() or text[at] == "_")


def find_keywords(automaton: ahocorasick.Automaton, text: str | None) -> list[tuple]:
    """(category, topic, start, end, mention) of each topic that stands in ``text`` as a whole word or its plural with s.

    A-Z and a-z are the same; hits may overlap.  Positions count code points.
    """
    hits = []
    if text and len(automaton):
        for last, (length, pairs) in automaton.iter(text.translate(_LOWER)):
            start, end = last + 1 - length, last + 1
            end += text[end: end + 1] in ("s", "S")
            if not _in_word(text, start - 1) and not _in_word(text, end):
                hits += [(category, topic, start, end, text[start:end]) for category, topic in pairs]
    return hits


def with_keyword_hits(posts: DataFrame, topics: DataFrame, text_col: str = "message", output_col: str = "hits") -> DataFrame:
    """Append the topics that each text names; the table of topics is sent to the workers after a check of its size."""
    ship_package(posts.sparkSession)
    shared = posts.sparkSession.sparkContext.broadcast(sorted({(r.category, r.topic) for r in bounded_rows(topics.select("category", "topic"))}))
    built: list = []

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(keyword_automaton(shared.value))
        names = ("category", "topic", "start", "end", "mention")
        return pd.Series([[dict(zip(names, hit)) for hit in find_keywords(built[0], text)] for text in texts], dtype=object)

    return posts.withColumn(output_col, search(text_col))


def match_topic_keywords(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every mention of a market's topics in the live posts; the posts themselves are written per market.

    A post that names topics of several markets is written for each of them,
    with its hits there.
    """
    folder = DataFolder(spark, data_dir)
    found = with_keyword_hits(folder.live().withColumnRenamed("category", "found_for"), folder.market_topics())
    found = found.where(F.size("hits") > 0).withColumn("category", F.explode(F.array_distinct("hits.category")))
    own = F.filter("hits", lambda hit: hit["category"] == F.col("category"))
    path = output_dir or work_dir(spark, "matched_posts")
    found.withColumn("hits", own).write.partitionBy("category").parquet(path)
    hits = spark.read.parquet(path).select("source_id", F.explode("hits").alias("hit"))
    return hits.select("source_id", "hit.*").distinct()
