"""One current version of every live post while files keep arriving.

Each micro-batch is reduced to its latest row per post and appended to a table
of changes; the current versions are the latest rows of that table.  Taking the
latest is the same in any order and any number of times.  A batch that is
repeated after a stop therefore changes nothing, and late files fall into place.
``compact`` writes the current versions as a table, which can start a new
table of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schemas import LIVE_POSTS

VERSION_COLUMNS = ["source_id", "category", "topic", "message", "date"]
_DATE_FORMS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?\z"


def post_time(date: Column) -> Column:
    """The time that a delivered date means, in UTC; NULL for other forms and impossible dates."""
    plain = F.regexp_replace(F.regexp_replace(date, "T", " "), "Z", "")
    return F.when(date.rlike(_DATE_FORMS), plain.try_cast("timestamp_ntz"))


def latest_versions(posts: DataFrame) -> DataFrame:
    """The row of each post with the latest time; ties go to the greater date text, message, category and topic."""
    row = F.struct(post_time(F.col("date")).alias("time"), "date", "message", "category", "topic")
    latest = posts.groupBy("source_id").agg(F.max(row).alias("latest"))
    return latest.select("source_id", *(F.col(f"latest.{c}") for c in VERSION_COLUMNS[1:]))


def collect_versions(spark: SparkSession, input_dir: str, changes_dir: str, checkpoint_dir: str, schema: T.StructType = LIVE_POSTS,
                     max_files_per_trigger: int | None = None) -> None:
    """Take in every file of ``input_dir`` that the checkpoint doesn't know yet, then return."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        latest_versions(batch.select(*VERSION_COLUMNS)).write.mode("append").parquet(changes_dir)

    query = (reader.parquet(input_dir).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def compact(spark: SparkSession, changes_dir: str, output_dir: str) -> DataFrame:
    """Write the current versions as a table of their own and return it."""
    latest_versions(spark.read.parquet(changes_dir)).write.parquet(output_dir)
    return spark.read.parquet(output_dir)
