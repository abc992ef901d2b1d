"""Score live posts as they arrive as files, with a fitted recipe-B model.

A file-source stream with an explicit schema feeds the same
``PipelineModel.transform`` as batch scoring, into a Parquet file sink.  The
checkpoint folder records which files each micro-batch read and which output
files it committed, so a query stopped at any point and started again with
the same checkpoint reprocesses nothing that was committed and skips nothing
that was not: exactly-once output, however files are grouped into batches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.classify import PREDICTION, PROBABILITY
from ..sources import align_live_id
from ..sources.schemas import LIVE_POSTS

SCORED_COLUMNS = ["_unit_id", "message_norm", PREDICTION, PROBABILITY]


def scored_stream(spark: SparkSession, model: PipelineModel, input_dir: str, schema: T.StructType = LIVE_POSTS,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of scores for Parquet files landing in ``input_dir``.

    A batch may be a single file, which one task reads; its posts are spread over the cluster's cores before they are scored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    live = align_live_id(reader.parquet(input_dir))
    posts = live.select("_unit_id", "message").repartition(spark.sparkContext.defaultParallelism)
    return model.transform(posts).select(*SCORED_COLUMNS)


def start_scoring(spark: SparkSession, model: PipelineModel, input_dir: str, output_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream into a Parquet sink at ``output_dir``.

    With ``available_now`` the query processes every file present at start
    (in batches of ``max_files_per_trigger``) and then stops; otherwise it
    keeps running and picks up new files as they land.
    """
    stream = scored_stream(spark, model, input_dir, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)


def run_until_caught_up(spark: SparkSession, model: PipelineModel, input_dir: str, output_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Score every file present now (resuming from the checkpoint) and wait for the query to finish."""
    query = start_scoring(spark, model, input_dir, output_dir, checkpoint_dir, max_files_per_trigger, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"scoring stream failed: {query.exception()}")
