"""Score texts as they arrive.

A saved winning model is applied to a file stream of incoming texts; each
micro-batch is a narrow, stateless transformation (no watermark, nothing is
dropped for lateness) appended to a Parquet sink. The sink's commit log and
the query checkpoint make the output exactly-once: stopping the query and
starting it again from the same checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ironyml.plans.scoring import verdicts

INCOMING_SCHEMA = (
    "text_id bigint, posted_at timestamp, received_at timestamp, subreddit string, author string, text string"
)


def read_text_stream(spark: SparkSession, source: str, schema: str | StructType = INCOMING_SCHEMA,
                     files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files dropped into ``source`` (a folder
    or a glob). The schema is declared, never inferred."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def scored_stream(model: PipelineModel, texts: DataFrame, keep: tuple[str, ...] = ("text_id", "received_at"),
                  text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``prediction`` and ``verdict``; blank texts skipped."""
    return verdicts(model, texts, keep, text_col).select(*keep, "prediction", "verdict")


def start_scoring(
    spark: SparkSession,
    model: PipelineModel,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str | StructType = INCOMING_SCHEMA,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the scoring stream; with ``available_now`` it processes what has
    arrived and stops, so it can run as a scheduled job."""
    out = scored_stream(model, read_text_stream(spark, source, schema, files_per_trigger))
    writer = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_scoring_once(spark: SparkSession, model: PipelineModel, source: str, sink: str, checkpoint: str,
                     schema: str | StructType = INCOMING_SCHEMA) -> None:
    """Score everything that has arrived since the last run, then stop."""
    query = start_scoring(spark, model, source, sink, checkpoint, schema, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    """The scored rows committed to the sink so far."""
    return spark.read.parquet(sink)
