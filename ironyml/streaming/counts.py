"""Running counts over streams: word frequencies, class balance and daily verdicts.

Counts are stateful streaming aggregations: the running totals live in the
query's state store inside its checkpoint, so a restart resumes from them.
Each micro-batch's updated totals are appended to a Parquet table together
with the batch id. A batch re-run after a failure appends the very same
totals again, so the current count of a key - the row of its highest batch
id - never double-counts. The totals only grow, which readers may rely on.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ironyml.functions.text import has_text, space_words
from ironyml.operators.filters import is_trainable
from ironyml.streaming.scoring import read_text_stream, scored_stream

COMMENTS_SCHEMA = (
    "comment_id bigint, label int, comment string, author string, subreddit string, score int, ups int, "
    "downs int, date string, created_utc string, parent_comment string"
)
BATCH_COL = "batch_id"


def _append_batches(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    return write


def _run(updates: DataFrame, sink: str, checkpoint: str) -> None:
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batches(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def word_count_updates(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Running ``word, n`` over non-blank texts (words split at single spaces)."""
    words = texts.where(has_text(text_col)).select(F.explode(space_words(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def class_balance_updates(comments: DataFrame) -> DataFrame:
    """Running ``n_total, n_positive`` over trainable comments."""
    valid = comments.where(is_trainable())
    return valid.groupBy().agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("label") == 1).alias("n_positive")
    )


def verdict_updates(model: PipelineModel, texts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Running ``day, n_texts, n_sarcastic`` over non-blank texts, by UTC day of posting
    and the columns ``by``.

    A text counts once however often and late it is delivered, so the state
    holds every ``text_id`` seen.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86400).cast("int"))
    scored = scored_stream(model, texts, keep=("text_id", "posted_at", *by)).dropDuplicates(["text_id"])
    return scored.groupBy(*by, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_texts"), F.count_if(F.col("prediction") == 1).alias("n_sarcastic")
    )


def run_word_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    schema: str | StructType, text_col: str = "text") -> None:
    """Fold every newly arrived file into the running word counts, then stop."""
    stream = spark.readStream.schema(schema).parquet(source)
    _run(word_count_updates(stream, text_col), sink, checkpoint)


def run_class_balance(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      schema: str | StructType = COMMENTS_SCHEMA) -> None:
    """Fold every newly arrived comments file into the running class balance."""
    stream = spark.readStream.schema(schema).parquet(source)
    _run(class_balance_updates(stream), sink, checkpoint)


def run_verdict_trend(spark: SparkSession, model: PipelineModel, source: str, sink: str, checkpoint: str,
                      by: tuple[str, ...] = ()) -> None:
    """Fold every newly arrived text into the daily verdict counts, then stop."""
    _run(verdict_updates(model, read_text_stream(spark, source), by), sink, checkpoint)


def current_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``word, n``: the latest running count of every word in the sink."""
    rows = spark.read.parquet(sink)
    return rows.groupBy("word").agg(F.max_by("n", BATCH_COL).alias("n"))


def current_class_balance(spark: SparkSession, sink: str) -> DataFrame:
    """``n_total, n_positive, n_negative`` as of the latest committed batch."""
    rows = spark.read.parquet(sink)
    latest = rows.agg(
        F.max_by("n_total", BATCH_COL).alias("n_total"), F.max_by("n_positive", BATCH_COL).alias("n_positive")
    )
    return latest.withColumn("n_negative", F.col("n_total") - F.col("n_positive"))


def current_verdict_trend(spark: SparkSession, sink: str) -> DataFrame:
    """``day, n_texts, n_sarcastic, share`` as of each day's latest committed batch."""
    latest = [F.max_by(c, BATCH_COL).alias(c) for c in ("n_texts", "n_sarcastic")]
    days = spark.read.parquet(sink).groupBy("day").agg(*latest)
    return days.withColumn("share", F.col("n_sarcastic") / F.col("n_texts"))
