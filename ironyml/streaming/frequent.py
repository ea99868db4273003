"""The most frequent words of an endless stream, kept in fixed space.

At most ``capacity`` words keep a counter (Misra-Gries). When more words
compete, all counters fall by the first count that finds no room, and words
at zero go. A true count lies between a counter and the counter plus all that
was taken off, which is at most one part in ``capacity + 1`` of all words seen.

Every micro-batch is counted by Spark and folded into the counters of the
batch before it; the outcome is appended to the sink under the batch's
number. A batch that runs again after a failure starts from the same counters
and appends the same rows, which readers take once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.functions.text import has_text, space_words
from ironyml.streaming.scoring import read_text_stream

CAPACITY = 10_000
# One row a counter, and one without a word that is there even if no counter is left.
COUNTERS_SCHEMA = "word string, n long, taken_off long, total long, batch_id long"


def _counters(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The counters of the last batch, or of the last one ``before`` a batch."""
    try:
        rows = spark.read.schema(COUNTERS_SCHEMA).parquet(sink)
    except AnalysisException:  # nothing has been written yet
        return spark.createDataFrame([], COUNTERS_SCHEMA)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).distinct()


def fold_words(texts: DataFrame, kept: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``word, n, taken_off, total``: the counters ``kept`` so far after the words of ``texts``."""
    words = texts.where(has_text("text")).select(F.explode(space_words("text")).alias("word"))
    new = words.groupBy("word").agg(F.count("*").alias("n"))
    both = new.unionByName(kept.where("word IS NOT NULL").select("word", "n"))
    counted = both.groupBy("word").agg(F.sum("n").alias("n")).persist()
    try:
        before = kept.agg(F.max("taken_off"), F.max("total"), F.sum("n")).first()
        taken_off, total, counters = (value or 0 for value in before)
        total += (counted.agg(F.sum("n")).first()[0] or 0) - counters
        top = counted.orderBy(F.desc("n")).limit(capacity + 1).agg(F.count("*"), F.min("n")).first()
        cut = top[1] if top[0] > capacity else 0
        left = counted.where(F.col("n") > cut).select("word", (F.col("n") - cut).alias("n"))
        # At most ``capacity`` rows, so they may pass through the driver.
        rows = [(word, n, taken_off + cut, total) for word, n in [(None, 0), *left.collect()]]
        return texts.sparkSession.createDataFrame(rows, "word string, n long, taken_off long, total long").coalesce(1)
    finally:
        counted.unpersist()


def run_frequent_words(
    spark: SparkSession, source: str, sink: str, checkpoint: str, capacity: int = CAPACITY,
    files_per_trigger: int | None = None,
) -> None:
    """Fold every newly arrived text into the counters, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folded = fold_words(batch, _counters(batch.sparkSession, sink, batch_id), capacity)
        folded.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(sink)

    query = (
        read_text_stream(spark, source, files_per_trigger=files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_frequent_words(spark: SparkSession, sink: str, one_in: int = 1000) -> DataFrame:
    """``word, n_low, n_high, total`` of each word that may be more than one in ``one_in`` of all.

    Complete as long as ``one_in`` is at most the capacity that the counters were kept with.
    """
    high = F.col("n") + F.col("taken_off")
    found = _counters(spark, sink).where(F.col("word").isNotNull() & (high * one_in > F.col("total")))
    return found.select("word", F.col("n").alias("n_low"), high.alias("n_high"), "total")
