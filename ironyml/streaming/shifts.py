"""Alarm for subreddits whose share of sarcastic texts has shifted.

The stream keeps the counts of each subreddit and day. Up to every day, the
sarcastic texts so far are compared with what the subreddit's overall share
would have given; the greatest gap, in units of its expected spread, marks the
day of a shift (a cumulative-sum test). Counts decide alone, so the alarms
don't depend on how the stream is cut into batches or how late texts arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironyml.streaming.counts import BATCH_COL

# The gap that a steady share stays below with a chance of 99.9 %.
ALARM = 1.95


def find_shifts(days: DataFrame, alarm: float = ALARM) -> DataFrame:
    """One row per subreddit of ``subreddit, day, n_texts, n_sarcastic``.

    ``shift_day`` is the last day before the shift, the earliest one on ties;
    ``share_before`` includes it. A subreddit whose texts all have one verdict
    has no shift, and nulls in its place.
    """
    whole = Window.partitionBy("subreddit")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = days.select(
        "subreddit", "day",
        F.sum("n_texts").over(so_far).alias("n_d"), F.sum("n_sarcastic").over(so_far).alias("s_d"),
        F.sum("n_texts").over(whole).alias("n"), F.sum("n_sarcastic").over(whole).alias("s"),
    )
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n_d", "s_d", "n", "s")}
    # The gap times n: whole numbers, so that ties are exact.
    gap = F.abs(exact["s_d"] * exact["n"] - exact["n_d"] * exact["s"])
    best = F.min(F.struct((-gap).alias("gap"), "day", "n_d", "s_d")).alias("best")
    found = sums.groupBy("subreddit").agg(F.first("n").alias("n"), F.first("s").alias("s"), best)
    mixed = (F.col("s") > 0) & (F.col("s") < F.col("n"))
    n, s = F.col("n").cast("double"), F.col("s").cast("double")
    spread = F.sqrt(s * (n - s) / n)
    strength = F.when(mixed, -F.col("best.gap").cast("double") / n / spread)
    later = F.col("n") - F.col("best.n_d")
    return found.select(
        "subreddit",
        F.col("n").alias("n_texts"),
        F.when(mixed, F.col("best.day")).alias("shift_day"),
        strength.alias("strength"),
        F.when(mixed, F.col("best.s_d") / F.col("best.n_d")).alias("share_before"),
        F.when(mixed & (later > 0), F.try_divide(F.col("s") - F.col("best.s_d"), later)).alias("share_after"),
        F.coalesce(strength > alarm, F.lit(False)).alias("alarm"),
    )


def current_shifts(spark: SparkSession, sink: str) -> DataFrame:
    """The shifts in the counts that the stream has written so far."""
    latest = [F.max_by(c, BATCH_COL).alias(c) for c in ("n_texts", "n_sarcastic")]
    return find_shifts(spark.read.parquet(sink).groupBy("subreddit", "day").agg(*latest))
