"""Stream jobs as a data team runs them: each call folds in whatever files
have arrived in ``source`` since the last call and stops, resuming from the
checkpoint. Schedule them (or loop them) to keep up with arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironyml.jobs import models
from ironyml.streaming import counts, frequent, scoring, shifts


def score_arrivals(spark: SparkSession, table_root: str, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Score newly arrived texts with the winner saved for ``table_root``;
    returns every verdict committed to ``sink`` so far."""
    model, _ = models.saved_winner(spark, table_root)
    scoring.run_scoring_once(spark, model, source, sink, checkpoint)
    return scoring.read_scored(spark, sink)


def count_arriving_words(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Fold newly arrived texts into the running word counts; returns them."""
    counts.run_word_counts(spark, source, sink, checkpoint, scoring.INCOMING_SCHEMA)
    return counts.current_word_counts(spark, sink)


def balance_arriving_comments(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Fold newly arrived labelled comments into the running class balance."""
    counts.run_class_balance(spark, source, sink, checkpoint)
    return counts.current_class_balance(spark, sink)


def track_verdicts(spark: SparkSession, table_root: str, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Score newly arrived texts with the winner saved for ``table_root`` and fold
    them into the daily share of sarcastic ones; returns it."""
    model, _ = models.saved_winner(spark, table_root)
    counts.run_verdict_trend(spark, model, source, sink, checkpoint)
    return counts.current_verdict_trend(spark, sink)


def watch_subreddits(spark: SparkSession, table_root: str, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Score newly arrived texts with the winner saved for ``table_root``; returns
    for each subreddit when its share of sarcastic texts shifted most, and whether
    that calls for an alarm."""
    model, _ = models.saved_winner(spark, table_root)
    counts.run_verdict_trend(spark, model, source, sink, checkpoint, by=("subreddit",))
    return shifts.current_shifts(spark, sink)


def track_frequent_words(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Fold newly arrived texts into a fixed number of word counters; returns the
    words that may be more than one in a thousand, with bounds of their counts."""
    frequent.run_frequent_words(spark, source, sink, checkpoint)
    return frequent.current_frequent_words(spark, sink)
