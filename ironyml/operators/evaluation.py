"""Model evaluation: exact and binned ROC AUC, accuracy, confusion counts.

The exact AUC is the share of (positive, negative) pairs ordered correctly by
score, ties counting one half (the Mann-Whitney statistic). It is computed
without any single-task step over the rows:

1. rows collapse to one row per (group, score) with positive and negative
   counts, a partial aggregation that absorbs tied scores;
2. those rows are range-partitioned on (group, score) and sorted within each
   task, so a large group spreads over many tasks in score order;
3. each task sums, per Arrow batch and group, the pairs it orders internally
   and emits one small fragment per group;
4. fragments of a group (at most one per batch) are chained in score order
   to add the pairs that straddle fragments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fragment_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("_part", T.IntegerType(), False),
            T.StructField("_first", T.DoubleType(), False),
            T.StructField("_pos", T.DoubleType(), False),
            T.StructField("_neg", T.DoubleType(), False),
            T.StructField("_pairs", T.DoubleType(), False),
        ]
    )


def _fragments(by: list[str]):
    def run(batches):
        for pdf in batches:
            # Null scores go here: Spark would push a filter on them below the model and score rows twice.
            pdf = pdf[pdf["_s"].notna()]
            if pdf.empty:
                continue
            keys = by + ["_part"]
            # Rows arrive sorted by (group, score); keep that order.
            neg_before = pdf.groupby(keys, sort=False, dropna=False)["_n"].cumsum() - pdf["_n"]
            pdf = pdf.assign(_pairs=pdf["_p"] * (neg_before + 0.5 * pdf["_n"]))
            out = pdf.groupby(keys, sort=False, dropna=False).agg(
                _first=("_s", "first"), _pos=("_p", "sum"), _neg=("_n", "sum"), _pairs=("_pairs", "sum")
            ).reset_index()
            yield out[by + ["_part", "_first", "_pos", "_neg", "_pairs"]]

    return run


def roc_auc(
    scored: DataFrame,
    label_col: str = "label",
    score_col: str = "margin",
    by: list[str] | tuple[str, ...] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact ROC AUC of ``score_col`` against 0/1 ``label_col``, per group.

    Returns ``*by, n, n_positive, n_negative, auc``. ``auc`` is null when a
    group lacks either class. Rows with a null score or a label other than
    0 or 1 are ignored.
    """
    by = list(by)
    spark = scored.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    label = F.col(label_col)
    ties = (
        scored.where(label.isin(0, 1))
        .groupBy(*by, F.col(score_col).cast("double").alias("_s"))
        .agg(
            F.sum(F.when(label == 1, 1.0).otherwise(0.0)).alias("_p"),
            F.sum(F.when(label == 0, 1.0).otherwise(0.0)).alias("_n"),
        )
    )
    ordered = (
        ties.repartitionByRange(parts, *by, "_s")
        .sortWithinPartitions(*by, "_s")
        .withColumn("_part", F.spark_partition_id())
        .select(*by, "_part", "_s", "_p", "_n")
    )
    by_fields = [ordered.schema[c] for c in by]
    frags = ordered.mapInPandas(_fragments(by), _fragment_schema(by_fields))
    earlier = Window.partitionBy(*by).orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    chained = frags.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(earlier), F.lit(0.0)))
    totals = chained.groupBy(*by).agg(
        F.sum(F.col("_pairs") + F.col("_pos") * F.col("_neg_before")).alias("_pairs"),
        F.sum("_pos").cast("long").alias("n_positive"),
        F.sum("_neg").cast("long").alias("n_negative"),
    )
    both = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)
    return totals.select(
        *by,
        (F.col("n_positive") + F.col("n_negative")).alias("n"),
        "n_positive",
        "n_negative",
        F.when(both, F.col("_pairs") / (F.col("n_positive").cast("double") * F.col("n_negative"))).alias("auc"),
    )


class MissingClassError(ValueError):
    """Rows that must hold both classes hold one at most."""


def auc_value(scored: DataFrame, label_col: str = "label", score_col: str = "margin") -> float:
    """The exact AUC as a number; fails when the rows hold a single class."""
    row = roc_auc(scored, label_col, score_col).first()
    if row is None or row["auc"] is None:
        raise MissingClassError("AUC needs both a positive and a negative row")
    return float(row["auc"])


# The chance that a Poisson count of mean 1 is at most 0, 1, 2 and so on.
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def resampling_weights(keys: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each resample draws each key: Poisson counts of mean 1, from a hash of key, resample and seed."""
    mixed = keys.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    mixed = mixed + np.arange(seed << 20, (seed << 20) + resamples, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWS, (mixed >> np.uint64(11)) / 2.0**53, side="right").astype(float)


def auc_resamples(
    scored: DataFrame, key: str, label_col: str = "label", score_col: str = "margin", resamples: int = 500, seed: int = 1234
) -> np.ndarray:
    """The AUC of random resamples of the rows; rows with equal ``key`` are drawn together.

    Rows are sorted by score over many tasks. Each task adds up, for all
    resamples at once, its drawn rows and the pairs it orders; the driver
    chains these few sums per task. Resamples that lack a label are left out.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, positive, lower = np.zeros((3, resamples))  # lower: negatives with a smaller score
        first = score = None  # rows of the latest score wait for others with the same one
        same_positive, same_negative = np.zeros((2, 1, resamples))
        for batch in batches:
            for at in range(0, len(batch), 2048):
                rows = batch.iloc[at : at + 2048]
                drawn = resampling_weights(rows["key"].to_numpy(), resamples, seed)
                values, label = rows["score"].to_numpy(), rows["label"].to_numpy()[:, None]
                starts = np.flatnonzero(np.diff(values, prepend=np.nan) != 0)
                p, n = (np.add.reduceat(drawn * (label == kind), starts) for kind in (1, 0))
                if values[0] == score:
                    p[0] += same_positive[0]
                    n[0] += same_negative[0]
                else:
                    p, n = np.concatenate([same_positive, p]), np.concatenate([same_negative, n])
                before = lower + np.cumsum(n, axis=0) - n
                pairs += (p * (before + n / 2))[:-1].sum(axis=0)
                positive += p[:-1].sum(axis=0)
                first = values[0] if first is None else first
                lower, score, same_positive, same_negative = before[-1], values[-1], p[-1:], n[-1:]
        if first is not None:
            pairs += same_positive[0] * (lower + same_negative[0] / 2)
            sums = positive + same_positive[0], lower + same_negative[0], pairs
            yield pd.DataFrame({"first": [first], **{name: [s] for name, s in zip(("positive", "negative", "pairs"), sums)}})

    rows = scored.select(F.col(key).alias("key"), F.col(score_col).alias("score"), F.col(label_col).alias("label"))
    rows = rows.where("label IN (0, 1) AND score IS NOT NULL")
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "score").sortWithinPartitions("score")
    sums = ordered.mapInPandas(add_up, "first double, positive array<double>, negative array<double>, pairs array<double>")
    pairs, positive, negative = np.zeros((3, resamples))
    for part in sorted(sums.collect()):
        pairs += np.array(part["pairs"]) + np.array(part["positive"]) * negative
        positive += part["positive"]
        negative += part["negative"]
    both = positive * negative > 0
    return pairs[both] / (positive * negative)[both]


def auc_interval(scored: DataFrame, key: str, share: float = 0.95, **options) -> tuple[float | None, float | None]:
    """The middle ``share`` of ``auc_resamples``: how far chance alone may move the AUC."""
    found = auc_resamples(scored, key, **options)
    if not len(found):
        return None, None
    lower, upper = np.quantile(found, [(1 - share) / 2, (1 + share) / 2])
    return float(lower), float(upper)


def roc_auc_binned(
    scored: DataFrame, label_col: str = "label", score_col: str = "margin", num_bins: int = 1000
) -> float:
    """AUC from a ROC curve of at most ``num_bins`` thresholds.

    This is Spark's ``BinaryClassificationEvaluator`` at its defaults; with no
    more distinct scores than bins it equals the exact AUC.
    """
    rows = scored.select(
        F.col(label_col).cast("double").alias("_label"), F.col(score_col).cast("double").alias("_score")
    ).where(F.col("_score").isNotNull() & F.col("_label").isin(0.0, 1.0))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(rows))


def confusion_counts(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``true_positive, false_positive, true_negative, false_negative`` in one pass."""
    y = F.col(label_col) == 1
    p = F.col(prediction_col) == 1.0
    return scored.agg(
        F.count_if(y & p).alias("true_positive"),
        F.count_if(~y & p).alias("false_positive"),
        F.count_if(~y & ~p).alias("true_negative"),
        F.count_if(y & ~p).alias("false_negative"),
    )


def accuracy(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``n_test, n_correct, accuracy``: share of rows whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col(prediction_col) == F.col(label_col).cast("double")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_test"))


def margin_counts(scored: DataFrame, label_col: str = "label", score_col: str = "margin") -> DataFrame:
    """``threshold, n, n_positive``: rows and positives of each distinct score."""
    return scored.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label_col) == 1).alias("n_positive")
    )


def threshold_report(counts: DataFrame, ranges: int = 256) -> DataFrame:
    """Precision, recall and false-positive rate at every score of ``margin_counts``.

    ``counts`` is read several times, so pass a written table. Scores are cut
    into ``ranges`` at approximate quantiles; running sums go over the ranges'
    totals first, then within each range, so no task sums over all scores.
    """
    steps = [i / ranges for i in range(1, ranges + 1)]
    cuts = sorted({0.0, *counts.approxQuantile("threshold", steps, 0.5 / ranges)})
    splits = [float("-inf"), *cuts, float("inf")]
    rows = Bucketizer(splits=splits, inputCol="threshold", outputCol="range").transform(counts)
    totals = rows.groupBy("range").agg(F.sum("n").alias("n_here"), F.sum("n_positive").alias("positive_here"))
    higher = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)  # over one row a range
    every = Window.partitionBy()
    totals = totals.select(
        "range",
        F.coalesce(F.sum("n_here").over(higher), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("positive_here").over(higher), F.lit(0)).alias("positive_above"),
        F.sum("n_here").over(every).alias("n_all"),
        F.sum("positive_here").over(every).alias("positive_all"),
    )
    down = Window.partitionBy("range").orderBy(F.desc("threshold"))
    flagged = rows.join(F.broadcast(totals), "range").select(
        "threshold",
        (F.col("n_above") + F.sum("n").over(down)).alias("n_flagged"),
        (F.col("positive_above") + F.sum("n_positive").over(down)).alias("true_positive"),
        "n_all",
        "positive_all",
    )
    return flagged.select(
        "threshold",
        "n_flagged",
        "true_positive",
        F.try_divide("true_positive", "n_flagged").alias("precision"),
        F.try_divide("true_positive", "positive_all").alias("recall"),
        F.try_divide(F.col("n_flagged") - F.col("true_positive"), F.col("n_all") - F.col("positive_all")).alias("false_positive_rate"),
    )
