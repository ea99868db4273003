"""Weighted random samples of an exact size from every group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironyml.operators.split import DEFAULT_SEED, unit_hash


def weighted_draws(df: DataFrame, by: str, key: str, weight: str, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw up to ``size`` rows of each group without replacement, and number them in ``draw``.

    Each draw picks among the remaining rows with chance proportional to
    ``weight``; rows of weight 0 come last. Every row gets a waiting time from
    a hash of seed and key, the shorter the heavier it is, and the shortest
    are drawn, so the sample doesn't depend on row order or partitioning, and
    each task keeps only its own shortest before rows meet. ``key`` is unique;
    a missing group is one group.
    """
    chance = unit_hash(key, seed) + F.lit(2.0**-33)  # never 0
    waiting = F.when(F.col(weight) > 0, -F.ln(chance) / F.col(weight)).otherwise(F.lit(float("inf")))
    order = Window.partitionBy(by).orderBy(waiting, F.col(key))
    return df.withColumn("draw", F.row_number().over(order)).where(F.col("draw") <= size)
