"""Rates of small groups, steadied by what is known about their parents.

A group's own share of sarcastic comments is mixed with its parent's rate,
which weighs as much as a number of extra comments. That number is learnt from
how much the groups really differ: few comments say little, many speak for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.operators.filters import valid_comments
from ironyml.sources import store, tables

WEIGHTS = (1.0, 1_000_000.0)
_STEPS = 61


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series eight steps further on."""
    far = x + 8
    series = 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5) - 1 / (1680 * far**7)
    steps = sum(np.log(x + i) for i in range(8))
    return (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + series - steps


def log_likelihood(n: np.ndarray, positive: np.ndarray, rate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of each weight: how likely groups with these counts are if their true rates vary around ``rate``
    as a beta distribution of that weight does. Constant terms are left out."""
    total = np.zeros(len(weights))
    for seen, share in ((positive, rate), (n - positive, 1 - rate)):
        seen, share = seen[share > 0], share[share > 0]  # what never happens adds nothing
        prior = share[:, None] * weights
        total += (log_gamma(seen[:, None] + prior) - log_gamma(prior)).sum(axis=0)
    return total - (log_gamma(n[:, None] + weights) - log_gamma(weights)).sum(axis=0)


def likeliest_weight(groups: DataFrame) -> float:
    """The prior weight under which the groups' ``n_total, n_positive, parent_rate`` are likeliest.

    Candidates spread evenly over the logarithm of the range are compared in
    one pass, then finer ones around the best, twice.
    """
    alike = groups.groupBy("n_total", "n_positive", "parent_rate").count()
    low, high = np.log(WEIGHTS)
    for _ in range(3):
        weights = np.exp(np.linspace(low, high, _STEPS))

        def judge(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            for batch in batches:
                times = batch["count"].to_numpy()
                columns = [np.repeat(batch[c].to_numpy(), times) for c in ("n_total", "n_positive", "parent_rate")]
                for at in range(0, len(columns[0]), 10_000):
                    found = log_likelihood(*(column[at : at + 10_000] for column in columns), weights)
                    yield pd.DataFrame({"place": np.arange(_STEPS), "likelihood": found})

        judged = alike.mapInPandas(judge, "place int, likelihood double").groupBy("place").agg(F.sum("likelihood").alias("likelihood"))
        best = judged.orderBy(F.desc("likelihood"), "place").first()
        place = best["place"] if best else 0
        low, high = np.log(weights[max(0, place - 1)]), np.log(weights[min(_STEPS - 1, place + 1)])
    return float(weights[place])


def _steadied(groups: DataFrame, level: str) -> DataFrame:
    weight = F.lit(likeliest_weight(groups))
    rate = (F.col("n_positive") + weight * F.col("parent_rate")) / (F.col("n_total") + weight)
    return groups.select(
        F.lit(level).alias("level"), "subreddit", "month", "n_total", "n_positive", "parent_rate", weight.alias("prior_weight"), rate.alias("rate")
    )


def sarcasm_rates_steadied(spark: SparkSession, root: str) -> DataFrame:
    """Steadied share of sarcastic comments per subreddit, and per subreddit and month.

    A subreddit's parent is the whole corpus, a month's parent its subreddit.
    Months other than ``yyyy-MM`` count as missing. Returns ``level,
    subreddit, month, n_total, n_positive, parent_rate, prior_weight, rate``.
    """
    month = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.col("date")).alias("month")
    rows = valid_comments(tables.comments(spark, root)).select("subreddit", month, "label")
    counts = rows.groupBy("subreddit", "month").agg(F.count("*").alias("n_total"), F.sum(F.col("label").cast("long")).alias("n_positive"))
    location = store.workspace(spark, "tables", store.slug(root), "label_counts")
    months = spark.read.parquet(store.publish_table(counts, location))
    overall = months.agg(F.try_divide(F.sum("n_positive"), F.sum("n_total"))).first()[0]
    subreddits = months.groupBy("subreddit").agg(F.sum("n_total").alias("n_total"), F.sum("n_positive").alias("n_positive"))
    subreddits = subreddits.withColumns({"month": F.lit(None).cast("string"), "parent_rate": F.lit(overall).cast("double")})
    above = _steadied(subreddits, "subreddit")
    parents = above.select(F.col("subreddit").alias("parent"), F.col("rate").alias("parent_rate"))
    months = months.join(parents, months["subreddit"].eqNullSafe(parents["parent"])).drop("parent")
    return above.unionByName(_steadied(months, "month"))
