"""Weighted samples: exact sizes, fair draws, and the same rows in any order."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ironyml.jobs import upkeep
from ironyml.operators.sampling import weighted_draws
from tests.conftest import data_dir


def test_first_draws_follow_the_weights(spark):
    # 4,000 groups of four rows with weights 0 to 3; only a row's key decides its luck.
    rows = spark.range(16_000).select("id", F.floor(F.col("id") / 4).alias("team"), (F.col("id") % 4).cast("double").alias("w"))
    drawn = weighted_draws(rows, "team", "id", "w", 4).collect()
    first, last = (Counter(row["w"] for row in drawn if row["draw"] == draw) for draw in (1, 4))
    assert last == {0.0: 4000}
    assert all(abs(first[w] / 4000 - w / 6) < 0.03 for w in (0, 1, 2, 3))
    again = weighted_draws(rows.orderBy(F.desc("w")).repartition(5), "team", "id", "w", 2)
    assert {row["id"] for row in again.collect()} == {row["id"] for row in drawn if row["draw"] <= 2}
    other = weighted_draws(rows, "team", "id", "w", 1, seed=2)
    assert {row["id"] for row in other.collect()} != {row["id"] for row in drawn if row["draw"] == 1}


def test_every_subreddit_gets_its_share_of_labelling(spark):
    root = data_dir("odd")
    texts = spark.read.parquet(f"{root}/incoming_texts.parquet").where("replace(text, ' ', '') <> ''").select("text_id", "subreddit").distinct()
    held = {row["subreddit"]: row["count"] for row in texts.groupBy("subreddit").count().collect()}
    found = upkeep.labelling_sample(spark, root, size=5).collect()
    assert Counter(row["subreddit"] for row in found) == {name: min(5, n) for name, n in held.items()}
    assert len({row["text_id"] for row in found}) == len(found) and all(0 < row["weight"] <= 0.25 for row in found)
