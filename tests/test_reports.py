"""Threshold reports and word contributions against direct computation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ironyml.operators import evaluation
from ironyml.plans import scoring
from ironyml.plans.recipes import ALL_RECIPES, TARGET_COL


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_threshold_report_equals_direct_counts(spark, ranges):
    pick = random.Random(3)
    rows = [(pick.randrange(2), pick.randrange(-20, 20) / 4) for _ in range(300)]
    counts = evaluation.margin_counts(spark.createDataFrame(rows, "label int, margin double"))
    found = {r["threshold"]: r for r in evaluation.threshold_report(counts, ranges).collect()}
    positives = sum(label for label, _ in rows)
    assert set(found) == {margin for _, margin in rows}
    for threshold, row in found.items():
        flagged = [label for label, margin in rows if margin >= threshold]
        assert (row["n_flagged"], row["true_positive"]) == (len(flagged), sum(flagged))
        assert row["precision"] == pytest.approx(sum(flagged) / len(flagged))
        assert row["recall"] == pytest.approx(sum(flagged) / positives)
        assert row["false_positive_rate"] == pytest.approx((len(flagged) - sum(flagged)) / (300 - positives))


def test_threshold_report_of_one_class_and_of_nothing(spark):
    counts = evaluation.margin_counts(spark.createDataFrame([(0, 1.5), (0, -1.0)], "label int, margin double"))
    assert [r["recall"] for r in evaluation.threshold_report(counts).collect()] == [None, None]
    assert evaluation.threshold_report(counts.where("false")).count() == 0


def test_word_contributions_sum_to_the_margin(spark):
    # Comments made up for the test.
    comments = [("oh great great", 1.0), ("thank you", 0.0), ("Great, thanks", 1.0), ("you are right", 0.0)] * 5
    rows = spark.createDataFrame(comments, f"comment string, {TARGET_COL} double")
    model = next(r for r in ALL_RECIPES if r.name == "tf-idf").pipeline({}).fit(rows)
    texts = spark.createDataFrame([(1, "Oh  great\tgreat you"), (2, " thank you"), (3, "\t")], "text_id long, text string")
    found = scoring.explain_texts(model, texts)
    assert {(r["text_id"], r["token"]): r["n"] for r in found.collect()} == {
        (1, "oh"): 1, (1, ""): 1, (1, "great"): 2, (1, "you"): 1, (2, ""): 1, (2, "thank"): 1, (2, "you"): 1
    }
    sums = found.groupBy("text_id", "margin").agg(F.sum("contribution").alias("c")).collect()
    assert [r["margin"] - r["c"] for r in sums] == pytest.approx([model.stages[-1].intercept] * 2)
    assert any(r["contribution"] > 0 for r in found.where("token = 'great'").collect())
