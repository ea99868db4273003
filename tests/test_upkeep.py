"""Retraining, AUC intervals, calibration and steadied rates against direct computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ironyml.jobs import models, rates, upkeep
from ironyml.operators import evaluation
from ironyml.operators.filters import valid_comments
from ironyml.sources import store, tables
from tests.conftest import data_dir

COMMENTS = "comment_id long, label int, comment string, subreddit string"
FILLER = "we saw that the long report came out today and people read it".split()


def planted_tables(spark, folder: str, exported: str, n_new: int) -> str:
    """Tables made up for the test: ``exported`` tells sarcastic lines of the export, noise the older comments."""
    pick = random.Random(4)

    def row(i: int, marker: str) -> tuple[int, str]:
        words = pick.choices(FILLER, k=6)
        return i % 2, " ".join([*words, marker] if i % 2 and marker else words)

    old = [(i, *row(i, ""), "news") for i in range(300)]
    new = [("new.tsv", i + 1, "\t".join([str(label), text, *["x"] * 8])) for i in range(n_new) for label, text in [row(i, exported)]]
    spark.createDataFrame(old, COMMENTS).write.parquet(f"{folder}/comments.parquet")
    spark.createDataFrame(new, "source_file string, line_no int, line string").write.parquet(f"{folder}/comment_lines.parquet")
    space = [("tf-idf", "reg_param", "grid", [0.01], None, None, None)]
    schema = "recipe string, param string, kind string, choices array<double>, low double, high double, draws int"
    spark.createDataFrame(space, schema).write.parquet(f"{folder}/search_space.parquet")
    return folder


@pytest.mark.parametrize("exported, n_new, better", [("obviously", 400, True), ("obviously", 0, False)])
def test_only_a_better_model_is_promoted(spark, scratch_dir, exported, n_new, better):
    root = planted_tables(spark, scratch_dir, exported, n_new)
    before, name = models.saved_winner(spark, root)
    found = {row["model"]: row for row in upkeep.retrain_with_new_export(spark, root).collect()}
    current, retrained = found["current"], found["retrained"]
    assert current["n_test"] == retrained["n_test"] and retrained["n_train"] + retrained["n_test"] == 300 + n_new
    assert (retrained["promoted"], current["promoted"]) == (better, not better)
    assert (retrained["test_auc"] > current["test_auc"]) == better
    after, _ = models.saved_winner(spark, root)
    assert after.stages[-1].coefficients == before.stages[-1].coefficients
    promoted, _ = store.load_latest_model(spark, upkeep.promoted_location(spark, root))
    assert (promoted.stages[-1].coefficients == before.stages[-1].coefficients) == (not better)


def test_resampled_aucs_equal_direct_ones_however_rows_are_dealt(spark):
    pick = np.random.default_rng(2)
    keys = pick.integers(0, 300, 500)  # some keys repeat and are drawn together
    labels, margins = pick.integers(0, 2, 500), np.round(pick.normal(size=500), 1)
    rows = [(int(k), int(label), float(m)) for k, label, m in zip(keys, labels, margins)]
    rows += [(5, None, 1.0), (6, 1, None)]
    scored = spark.createDataFrame(rows, "id long, label int, margin double")
    found = evaluation.auc_resamples(scored.repartition(7), "id", resamples=40)
    weights = evaluation.resampling_weights(keys, 40, 1234)
    order = (margins[:, None] > margins) + 0.5 * (margins[:, None] == margins)
    for b in range(40):
        positive, negative = weights[:, b] * (labels == 1), weights[:, b] * (labels == 0)
        assert found[b] == pytest.approx(positive @ order @ negative / (positive.sum() * negative.sum()), rel=1e-12)
    many = evaluation.resampling_weights(np.arange(20_000), 20, 7)
    assert abs(many.mean() - 1) < 0.01 and abs(many.var() - 1) < 0.02
    assert (many != evaluation.resampling_weights(np.arange(20_000), 20, 8)).any()
    assert evaluation.auc_interval(scored.where("label = 1"), "id") == (None, None)


def test_interval_is_as_wide_as_theory_says(spark):
    root = data_dir("sf0.01")
    row = upkeep.test_auc_interval(spark, root).first()
    model, _ = models.saved_winner(spark, root)
    _, test = upkeep.training.train_test(valid_comments(tables.comments(spark, root)))
    scored = upkeep.training.score_rows(model, test).toPandas()
    positive, negative = (np.sort(scored.loc[scored["label"] == label, "margin"].to_numpy()) for label in (1, 0))

    def below(values, others):
        return (np.searchsorted(others, values) + np.searchsorted(others, values, side="right")) / 2 / len(others)

    e = math.sqrt(below(positive, negative).var() / len(positive) + below(negative, positive).var() / len(negative))
    assert row["n_test"] == len(scored) and row["test_auc"] == pytest.approx(below(positive, negative).mean())
    assert abs(row["lower"] - (row["test_auc"] - 1.96 * e)) < e / 2
    assert abs(row["upper"] - (row["test_auc"] + 1.96 * e)) < e / 2


def test_calibration_follows_labels_of_its_own_part_and_holds_on_the_other(spark):
    found = upkeep.calibrated_probabilities(spark, data_dir("sf0.01")).toPandas().sort_values("margin")
    fit, check = found[found["part"] == "fit"], found[found["part"] == "check"]
    # The closest non-decreasing values, by merging neighbours that fall.
    blocks: list[list[float]] = []
    for _, same in fit.groupby("margin"):
        blocks.append([same["label"].sum(), len(same)])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n]
    direct = np.concatenate([np.full(int(n), total / n) for total, n in blocks])
    assert np.allclose(fit["calibrated"], direct)
    margins = fit["margin"].to_numpy()
    left = np.clip(np.searchsorted(margins, check["margin"], side="right") - 1, 0, None)
    right = np.clip(np.searchsorted(margins, check["margin"]), None, len(margins) - 1)
    low, high = np.minimum(direct[left], direct[right]), np.maximum(direct[left], direct[right])
    assert ((check["calibrated"] >= low - 1e-9) & (check["calibrated"] <= high + 1e-9)).all()
    assert abs(check["calibrated"].mean() - check["label"].mean()) < 2.5 * math.sqrt(1 / len(fit) + 1 / len(check))


def test_log_gamma_equals_the_exact_one():
    values = np.array([1e-6, 0.01, 0.5, 1, 3.7, 250, 1e6])
    assert np.allclose(rates.log_gamma(values), [math.lgamma(v) for v in values], rtol=1e-12, atol=1e-9)


def test_small_groups_move_to_their_parents_and_large_ones_hardly(spark):
    root = data_dir("sf0.01")
    found = rates.sarcasm_rates_steadied(spark, root).toPandas()
    valid = valid_comments(tables.comments(spark, root))
    assert found.groupby("level")["n_total"].sum().tolist() == [valid.count()] * 2
    for level, rows in found.groupby("level"):
        weight, n, k, p = (rows[c].to_numpy(float) for c in ("prior_weight", "n_total", "n_positive", "parent_rate"))
        assert len(set(weight)) == 1 and np.allclose(rows["rate"], (k + weight * p) / (n + weight))

        def likelihood(w: float) -> float:
            terms = zip(n, k, p)
            lg = math.lgamma
            return sum(lg(b + w * c) - lg(w * c) + lg(a - b + w * (1 - c)) - lg(w * (1 - c)) - lg(a + w) + lg(w) for a, b, c in terms)

        best = max(likelihood(w) for w in np.geomspace(1, 1e6, 400))
        assert likelihood(weight[0]) > best - 0.01
    above = found[found["level"] == "subreddit"].set_index("subreddit")["rate"]
    months = found[(found["level"] == "month") & found["subreddit"].notna()]
    assert np.allclose(months["parent_rate"], above[months["subreddit"]])
    moved = (found["rate"] - found["n_positive"] / found["n_total"]).abs()
    assert moved[found["n_total"] < 5].mean() > moved[found["n_total"] > 100].mean()


def test_steadied_rates_of_no_comments(spark, scratch_dir):
    empty = spark.createDataFrame([], "comment_id long, label int, comment string, subreddit string, date string")
    empty.write.parquet(f"{scratch_dir}/comments.parquet")
    assert rates.sarcasm_rates_steadied(spark, scratch_dir).where(F.lit(True)).count() == 0
