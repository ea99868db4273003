"""Hash split laws and the exact, grouped ROC AUC against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ironyml.operators.evaluation import accuracy, auc_value, confusion_counts, roc_auc, roc_auc_binned
from ironyml.operators.split import hash_split, with_side


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    good = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return good / (len(pos) * len(neg))


def test_split_is_disjoint_complete_and_layout_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "comment_id")
    train, test = hash_split(df)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 5000
    share = len(b) / 5000
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / 5000)
    shuffled = df.repartition(7).orderBy(F.rand(3))
    again = {r[0]: r[1] for r in with_side(shuffled).collect()}
    assert {k for k, v in again.items() if v == "test"} == b
    other = {r[0] for r in hash_split(df, seed=99)[1].collect()}
    assert other != b


def test_copies_of_a_key_take_one_side(spark):
    df = spark.createDataFrame([(k,) for k in range(300) for _ in range(3)], "comment_id long")
    sides = with_side(df).groupBy("comment_id").agg(F.countDistinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_tied_scores_count_half(spark):
    # Labels and scores with ties across classes.
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, margin double")
    assert abs(auc_value(df) - 7.5 / 9) < 1e-12


def test_grouped_auc_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        n = 3000 if g == "hot" else rng.randint(1, 60)
        for _ in range(n):
            y = rng.randint(0, 1)
            rows.append((g, y, float(rng.randint(0, 40) + y * rng.randint(0, 5))))
    rows.append(("single", 1, 0.5))
    df = spark.createDataFrame(rows, "g string, label int, margin double")
    got = {r["g"]: r for r in roc_auc(df, by=["g"], num_partitions=5).collect()}
    for g in {r[0] for r in rows}:
        pairs = [(y, s) for gg, y, s in rows if gg == g]
        want = _brute_auc(pairs)
        assert got[g]["n"] == len(pairs)
        if want is None:
            assert got[g]["auc"] is None
        else:
            assert abs(got[g]["auc"] - want) < 1e-9
    overall = _brute_auc([(y, s) for _, y, s in rows])
    assert abs(auc_value(df) - overall) < 1e-9


def test_binned_auc_is_exact_with_few_distinct_scores(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 200))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label int, margin double")
    assert abs(roc_auc_binned(df) - _brute_auc(rows)) < 1e-9


def test_accuracy_and_confusion_counts_agree(spark):
    rows = [(1, 1.0), (1, 0.0), (0, 0.0), (0, 1.0), (0, 0.0)]
    df = spark.createDataFrame(rows, "label int, prediction double")
    c = confusion_counts(df).first()
    a = accuracy(df).first()
    assert (c.true_positive, c.false_positive, c.true_negative, c.false_negative) == (1, 1, 2, 1)
    assert (a.n_test, a.n_correct) == (5, 3) and abs(a.accuracy - 0.6) < 1e-12
