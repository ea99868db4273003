"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from ironyml.jobs import corpus
from ironyml.operators.evaluation import roc_auc
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_validity_filters_reach_the_parquet_scan(spark):
    plan = plan_of(corpus.class_balance_by_subreddit(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(label, [0,1]), IsNotNull(comment)]" in plan
    assert "ReadSchema: struct<label:int,comment:string,subreddit:string>" in plan


def test_class_examples_limit_rows_before_the_shuffle(spark):
    plan = plan_of(corpus.class_examples(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


def test_word_counts_aggregate_before_the_shuffle(spark):
    plan = plan_of(corpus.word_frequencies(spark, data_dir("sf0.01")))
    assert "partial_count" in plan
    assert "ReadSchema: struct<comment:string>" in plan


def test_exact_auc_never_gathers_rows_in_one_partition(spark):
    df = spark.range(0, 1000).selectExpr("id % 7 AS g", "CAST(id % 2 AS INT) AS label", "rand(1) AS margin")
    plan = plan_of(roc_auc(df, by=["g"]))
    assert "rangepartitioning" in plan
    assert "SinglePartition" not in plan
