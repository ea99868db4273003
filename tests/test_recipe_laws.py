"""Laws of the single-recipe scoring jobs on the smallest tables."""

from __future__ import annotations

import math

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from ironyml.jobs import models
from ironyml.operators.filters import valid_comments
from ironyml.operators.split import with_side
from ironyml.sources import tables
from tests.conftest import data_dir


def _test_ids(spark, root):
    valid = valid_comments(tables.comments(spark, root))
    return {r[0] for r in with_side(valid).where(F.col("side") == "test").select("comment_id").collect()}


def test_recipe_jobs_score_each_test_comment_once(spark):
    root = data_dir("sf0.001")
    ids = _test_ids(spark, root)
    laws = {
        models.tfidf_logistic: lambda r: abs(r.probability - 1 / (1 + math.exp(-r.margin))) < 1e-9,
        models.word2vec_forest: lambda r: abs(r.probability - (r.margin + 30) / 60) < 1e-9,
        models.word2vec_svm: lambda r: r.probability is None,
    }
    for job, law in laws.items():
        rows = job(spark, root).collect()
        assert sorted(r.comment_id for r in rows) == sorted(ids), job.__name__
        assert all(law(r) and (r.prediction == 1.0) == (r.margin > 0) for r in rows), job.__name__


def test_ngram_texts_without_a_bigram_score_the_intercept(spark):
    root = data_dir("sf0.001")
    rows = {r.comment_id: r.margin for r in models.ngram_logistic(spark, root).collect()}
    tokens = Tokenizer(inputCol="comment", outputCol="t").transform(
        valid_comments(tables.comments(spark, root)).select("comment_id", "comment")
    )
    short = {r[0] for r in tokens.where(F.size("t") < 2).select("comment_id").collect()} & set(rows)
    assert len({round(rows[k], 12) for k in short}) <= 1
