"""Laws of the model-backed jobs, on the tables with nulls, repeats and
repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from ironyml.functions.text import has_text
from ironyml.jobs import models
from ironyml.operators.filters import valid_comments
from ironyml.operators.split import with_side
from ironyml.sources import tables
from tests.conftest import data_dir


def test_scoring_laws(spark):
    root = data_dir("odd")
    report = models.train_select_evaluate(spark, root).first()
    valid = valid_comments(tables.comments(spark, root))
    assert report.recipe == "tf-idf" and report.n_train + report.n_test == valid.count()

    incoming = tables.incoming_texts(spark, root)
    scorable = incoming.where(has_text("text"))
    verdicts = models.score_new_text(spark, root)
    assert verdicts.count() == scorable.count()
    assert verdicts.where((F.col("prediction") == 1.0) != (F.col("verdict") == "Sarcastic")).count() == 0

    shares = models.verdict_share_by_subreddit(spark, root)
    assert shares.agg(F.sum("n_texts")).first()[0] == scorable.select("text_id").distinct().count()
    sarcastic = (
        verdicts.where(F.col("verdict") == "Sarcastic").select("text_id").distinct()
        .join(scorable.select("text_id", "subreddit").distinct(), "text_id")
        .groupBy("subreddit").count()
    )
    got = {r.subreddit: r.n_sarcastic for r in shares.collect() if r.n_sarcastic}
    assert got == {r.subreddit: r["count"] for r in sarcastic.collect()}

    by_group = models.auc_by_subreddit(spark, root)
    test_rows = with_side(valid).where(F.col("side") == "test").count()
    assert by_group.agg(F.sum("n_test")).first()[0] == test_rows == report.n_test
    lone = by_group.where((F.col("n_positive") == 0) | (F.col("n_positive") == F.col("n_test")))
    assert lone.where(F.col("auc").isNotNull()).count() == 0

    scores = models.score_batch(spark, root)
    assert scores.count() == valid.select("comment_id").distinct().count()
    assert scores.where((F.col("prediction") == 1.0) != (F.col("margin") > 0)).count() == 0
