"""Laws of the label audit and the yearly backtest, on the tables with nulls,
repeats and repeated keys; daily verdicts against a batch run."""

from __future__ import annotations

from pyspark.sql import functions as F

from ironyml.functions.text import has_text
from ironyml.jobs import audits, models
from ironyml.operators.filters import valid_comments
from ironyml.sources import tables
from ironyml.streaming import jobs as stream_jobs
from tests.conftest import data_dir


def test_every_label_is_judged_by_a_model_that_never_saw_its_text(spark):
    root = data_dir("odd")
    valid = valid_comments(tables.comments(spark, root)).select("comment_id", "comment", "label").distinct()
    judged = audits.doubtful_labels(spark, root).drop("label").toPandas().merge(valid.toPandas(), on="comment_id")
    assert len(judged) == valid.count() and set(judged["fold"]) <= set(range(audits.FOLDS))
    assert (judged.groupby("comment")[["fold", "margin"]].nunique() == 1).all(axis=None)
    assert (judged["prediction"] == (judged["margin"] > 0)).all()
    assert (judged["doubtful"] == (judged["prediction"] != judged["label"])).all()


def test_each_year_is_ranked_by_all_earlier_ones(spark):
    root = data_dir("odd")
    years = audits.yearly_backtest(spark, root).orderBy("year").collect()
    assert len(years) > 1
    for year, following in zip(years, years[1:]):
        assert year["n_train"] + year["n_test"] == following["n_train"]
    assert all(y["test_auc"] is None or 0 <= y["test_auc"] <= 1 for y in years)


def test_daily_verdicts_count_redelivered_texts_once(spark, scratch_dir):
    root = data_dir("odd")
    texts = tables.incoming_texts(spark, root)
    paths = [f"{scratch_dir}/{name}" for name in ("source/*", "sink", "checkpoint")]
    for part in (texts.where("text_id % 2 = 0"), texts):  # the second delivery repeats the first
        part.write.mode("append").parquet(f"{scratch_dir}/source/{part.count()}")
        trend = stream_jobs.track_verdicts(spark, root, *paths)
    flagged = models.score_new_text(spark, root).where("verdict = 'Sarcastic'").select("text_id").distinct().count()
    day = F.to_date("posted_at").alias("day")
    wanted = texts.where(has_text("text")).groupBy(day).agg(F.countDistinct("text_id").alias("n")).collect()
    found = trend.collect()
    assert {r["day"]: r["n_texts"] for r in found} == {r["day"]: r["n"] for r in wanted}
    assert sum(r["n_sarcastic"] for r in found) == flagged
