"""Estimators that take the place of stock ones give the stock model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from ironyml.operators.features import tfidf_pipeline
from ironyml.plans.estimators import SeenLogisticRegression
from ironyml.plans.recipes import TFIDF_LOGISTIC


def comments(spark, n: int = 400):
    word = F.concat(F.lit("w"), (F.col("id") % 37).cast("string"))
    text = F.concat_ws(" ", word, F.when(F.col("id") % 3 == 0, "sure").otherwise("well"), F.lit("then"))
    return spark.range(n).select(text.alias("comment"), (F.col("id") % 3 == 0).cast("double").alias("target"))


def test_logistic_regression_on_seen_features_is_the_stock_model(spark, scratch_dir):
    rows = tfidf_pipeline("comment", 1 << 16).fit(comments(spark)).transform(comments(spark))
    params = {"labelCol": "target", "regParam": 0.01, "elasticNetParam": 0.07, "maxIter": 25}
    learner = SeenLogisticRegression(**params)
    seen, stock = learner.fit(rows), LogisticRegression(**params).fit(rows)
    assert seen.numFeatures == stock.numFeatures == 1 << 16
    assert seen.intercept == pytest.approx(stock.intercept, rel=1e-9)
    assert seen.coefficients.toArray() == pytest.approx(stock.coefficients.toArray(), rel=1e-9, abs=1e-12)
    Pipeline(stages=[learner]).fit(rows).save(f"{scratch_dir}/model")
    again = PipelineModel.load(f"{scratch_dir}/model").transform(rows)
    assert again.where("prediction != target").count() == stock.transform(rows).where("prediction != target").count()


def test_rows_without_any_feature_still_give_a_model(spark):
    rows = tfidf_pipeline("comment", 64).fit(comments(spark)).transform(comments(spark))
    empty = rows.withColumn("tokens", F.array().cast("array<string>")).drop("term_counts", "features")
    empty = Pipeline(stages=tfidf_pipeline("comment", 64).getStages()[1:]).fit(empty).transform(empty)
    assert SeenLogisticRegression(labelCol="target").fit(empty).numFeatures == 64


def test_fit_sends_the_driver_no_vector_of_all_buckets(spark, monkeypatch):
    sizes = []
    stock = LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, rows: sizes.append(rows.first()["features"].size) or stock(self, rows))
    model = TFIDF_LOGISTIC.pipeline({}).fit(comments(spark))
    assert model.stages[-1].numFeatures == 1 << 19 and sizes == [40]


def test_logistic_regression_reads_written_rows_and_takes_turns(spark, monkeypatch):
    files, running, most = [], [], []
    stock = LogisticRegression._fit

    def watched(self, rows):
        running.append(self.uid)
        most.append(len(running))
        files.append(rows.inputFiles())
        try:
            return stock(self, rows)
        finally:
            running.remove(self.uid)

    monkeypatch.setattr(LogisticRegression, "_fit", watched)
    with ThreadPoolExecutor(3) as pool:
        models = list(pool.map(lambda _: TFIDF_LOGISTIC.pipeline({"max_iter": 2}).fit(comments(spark)), range(3)))
    assert len(models) == 3 and max(most) == 1
    assert all(files) and all("logistic-rows" in file for found in files for file in found)


def test_logistic_regression_works_out_each_vector_once(spark):
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda text: read.add(1) or text).asNondeterministic()
    rows = comments(spark).withColumn("comment", counted("comment"))
    stages = tfidf_pipeline("comment", 1 << 10).fit(comments(spark))
    SeenLogisticRegression(labelCol="target", maxIter=2).fit(stages.transform(rows))
    assert read.value == 400


def test_gradients_are_summed_in_no_more_parts_than_cores(spark, monkeypatch):
    parts = []
    stock = LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or stock(self, rows))
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        TFIDF_LOGISTIC.pipeline({"max_iter": 2}).fit(comments(spark).repartition(3 * cores))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts == [cores]
