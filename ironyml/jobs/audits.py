"""Audits of the labelled comments: how a classifier holds over time, and which labels it doubts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.operators.evaluation import auc_value
from ironyml.operators.split import DEFAULT_SEED, unit_hash
from ironyml.plans import training, tuning
from ironyml.plans.recipes import TEXT_COL, recipe
from ironyml.sources import tables

RECIPE = "tf-idf"
FOLDS = 5


def _fit(spark: SparkSession, root: str, train_sets: list[DataFrame]) -> list:
    """The default recipe, with its first grid values, fitted on each training set."""
    space = tuning.read_space(tables.search_space(spark, root))
    pipeline = recipe(RECIPE).pipeline(tuning.grid_candidates(space, RECIPE)[0])
    with ThreadPoolExecutor(max_workers=tuning.DEFAULT_PARALLELISM) as pool:
        return list(pool.map(pipeline.fit, train_sets))


def doubtful_labels(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``comment_id, label, fold, margin, prediction, doubtful`` of every valid comment.

    Comments are dealt to five folds by a hash of their text, so equal texts
    share one, and each fold is scored by a model fitted on the other four. A
    label is doubtful if that model predicts the other one.
    """
    fold = F.floor(unit_hash(TEXT_COL, seed) * FOLDS).cast("int")
    rows = training.model_input(tables.comments(spark, root)).withColumn("fold", fold)
    models = _fit(spark, root, [rows.where(F.col("fold") != k) for k in range(FOLDS)])
    keep = (training.KEY, training.LABEL, "fold")
    scored = [training.score_rows(m, rows.where(F.col("fold") == k), keep) for k, m in enumerate(models)]
    columns = [*keep, "margin", "prediction", (F.col("prediction") != F.col(training.LABEL)).alias("doubtful")]
    return reduce(DataFrame.unionByName, scored).select(*columns).distinct()


def yearly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """``year, n_train, n_test, test_auc``: each year ranked by a model of all earlier years.

    A comment's year comes from its ``date`` (``yyyy-MM``); other dates take
    no part. Years before which a label is absent are left out; the AUC is
    null for a year that lacks a label itself.
    """
    dated = tables.comments(spark, root).where(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}\z"))
    dated = dated.withColumn("year", F.substring("date", 1, 4).cast("int"))
    rows = training.model_input(dated, carry=("year",))
    positive = F.count_if(F.col(training.LABEL) == 1)
    counts = rows.groupBy("year").agg(F.count("*").alias("n"), positive.alias("positive")).orderBy("year").collect()
    found, earlier, earlier_positive = [], 0, 0
    for year, n, n_positive in counts:
        if 0 < earlier_positive < earlier:
            found.append((year, earlier, n, 0 < n_positive < n))
        earlier, earlier_positive = earlier + n, earlier_positive + n_positive
    models = _fit(spark, root, [rows.where(F.col("year") < year) for year, *_ in found])

    def ranked(model, year: int) -> float:
        return auc_value(training.score_rows(model, rows.where(F.col("year") == year)))

    report = [(year, before, n, ranked(m, year) if both else None) for m, (year, before, n, both) in zip(models, found)]
    return spark.createDataFrame(report, "year int, n_train bigint, n_test bigint, test_auc double")
