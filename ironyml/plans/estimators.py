"""Estimators whose fit scales past what the stock ones aggregate.

``SpreadNaiveBayes`` fits exactly the multinomial naive Bayes model of
``pyspark.ml.classification.NaiveBayes`` and returns its ``NaiveBayesModel``
(so pipelines save, load and score as usual). The stock fit groups the rows
by label: with two classes every map task's dense per-class summary
(one double per feature) merges in just two reduce tasks. Here the class
sums are built as a two-level tree instead:

1. rows are grouped by (label, spread), where the spread is the input task
   folded onto ``SPREAD`` groups, so each map task still emits one summary
   per class and many reduce tasks merge them;
2. the per-spread means are merged per class, weighted by their row counts.

Multinomial naive Bayes depends only on each class's row count and feature
sum, so fitting the stock estimator on one row per class - weight the class
row count, features the class mean - gives the same model.

``SeenLogisticRegression`` fits the model of
``pyspark.ml.classification.LogisticRegression`` on the features that occur.
Hashed texts fill few of their buckets, yet the stock fit keeps some twenty
vectors of all buckets on the driver and sums another one in every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import DenseMatrix, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ironyml.sources import store

# Groups that merge the summaries of each class before the last step.
SPREAD = 64
# Held by the logistic regression that has its vectors on the driver.
_TURN = Lock()


class SpreadNaiveBayes(Estimator, HasFeaturesCol, HasLabelCol):
    """Multinomial naive Bayes fitted through a two-level class aggregation."""

    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", smoothing: float = 1.0):
        super().__init__()
        self._setDefault(smoothing=1.0, featuresCol="features", labelCol="label")
        self._set(**self._input_kwargs)

    def getSmoothing(self) -> float:
        return self.getOrDefault(self.smoothing)

    def _fit(self, dataset: DataFrame) -> NaiveBayesModel:
        label, feats = self.getLabelCol(), self.getFeaturesCol()
        rows = dataset.select(F.col(label).cast("double").alias("_y"), F.col(feats).alias("_x"))
        by_spread = (
            rows.withColumn("_spread", F.spark_partition_id() % F.lit(SPREAD))
            .groupBy("_y", "_spread")
            .agg(Summarizer.mean(F.col("_x")).alias("_m"), F.count(F.lit(1)).cast("double").alias("_n"))
        )
        per_class = by_spread.groupBy("_y").agg(
            Summarizer.mean(F.col("_m"), F.col("_n")).alias("_x"), F.sum("_n").alias("_n")
        )
        stock = NaiveBayes(
            featuresCol="_x", labelCol="_y", weightCol="_n", smoothing=self.getSmoothing(), modelType="multinomial"
        )
        model = stock.fit(per_class)
        return model.setFeaturesCol(feats)


class SeenLogisticRegression(LogisticRegression):
    """``LogisticRegression`` on sparse vectors that learns only the features some row has.

    A feature that no row has keeps the coefficient 0 in any case, so the
    model is the same. However many fits are started together, one runs at a
    time, which bounds the driver's memory. The rows to learn from are written
    to the workspace first: the stages before work out each vector once, and no
    iteration sends out the feature models behind them again. Every iteration
    sums one gradient a partition, so there are no more of these than cores.
    """

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        with _TURN:
            spark = dataset.sparkSession
            vector, label = self.getFeaturesCol(), self.getLabelCol()
            rows = dataset.select(F.unwrap_udt(vector).alias(vector), F.col(label).cast("double").alias(label))
            path = store.workspace(spark, "logistic-rows", store.new_run_id())
            rows.write.parquet(path)
            written = spark.read.schema(rows.schema).parquet(path)
            found = written.select(F.explode(F.col(vector)["indices"]).alias("i")).distinct().toPandas()["i"]
            if not len(found):
                return super()._fit(dataset)
            seen = np.sort(found.to_numpy())
            narrow = self._narrow(written, seen).coalesce(spark.sparkContext.defaultParallelism)
            return self._widen(super()._fit(narrow), seen, written.first()[vector]["size"])

    def _narrow(self, rows: DataFrame, seen: np.ndarray) -> DataFrame:
        """The vectors, whose indices become places among ``seen``, and the label."""
        shared = rows.sparkSession.sparkContext.broadcast(seen)

        def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kind, _, indices, values = batch.column(0).flatten()
                places = pa.array(np.searchsorted(shared.value, indices.values.to_numpy()).astype(np.int32))
                sizes = pa.array(np.full(len(batch), len(shared.value), np.int32))
                parts = [kind, sizes, pa.ListArray.from_arrays(indices.offsets, places), values]
                vectors = pa.StructArray.from_arrays(parts, names=["type", "size", "indices", "values"])
                yield pa.RecordBatch.from_arrays([vectors, batch.column(1)], names=batch.schema.names)

        vector, label = rows.columns
        return rows.mapInArrow(renumber, T.StructType([T.StructField(vector, VectorUDT()), T.StructField(label, T.DoubleType())]))

    def _widen(self, model: LogisticRegressionModel, seen: np.ndarray, size: int) -> LogisticRegressionModel:
        """The model over all ``size`` features; a saved stock model takes the coefficients in."""
        spark = SparkSession.active()
        path = store.workspace(spark, "logistic-models", store.new_run_id())
        model.save(path)
        coefficients = np.zeros(size)
        coefficients[seen] = model.coefficients.toArray()
        saved = spark.read.parquet(f"{path}/data")
        row = (2, size, model.interceptVector, DenseMatrix(1, size, coefficients, isTransposed=True), False)
        spark.createDataFrame([row], saved.schema).write.mode("overwrite").parquet(f"{path}/data")
        return self._copyValues(LogisticRegressionModel.load(path))
