"""Saved models follow the data, and fits don't depend on where they run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ironyml.operators.features import word2vec_features
from ironyml.plans import scoring
from ironyml.plans.recipes import ALL_RECIPES
from ironyml.sources import store


def test_fingerprint_changes_when_a_file_is_rewritten_in_place(spark, tmp_path):
    path = str(tmp_path / "comments.parquet")

    def written(rows: int) -> str:
        spark.range(rows).toPandas().to_parquet(path)
        return store.fingerprint(spark.read.parquet(path))

    first = written(10)
    assert first == store.fingerprint(spark.read.parquet(path))
    assert first != written(11)


def test_recipes_have_the_same_parameters_in_every_thread(spark):
    here = [recipe.params() for recipe in ALL_RECIPES]
    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(lambda: [recipe.params() for recipe in ALL_RECIPES]).result() == here


def test_equal_input_gives_equal_word_vectors(spark):
    texts = spark.range(200).select(
        F.col("id").alias("comment_id"), F.concat_ws(" ", F.lit("well sure"), F.col("id") % 7, F.col("id") % 3).alias("comment")
    )
    vectors = [word2vec_features(texts, min_count=1).orderBy("comment_id").collect() for _ in range(2)]
    assert vectors[0] == vectors[1]


def test_margin_is_the_difference_of_raw_scores(spark):
    recipe = next(r for r in ALL_RECIPES if r.name == "tf-idf")
    rows = spark.createDataFrame([("oh great", 1.0), ("thank you", 0.0)] * 10, "comment string, target double")
    model = recipe.pipeline({}).fit(rows.withColumnRenamed("target", scoring.TARGET_COL))
    raw = vector_to_array("rawPrediction")
    expected = {r[0]: r[1] for r in model.transform(rows).select("comment", raw[1] - raw[0]).collect()}
    assert {r["comment"]: r["margin"] for r in scoring.score(model, rows, ("comment",)).collect()} == expected
