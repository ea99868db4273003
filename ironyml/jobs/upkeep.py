"""Keep a deployed classifier sound: retrain it, calibrate it, tell how far its score can be trusted, and what to label next."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.jobs import ingest, models
from ironyml.operators import filters
from ironyml.operators.evaluation import auc_interval, roc_auc
from ironyml.operators.sampling import weighted_draws
from ironyml.operators.split import DEFAULT_SEED, unit_hash
from ironyml.plans import scoring, training
from ironyml.plans.recipes import DEFAULT_RECIPES
from ironyml.schema import COMMENT_FIELDS
from ironyml.sources import store, tables


def promoted_location(spark: SparkSession, root: str) -> str:
    """Where ``retrain_with_new_export`` saves the model it promotes."""
    return store.workspace(spark, "models", store.slug(root), "promoted")


def retrain_with_new_export(
    spark: SparkSession, root: str, recipes: tuple[str, ...] = DEFAULT_RECIPES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Refit with newly exported comments and promote the new model only if it ranks better.

    The current model is the saved winner of ``train_select_evaluate``. The
    new one is tuned and fitted in the same way on that job's training rows
    and those among the export's ``comment_lines``. Exported records have no
    id, so a hash of their fields deals them to the sides: equal lines share
    one. Both models rank all test rows, old and new; the current one stays on
    a tie, and where the test rows lack a label.

    The promoted model is saved apart; the current winner stays as it is.
    Returns ``model, n_train, n_test, test_auc, promoted``.
    """
    current, current_recipe = models.saved_winner(spark, root, seed)
    known = tables.comments(spark, root).select(training.KEY, training.LABEL, "comment")
    records = ingest.scan_comment_lines(spark, root)
    fresh = records.select(F.xxhash64(*COMMENT_FIELDS).alias(training.KEY), training.LABEL, "comment")
    rows = training.model_input(known.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True))), carry=("fresh",))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = training.train_test(rows, seed)
        retrained = training.fit_best(train, models.search_space(spark, root), recipes, seed)
        n_known, n_train = train.agg(F.count_if(~F.col("fresh")), F.count("*")).first()
        found = []
        for name, model, n in (("current", current, n_known), ("retrained", retrained.model, n_train)):
            ranked = roc_auc(training.score_rows(model, test)).first()
            found.append((name, n, ranked["n"] if ranked else 0, ranked["auc"] if ranked else None))
    finally:
        rows.unpersist()
    better = found[1][3] is not None and found[1][3] > found[0][3]
    winner = (retrained.model, retrained.recipe) if better else (current, current_recipe)
    store.save_model(winner[0], promoted_location(spark, root), spark, note=winner[1])
    report = [(*row, (row[0] == "retrained") == better) for row in found]
    return spark.createDataFrame(report, "model string, n_train bigint, n_test bigint, test_auc double, promoted boolean")


def test_auc_interval(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``recipe, n_test, test_auc, lower, upper``: the saved winner's AUC on test comments with its 95 % interval.

    The interval comes from resampled test comments; a comment's copies are
    drawn together. It is null, as the AUC is, if the test rows lack a label.
    """
    model, name = models.saved_winner(spark, root, seed)
    _, test = training.train_test(filters.valid_comments(tables.comments(spark, root)), seed)
    scored = training.score_rows(model, test)
    scored = spark.read.parquet(store.publish_table(scored, store.workspace(spark, "tables", store.slug(root), "test_scores")))
    ranked = roc_auc(scored).first()
    auc = ranked["auc"] if ranked else None
    ends = auc_interval(scored, training.KEY, seed=seed) if auc is not None else (None, None)
    columns = "recipe string, n_test bigint, test_auc double, lower double, upper double"
    return spark.createDataFrame([(name, ranked["n"] if ranked else 0, auc, *ends)], columns)


def calibration_location(spark: SparkSession, root: str) -> str:
    """Where ``calibrated_probabilities`` saves the function from margins to probabilities."""
    return store.workspace(spark, "models", store.slug(root), "calibration")


def calibrated(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Add the ``calibrated`` probability of label 1 to rows with a ``margin``; null without a model."""
    if model is None:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    return model.transform(scored)


def calibrated_probabilities(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``comment_id, label, part, margin, calibrated`` of every test comment.

    A hash of the text deals comments to two parts. On the part ``fit`` the
    saved winner's margins are mapped to the closest non-decreasing
    probabilities; the part ``check`` shows how these hold on other comments.
    The mapping is saved; ``calibrated`` applies it to new scores.
    """
    model, _ = models.saved_winner(spark, root, seed)
    rows = filters.valid_comments(tables.comments(spark, root)).select(training.KEY, training.LABEL, "comment").distinct()
    _, test = training.train_test(rows, seed)
    part = F.when(unit_hash("comment", seed + 2) < 0.5, "fit").otherwise("check")
    scored = scoring.score(model, test.withColumn("part", part), (training.KEY, training.LABEL, "part"))
    location = store.workspace(spark, "tables", store.slug(root), "calibration_scores")
    scored = spark.read.parquet(store.publish_table(scored.drop("probability", "prediction"), location))
    fitted = None
    # One row a margin: equal ones share a probability, and fewer rows reach the pooling.
    margins = scored.where("part = 'fit'").groupBy("margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    if not margins.isEmpty():
        columns = {"featuresCol": "margin", "labelCol": "label", "weightCol": "weight", "predictionCol": "calibrated"}
        fitted = IsotonicRegression(**columns).fit(margins)
        fitted.save(f"{calibration_location(spark, root)}/{store.new_run_id()}")
    return calibrated(scored, fitted).select(training.KEY, training.LABEL, "part", "margin", "calibrated")


def labelling_sample(spark: SparkSession, root: str, size: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """``text_id, subreddit, draw, text, weight``: incoming texts that people should label next.

    From each subreddit ``size`` texts are drawn, those that the saved winner
    is unsure about with a higher chance: a text weighs ``p * (1 - p)``, p
    being its probability of label 1. Redelivered texts count once.
    """
    model, _ = models.saved_winner(spark, root)
    texts = scoring.scorable_texts(tables.incoming_texts(spark, root).select("text_id", "subreddit", "text")).dropDuplicates(["text_id"])
    rows = scoring.score(model, texts.withColumn("comment", F.col("text")), ("text_id", "subreddit", "text"))
    rows = rows.withColumn("weight", F.col("probability") * (1 - F.col("probability")))
    drawn = weighted_draws(rows, "subreddit", "text_id", "weight", size, seed)
    return drawn.select("text_id", "subreddit", "draw", "text", "weight")
