"""Model jobs: train, tune, select, evaluate, save and score.

Trained models are saved to the workspace under the table folder's name and
a fingerprint of the input files, so scoring jobs reuse the model trained on
exactly these tables and train one first when none is saved.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ironyml
from ironyml.operators import evaluation, filters
from ironyml.operators.split import DEFAULT_SEED
from ironyml.plans import scoring, training, tuning
from ironyml.plans.estimators import SpreadNaiveBayes
from ironyml.plans.recipes import ALL_RECIPES, DEFAULT_RECIPES, FEATURES_COL, TARGET_COL, TOKENS_COL, Recipe, recipe
from ironyml.jobs import corpus as corpus_sql
from ironyml.jobs.features import nb_scores_sql
from ironyml.schema import COMMENT_FIELDS
from ironyml.sources import store, tables
from ironyml.sources.tsv import parse_comment_lines, read_export_lines

KEY = "comment_id"
WINNER = "winner"
BEST_OF_ALL = "best_of_all_recipes"
TRIALS_SCHEMA = "recipe string, trial int, params map<string,double>, validation_auc double, is_best boolean"


def search_space(spark: SparkSession, root: str) -> list[tuning.SpaceRow]:
    """The parameters that recipes are tuned over."""
    return tuning.read_space(tables.search_space(spark, root))


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return tables.comments(spark, root).select(KEY, "label", "comment", "subreddit")


def _recipes_digest() -> str:
    """Changes whenever the library version or a recipe's defaults change, so a
    model saved by other code is never taken for this code's model."""
    spec = repr([(r.name, sorted(r.defaults.items())) for r in ALL_RECIPES]) + ironyml.__version__
    return hashlib.sha1(spec.encode("utf-8")).hexdigest()[:8]


def _location(spark: SparkSession, root: str, name: str, seed: int) -> str:
    digest = store.fingerprint(tables.comments(spark, root), tables.search_space(spark, root))
    return store.workspace(spark, "models", store.slug(root), f"{name}-seed{seed}-{digest}-{_recipes_digest()}")


def _trials_frame(spark: SparkSession, trials: list[tuning.Trial]) -> DataFrame:
    best: dict[str, tuning.Trial] = {}
    for t in trials:
        best.setdefault(t.recipe, t)
        if t.validation_auc > best[t.recipe].validation_auc:
            best[t.recipe] = t
    rows = [(t.recipe, t.trial, dict(t.params), t.validation_auc, best[t.recipe] is t) for t in trials]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


# ---------------------------------------------------------------- main job


def train_from_export(
    spark: SparkSession, export_path: str, root: str, recipes: tuple[str, ...] = DEFAULT_RECIPES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The main job on exported TSV files, with the search space of ``root``.

    Exported records have no id, so a hash of their fields splits them: equal
    records take the same side. The winner is saved apart from that of
    ``train_select_evaluate``. Returns ``recipe, n_lines, n_valid, n_train,
    n_test, validation_auc, test_auc``. Without both labels among the rows to
    learn from, nothing is saved and both AUCs are null.
    """
    lines = read_export_lines(spark, export_path)
    records = parse_comment_lines(lines).withColumn(KEY, F.xxhash64(*COMMENT_FIELDS))
    try:
        sel = training.train_and_select(records, search_space(spark, root), recipes, seed)
    except evaluation.MissingClassError:
        n_train, n_test = (part.count() for part in training.train_test(training.model_input(records), seed))
        found = (recipes[0], lines.count(), n_train + n_test, n_train, n_test, None, None)
    else:
        models = store.workspace(spark, "models", store.slug(root), "export-winner")
        store.save_model(sel.model, models, spark, note=sel.recipe)
        counts = (lines.count(), sel.n_train + sel.n_test, sel.n_train, sel.n_test)
        found = (sel.recipe, *counts, sel.validation_auc, sel.test_auc)
    return spark.createDataFrame(
        [found],
        "recipe string, n_lines bigint, n_valid bigint, n_train bigint, n_test bigint, validation_auc double, test_auc double",
    )


def train_select_evaluate(
    spark: SparkSession, root: str, recipes: tuple[str, ...] = DEFAULT_RECIPES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train the enabled recipes, keep the best by validation AUC, refit it on
    all training rows, save it and report its test AUC.

    Returns and writes ``recipe, n_train, n_test, validation_auc, test_auc``.
    """
    sel = training.train_and_select(_comments(spark, root), search_space(spark, root), recipes, seed)
    location = _location(spark, root, WINNER if recipes == DEFAULT_RECIPES else "winner-custom", seed)
    store.save_model(sel.model, location, spark, note=sel.recipe)
    report = spark.createDataFrame(
        [(sel.recipe, sel.n_train, sel.n_test, sel.validation_auc, sel.test_auc)],
        "recipe string, n_train bigint, n_test bigint, validation_auc double, test_auc double",
    )
    store.publish_table(report, f"{location}/report")
    return report


def saved_winner(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> tuple[PipelineModel, str]:
    """The model saved by ``train_select_evaluate`` for these tables, trained now
    if none is saved yet; returns ``(model, recipe name)``."""
    location = _location(spark, root, WINNER, seed)
    found = store.load_latest_model(spark, location)
    if found is None:
        train_select_evaluate(spark, root, DEFAULT_RECIPES, seed)
        found = store.load_latest_model(spark, location)
    return found


# ------------------------------------------------------- selection over all six


def _select_all(spark: SparkSession, root: str, seed: int) -> tuple[PipelineModel, str, DataFrame]:
    """Tune all six recipes on the same validation rows, refit the winner on
    all training rows and save it with the trial table; reuse a saved run."""
    location = _location(spark, root, BEST_OF_ALL, seed)
    found = store.load_latest_model(spark, location)
    if found is not None and store.latest_snapshot(spark, f"{location}/trials"):
        return found[0], found[1], store.read_published(spark, f"{location}/trials")
    sel = training.train_and_select(
        _comments(spark, root), search_space(spark, root), tuple(r.name for r in ALL_RECIPES), seed, evaluate=False
    )
    store.save_model(sel.model, location, spark, note=sel.recipe)
    store.publish_table(_trials_frame(spark, sel.trials), f"{location}/trials")
    return sel.model, sel.recipe, store.read_published(spark, f"{location}/trials")


def tuning_report(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every candidate of every recipe with its validation AUC, its recipe's best
    and whether it is that best."""
    _, _, trials = _select_all(spark, root, seed)
    best = trials.groupBy("recipe").agg(F.max("validation_auc").alias("best_auc"))
    return trials.join(F.broadcast(best), "recipe").select(
        "recipe", "params", "validation_auc", "is_best", "best_auc"
    )


def grid_search(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every grid candidate of the recipes that have grid rows, validated on the
    same rows, with the best of each recipe marked."""
    space = search_space(spark, root)
    with_grid = [r.name for r in ALL_RECIPES if any(s.recipe == r.name and s.kind == tuning.GRID for s in space)]
    _, _, trials = _select_all(spark, root, seed)
    return trials.where(F.col("recipe").isin(with_grid)).select("recipe", "params", "validation_auc", "is_best")


def select_best_model(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``recipe, validation_auc`` of the recipe selection keeps (saved, refitted)."""
    _, name, trials = _select_all(spark, root, seed)
    return trials.where(F.col("recipe") == name).agg(
        F.first("recipe").alias("recipe"), F.max("validation_auc").alias("validation_auc")
    )


def _selected_on_test(spark: SparkSession, root: str, seed: int) -> tuple[str, DataFrame]:
    model, name, _ = _select_all(spark, root, seed)
    rows = training.model_input(_comments(spark, root))
    _, test = training.train_test(rows, seed)
    return name, training.score_rows(model, test)


def evaluate_on_test(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``recipe, n_test, test_auc`` of the selected model on the test rows."""
    name, scored = _selected_on_test(spark, root, seed)
    auc = evaluation.roc_auc(scored, "label", "margin")
    return auc.select(F.lit(name).alias("recipe"), F.col("n").alias("n_test"), F.col("auc").alias("test_auc"))


def test_accuracy(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``recipe, n_test, n_correct, accuracy`` of the selected model on test rows."""
    name, scored = _selected_on_test(spark, root, seed)
    return evaluation.accuracy(scored).select(F.lit(name).alias("recipe"), "n_test", "n_correct", "accuracy")


def confusion_counts(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """True/false positives and negatives of the selected model on test rows."""
    name, scored = _selected_on_test(spark, root, seed)
    return evaluation.confusion_counts(scored).select(F.lit(name).alias("recipe"), "*")


def threshold_report(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Precision, recall and false-positive rate of the selected model on test
    rows at every possible decision threshold."""
    model, _, _ = _select_all(spark, root, seed)
    _, test = training.train_test(filters.valid_comments(_comments(spark, root)), seed)
    counts = evaluation.margin_counts(scoring.score(model, test, (KEY, "label")))
    location = store.workspace(spark, "tables", store.slug(root), "test_margins")
    return evaluation.threshold_report(spark.read.parquet(store.publish_table(counts, location)))


def compare_recipes(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``recipe, validation_auc, test_auc, selected`` for all six recipes."""
    rows = training.compare_all(_comments(spark, root), search_space(spark, root), seed)
    return spark.createDataFrame(rows, "recipe string, validation_auc double, test_auc double, selected boolean")


def holdout_validation(spark: SparkSession, root: str, recipe_name: str = "tf-idf",
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """``recipe, n_inner_train, n_validation, validation_auc`` of one recipe's
    hold-out tuning; the best candidate is refitted on all training rows."""
    rows = training.model_input(_comments(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, _ = training.train_test(rows, seed)
        cands = tuning.grid_candidates(search_space(spark, root), recipe_name)
        h = tuning.holdout_validation(recipe_name, cands, train, seed, refit=True)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(h.recipe, h.n_inner_train, h.n_validation, h.best.validation_auc)],
        "recipe string, n_inner_train bigint, n_validation bigint, validation_auc double",
    )


def random_search(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded random candidates of every recipe with random rows, validated on
    the same rows: ``recipe, trial, params, validation_auc, is_best``."""
    space = search_space(spark, root)
    names = [r.name for r in ALL_RECIPES if tuning.random_candidates(space, r.name, seed)]
    cands = {n: tuning.random_candidates(space, n, seed) for n in names}
    rows = training.model_input(_comments(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, _ = training.train_test(rows, seed)
        holdouts = training.tune_recipes(train, space, tuple(names), seed, cands)
    finally:
        rows.unpersist()
    return _trials_frame(spark, [t for h in holdouts for t in h.trials])


# ------------------------------------------------------------ single recipes


def _recipe_on_test(spark: SparkSession, root: str, name: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tune one recipe on training rows, refit the best and score each distinct
    test comment: ``comment_id, label, margin, probability, prediction``."""
    rows = training.model_input(_comments(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = training.train_test(rows, seed)
        cands = tuning.job_candidates(search_space(spark, root), name, seed)
        h = tuning.holdout_validation(recipe(name), cands, train, seed, refit=True)
    finally:
        rows.unpersist()
    return training.score_rows(h.model, test.distinct())


def tfidf_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores of the TF-IDF logistic regression recipe."""
    return _recipe_on_test(spark, root, "tf-idf")


def ngram_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores of the word n-gram TF-IDF logistic regression recipe."""
    return _recipe_on_test(spark, root, "NGram-LR")


def word2vec_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores of the averaged word vector logistic regression recipe."""
    return _recipe_on_test(spark, root, "word2vec")


def word2vec_svm(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores of the averaged word vector linear SVM recipe."""
    return _recipe_on_test(spark, root, "linearSVC")


def word2vec_forest(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores of the averaged word vector random forest recipe."""
    return _recipe_on_test(spark, root, "Random Forest")


def naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores of the TF-IDF naive Bayes recipe."""
    return _recipe_on_test(spark, root, "Naive-Bayes with TF_IDF")


# ------------------------------------------------------------ custom recipes


def _raw_counts(p: dict) -> list:
    return [HashingTF(inputCol=TOKENS_COL, outputCol=FEATURES_COL, numFeatures=p["num_features"])]


def _multinomial_bayes(p: dict) -> SpreadNaiveBayes:
    return SpreadNaiveBayes(featuresCol=FEATURES_COL, labelCol=TARGET_COL, smoothing=p["smoothing"])


# A user-defined recipe: naive Bayes on raw hashed term counts (no IDF),
# with its own search space over the smoothing.
RAW_COUNT_BAYES = Recipe(
    "Naive-Bayes with TF",
    ("num_features",),
    {"num_features": 262144.0, "smoothing": 1.0},
    _raw_counts,
    _multinomial_bayes,
)
RAW_COUNT_BAYES_SPACE = [
    tuning.SpaceRow(RAW_COUNT_BAYES.name, "num_features", tuning.GRID, (262144.0,), None, None, None),
    tuning.SpaceRow(RAW_COUNT_BAYES.name, "smoothing", tuning.GRID, (0.5, 1.0, 2.0), None, None, None),
]


def custom_recipe(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tune a user-defined recipe next to the default one on the same rows,
    select, refit and score the winner once on test.

    Returns ``recipe, trial, params, validation_auc, is_best, selected,
    test_auc`` (the test AUC only on the selected recipe's best candidate).
    """
    space = search_space(spark, root) + RAW_COUNT_BAYES_SPACE
    sel = training.train_and_select(_comments(spark, root), space, (DEFAULT_RECIPES[0], RAW_COUNT_BAYES), seed)
    trials = _trials_frame(spark, sel.trials)
    selected = F.col("recipe") == F.lit(sel.recipe)
    return trials.select(
        "*",
        selected.alias("selected"),
        F.when(selected & F.col("is_best"), F.lit(sel.test_auc)).cast("double").alias("test_auc"),
    )


# ------------------------------------------------------------- input variants


def _winner_report(spark: SparkSession, root: str, seed: int) -> DataFrame:
    """The report published by ``train_select_evaluate`` for these tables."""
    location = f"{_location(spark, root, WINNER, seed)}/report"
    if store.latest_snapshot(spark, location) is None:
        train_select_evaluate(spark, root, DEFAULT_RECIPES, seed)
    return store.read_published(spark, location)


def _variant_report(spark: SparkSession, root: str, variant: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Plain comments against one changed model input, on the same key split.

    The plain row is the default training job's own report (trained now if
    not yet saved); only the changed input is trained here.
    """
    comments = tables.comments(spark, root).select(
        KEY, "label", "comment", "subreddit", "author", "parent_comment"
    )
    changed = training.context_variants(comments, variant)[variant]
    result = training.train_and_select(changed, search_space(spark, root), DEFAULT_RECIPES, seed)
    plain = _winner_report(spark, root, seed).select(
        F.lit("plain").alias("variant"), "n_train", "n_test", "test_auc"
    )
    other = spark.createDataFrame(
        [(variant, result.n_train, result.n_test, result.test_auc)],
        "variant string, n_train bigint, n_test bigint, test_auc double",
    )
    return plain.unionByName(other)


def parent_context_training(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC of the default recipe on plain comments and with the parent appended."""
    return _variant_report(spark, root, "parent_context")


def subreddit_context_training(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC of the default recipe on plain comments and with the subreddit appended."""
    return _variant_report(spark, root, "subreddit_context")


def author_context_training(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC of the default recipe on plain comments and with the author appended."""
    return _variant_report(spark, root, "author_context")


def cleaned_text_training(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC of the default recipe on plain and on basic-cleaned comments."""
    return _variant_report(spark, root, "cleaned")


# ------------------------------------------------------------------ leakage


def duplicate_text_leakage(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How many test comments also occur as training text, up to case and
    trailing spaces: ``n_test, n_test_seen_in_train, share``.

    Copies inflate test AUC. Each side is first reduced to one row per
    normalised text (with its row count), so a text repeated many times is
    one row on each side of the join.
    """
    rows = training.model_input(_comments(spark, root))
    train, test = training.train_test(rows, seed)
    norm = F.rtrim(F.lower(F.col("comment"))).alias("text")
    seen = train.select(norm).distinct()
    per_text = test.groupBy(norm).agg(F.count(F.lit(1)).alias("n"))
    flagged = per_text.join(seen.withColumn("in_train", F.lit(True)), "text", "left")
    return flagged.agg(
        F.sum("n").alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("in_train"), F.col("n"))), F.lit(0)).alias("n_test_seen_in_train"),
    ).withColumn("share", F.col("n_test_seen_in_train") / F.col("n_test"))


# ------------------------------------------------------------------ scoring


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, margin, probability, prediction`` for every distinct valid
    comment under the saved winner."""
    model, _ = saved_winner(spark, root)
    rows = filters.valid_comments(tables.comments(spark, root)).select(KEY, "comment").distinct()
    return scoring.score(model, rows, (KEY,))


def score_new_text(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the saved winner for incoming texts, written as a table.

    Returns ``text_id, prediction, verdict`` as written; a redelivered
    message is scored again and gives a second row.
    """
    model, _ = saved_winner(spark, root)
    texts = tables.incoming_texts(spark, root).select("text_id", "text")
    out = scoring.verdicts(model, texts, ("text_id",)).select("text_id", "prediction", "verdict")
    location = store.workspace(spark, "tables", store.slug(root), "verdicts")
    store.publish_table(out, location)
    return store.read_published(spark, location)


def explain_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """``text_id, token, n, contribution, margin``: what each word of an incoming
    text adds to the saved winner's log-odds; redelivered texts count once."""
    model, _ = saved_winner(spark, root)
    texts = scoring.scorable_texts(tables.incoming_texts(spark, root).select("text_id", "text")).distinct()
    return scoring.explain_texts(model, texts)


def verdict_share_by_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """``subreddit, n_texts, n_sarcastic, share`` of distinct incoming texts."""
    model, _ = saved_winner(spark, root)
    texts = scoring.scorable_texts(tables.incoming_texts(spark, root).select("text_id", "subreddit", "text"))
    scored = scoring.score(model, texts.distinct(), ("text_id", "subreddit"), text_col="text")
    return (
        scored.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n_texts"), F.count_if(F.col("prediction") == 1.0).alias("n_sarcastic"))
        .withColumn("share", F.col("n_sarcastic") / F.col("n_texts"))
    )


def auc_by_subreddit(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``subreddit, n_test, n_positive, auc`` of the saved winner on test rows."""
    model, _ = saved_winner(spark, root, seed)
    rows = training.model_input(_comments(spark, root), carry=("subreddit",))
    _, test = training.train_test(rows, seed)
    scored = training.score_rows(model, test, ("label", "subreddit"))
    auc = evaluation.roc_auc(scored, "label", "margin", by=["subreddit"])
    return auc.select("subreddit", F.col("n").alias("n_test"), "n_positive", "auc")


def _top_words(spark: SparkSession, root: str, side: str) -> DataFrame:
    model, _ = saved_winner(spark, root)
    vocab = scoring.frequent_vocabulary(filters.valid_comments(tables.comments(spark, root)).select("comment"))
    scored = scoring.score_words(model, vocab)
    return scoring.top_scored_words(scored, side).select("rank", "word", "margin", "probability", "prediction")


def top_words_positive(spark: SparkSession, root: str) -> DataFrame:
    """The 15 frequent words the saved winner scores most sarcastic."""
    return _top_words(spark, root, "positive")


def top_words_negative(spark: SparkSession, root: str) -> DataFrame:
    """The 15 frequent words the saved winner scores most sincere."""
    return _top_words(spark, root, "negative")


def indicative_words_report(spark: SparkSession, root: str) -> DataFrame:
    """``side, rank, word, margin``: both ends of the saved winner's word ranking."""
    model, _ = saved_winner(spark, root)
    return scoring.indicative_words(model, tables.comments(spark, root))


# The tuned 'Naive-Bayes with TF_IDF' recipe: one candidate (smoothing 1,
# 2^18 buckets), so the refitted model is naive Bayes on all training rows of
# the seeded split, scored on each distinct test comment.
_SPLIT_U = (
    "CAST(CAST('0x' || substr(md5('1234:' || CAST(comment_id AS VARCHAR)), 1, 8) AS UBIGINT) AS DOUBLE) "
    "/ CAST(4294967296 AS DOUBLE)"
)
_TRAIN_ROWS_SQL = f"SELECT * FROM ({corpus_sql.VALID_COMMENTS_SQL}) WHERE {_SPLIT_U} < 0.8"
_TEST_ROWS_SQL = f"SELECT * FROM ({corpus_sql.VALID_COMMENTS_SQL}) WHERE {_SPLIT_U} >= 0.8"
NAIVE_BAYES_SQL = (
    "SELECT d.comment_id, d.label, s.raw_positive - s.raw_negative AS margin, "
    "1.0 / (1.0 + exp(s.raw_negative - s.raw_positive)) AS probability, "
    "CAST(CASE WHEN s.raw_positive - s.raw_negative > 0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction "
    f"FROM (SELECT DISTINCT comment_id, label FROM ({_TEST_ROWS_SQL})) d JOIN ("
    + nb_scores_sql(
        f"SELECT DISTINCT comment_id, {corpus_sql.tokens_sql()} AS t FROM ({_TEST_ROWS_SQL})", "comment_id", _TRAIN_ROWS_SQL
    )
    + ") s USING (comment_id)"
)
DUPLICATE_TEXT_LEAKAGE_SQL = (
    "WITH tr AS (SELECT DISTINCT rtrim(" + corpus_sql.JAVA_LOWER_SQL.format(x="comment") + ", ' ') AS text "
    f"FROM ({_TRAIN_ROWS_SQL})), "
    "te AS (SELECT rtrim(" + corpus_sql.JAVA_LOWER_SQL.format(x="comment") + ", ' ') AS text, count(*) AS n "
    f"FROM ({_TEST_ROWS_SQL}) GROUP BY 1) "
    "SELECT CAST(sum(te.n) AS BIGINT) AS n_test, "
    "CAST(coalesce(sum(te.n) FILTER (WHERE tr.text IS NOT NULL), 0) AS BIGINT) AS n_test_seen_in_train, "
    "CAST(sum(te.n) FILTER (WHERE tr.text IS NOT NULL) AS DOUBLE) / CAST(sum(te.n) AS DOUBLE) AS share "
    "FROM te LEFT JOIN tr USING (text)"
)
