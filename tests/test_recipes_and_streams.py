"""Recipes on a planted-signal corpus, selection, saving, scoring and streams."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ironyml.operators.evaluation import auc_value
from ironyml.plans import scoring, training, tuning
from ironyml.plans.recipes import ALL_RECIPES
from ironyml.sources import store
from ironyml.streaming import counts, scoring as stream_scoring

# Filler words and one phrase per class, invented for the test.
FILLER = "the a of to and is it that you this for on was with".split()
PHRASES = {1: "oh sure totally", 0: "thanks for sharing"}

# Small feature spaces and few iterations keep the fits quick; the point is
# that every recipe learns the planted phrase.
FAST = {
    "tf-idf": [{"num_features": 4096.0, "max_iter": 10.0}],
    "NGram-LR": [{"num_features": 4096.0, "ngram_n": 2.0, "max_iter": 10.0}],
    "word2vec": [{"window_size": 3.0, "max_iter": 10.0}],
    "linearSVC": [{"window_size": 3.0}],
    "Random Forest": [{"num_trees": 10.0, "max_depth": 5.0}],
    "Naive-Bayes with TF_IDF": [{"num_features": 4096.0}],
}


def planted(spark, n=500, positive_share=0.5, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < positive_share else 0
        words = [rng.choice(FILLER) for _ in range(rng.randint(3, 12))]
        at = rng.randint(0, len(words))
        text = " ".join(words[:at] + PHRASES[y].split() + words[at:])
        rows.append((i, y, text.capitalize() if rng.random() < 0.3 else text, f"sub{i % 3}"))
    return spark.createDataFrame(rows, "comment_id long, label int, comment string, subreddit string")


def test_every_recipe_learns_the_planted_phrase(spark):
    df = planted(spark)
    rows = training.model_input(df).persist()
    train, test = training.train_test(rows)
    holdouts = training.tune_recipes(train, [], tuple(r.name for r in ALL_RECIPES), candidates=FAST, refit_all=True)
    for h in holdouts:
        scored = training.score_rows(h.model, test)
        assert auc_value(scored) > 0.9, h.recipe
        out = scored.select("margin", "probability", "prediction").collect()
        assert all(r.probability is None for r in out) == (h.recipe == "linearSVC")
        assert all((r.prediction == 1.0) == (r.margin > 0) for r in out)
        if h.recipe in ("tf-idf", "NGram-LR", "word2vec", "Naive-Bayes with TF_IDF"):
            # The margin is the log-odds of label 1.
            assert all(abs(r.probability - 1 / (1 + math.exp(-r.margin))) < 1e-9 for r in out), h.recipe
        assert h.n_validation > 0 and h.n_inner_train > h.n_validation
    winner = training.select(holdouts)
    assert winner.best.validation_auc == max(h.best.validation_auc for h in holdouts)
    rows.unpersist()


def test_training_on_a_majority_of_ones_does_not_invert(spark):
    df = planted(spark, positive_share=0.85, seed=4)
    sel = training.train_and_select(df, [], ("Naive-Bayes with TF_IDF",),
                                    candidates={"Naive-Bayes with TF_IDF": FAST["Naive-Bayes with TF_IDF"]})
    assert sel.test_auc > 0.9
    assert sel.n_train + sel.n_test == 500


def test_saved_model_scores_the_same_and_equal_texts_score_equally(spark, scratch_dir):
    df = planted(spark, seed=2)
    sel = training.train_and_select(df, [], ("tf-idf",), candidates={"tf-idf": FAST["tf-idf"]})
    path = store.save_model(sel.model, f"{scratch_dir}/models", spark, note=sel.recipe)
    loaded, note = store.load_latest_model(spark, f"{scratch_dir}/models")
    assert note == "tf-idf" and path.startswith(scratch_dir)
    texts = df.select("comment_id", "comment").union(df.select(F.col("comment_id") + 1000, "comment"))
    a = {r[0]: r[1] for r in scoring.score(sel.model, texts, ("comment_id",)).select("comment_id", "margin").collect()}
    b = {r[0]: r[1] for r in scoring.score(loaded, texts, ("comment_id",)).select("comment_id", "margin").collect()}
    assert a == b
    assert all(a[k] == a[k + 1000] for k in range(500))


def test_search_space_candidates(spark):
    space = [
        tuning.SpaceRow("r", "a", "grid", (1.0, 2.0), None, None, None),
        tuning.SpaceRow("r", "b", "grid", (5.0,), None, None, None),
        tuning.SpaceRow("r", "c", "log_uniform", None, 0.001, 1.0, 8),
        tuning.SpaceRow("r", "d", "choice", (3.0, 4.0, 6.0), None, None, 2),
    ]
    assert tuning.grid_candidates(space, "r") == [{"a": 1.0, "b": 5.0}, {"a": 2.0, "b": 5.0}]
    drawn = tuning.random_candidates(space, "r", seed=5)
    assert len(drawn) == 8 and drawn == tuning.random_candidates(space, "r", seed=5)
    assert drawn != tuning.random_candidates(space, "r", seed=6)
    assert all(0.001 <= c["c"] <= 1.0 and c["d"] in (3.0, 4.0, 6.0) and c["a"] == 1.0 for c in drawn)
    assert tuning.job_candidates(space, "r") == tuning.grid_candidates(space, "r")


def test_publishing_replaces_what_readers_see(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    first = store.publish_table(spark.createDataFrame([(1,)], "x int"), root)
    second = store.publish_table(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert first != second
    assert sorted(r[0] for r in store.read_published(spark, root).collect()) == [2, 3]


@pytest.fixture()
def scored_model(spark):
    df = planted(spark, seed=3)
    return training.train_and_select(df, [], ("tf-idf",), candidates={"tf-idf": FAST["tf-idf"]}).model


def _incoming(spark, rows):
    return spark.createDataFrame(rows, stream_scoring.INCOMING_SCHEMA)


def test_stream_scoring_equals_batch_and_resumes(spark, scratch_dir, scored_model):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    # Incoming texts, invented for the test: a null, a blank and a redelivery.
    first = [(1, t, t, "s", "u", "oh sure totally the"), (2, t, t, None, None, None),
             (3, t, t, "s", "u", "   "), (4, t, t, "s", "u", "thanks for sharing it")]
    second = [(4, t, t, "s", "u", "thanks for sharing it"), (5, t, t, "s", None, "\t")]
    src, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    _incoming(spark, first).write.parquet(f"{src}/d1")
    stream_scoring.run_scoring_once(spark, scored_model, f"{src}/*", sink, ckpt)
    assert stream_scoring.read_scored(spark, sink).count() == 2
    _incoming(spark, second).write.parquet(f"{src}/d2")
    stream_scoring.run_scoring_once(spark, scored_model, f"{src}/*", sink, ckpt)
    stream_scoring.run_scoring_once(spark, scored_model, f"{src}/*", sink, ckpt)
    streamed = sorted(tuple(r) for r in stream_scoring.read_scored(spark, sink).select("text_id", "prediction", "verdict").collect())
    batch = scoring.verdicts(scored_model, _incoming(spark, first + second), ("text_id",))
    assert streamed == sorted(tuple(r) for r in batch.select("text_id", "prediction", "verdict").collect())
    assert [r[0] for r in streamed] == [1, 4, 4, 5]


def test_running_counts_equal_batch_counts(spark, scratch_dir):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    parts = [[(1, t, t, None, None, "a b  a"), (2, t, t, None, None, None)],
             [(1, t, t, None, None, "a b  a"), (3, t, t, None, None, "b ")]]
    src, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    for i, rows in enumerate(parts):
        _incoming(spark, rows).write.parquet(f"{src}/d{i}")
        counts.run_word_counts(spark, f"{src}/*", sink, ckpt, stream_scoring.INCOMING_SCHEMA)
    counts.run_word_counts(spark, f"{src}/*", sink, ckpt, stream_scoring.INCOMING_SCHEMA)
    assert dict(counts.current_word_counts(spark, sink).collect()) == {"a": 4, "b": 3, "": 2}


def test_running_class_balance(spark, scratch_dir):
    rows = [(1, 1, "x", None, None, None, None, None, None, None, None),
            (2, 0, "y", None, None, None, None, None, None, None, None),
            (3, None, "z", None, None, None, None, None, None, None, None),
            (4, 1, " ", None, None, None, None, None, None, None, None)]
    src, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    for i, chunk in enumerate([rows[:2], rows[2:], rows[:1]]):
        spark.createDataFrame(chunk, counts.COMMENTS_SCHEMA).write.parquet(f"{src}/d{i}")
        counts.run_class_balance(spark, f"{src}/*", sink, ckpt)
    got = counts.current_class_balance(spark, sink).first()
    assert (got.n_total, got.n_positive, got.n_negative) == (3, 2, 1)


def test_pipeline_models_round_trip(spark, scratch_dir, scored_model):
    scored_model.save(f"{scratch_dir}/m")
    assert isinstance(PipelineModel.load(f"{scratch_dir}/m"), PipelineModel)
