"""Scoring with fitted recipes: batch scores, verdicts and word rankings.

A fitted recipe is a ``PipelineModel`` over the ``comment`` column. Scoring
is a narrow transformation: every row is scored on its own by the model the
executors hold, with no shuffle, so equal texts always get equal scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironyml.functions.text import has_text, model_tokens
from ironyml.operators.features import DEFAULT_NUM_FEATURES, tfidf_pipeline
from ironyml.operators.filters import valid_comments
from ironyml.operators.stats import frequent_vocabulary
from ironyml.plans.estimators import SpreadNaiveBayes
from ironyml.functions.vectors import margin_of
from ironyml.plans.recipes import TARGET_COL, TEXT_COL
from ironyml.plans.tuning import scores, with_target
from ironyml.schema import NEGATIVE_VERDICT, POSITIVE_VERDICT

TOP_WORDS = 15
FREQUENT_WORD_THRESHOLD = 10


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...], text_col: str = TEXT_COL) -> DataFrame:
    """``keep`` columns plus ``margin``, ``probability`` and ``prediction``.

    ``margin`` is positive minus negative raw score; ``probability`` is
    the probability of label 1, null for a model that gives none;
    ``prediction`` is 1.0 exactly when the margin is positive.
    """
    rows = df.select(*keep, F.col(text_col).alias(TEXT_COL)) if text_col != TEXT_COL else df
    scored = scores(model.transform(rows), model).withColumn("margin", margin_of("rawPrediction"))
    return scored.select(*keep, "margin", "probability", "prediction")


def verdict(prediction: Column | str = "prediction", negative: str = NEGATIVE_VERDICT,
            positive: str = POSITIVE_VERDICT) -> Column:
    """``negative`` (default ``'Not Sarcastic'``) for a prediction of 0.0,
    ``positive`` (default ``'Sarcastic'``) otherwise."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 0.0, F.lit(negative)).otherwise(F.lit(positive))


def scorable_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Incoming rows worth scoring: text present and not only U+0020 spaces."""
    return df.where(has_text(text_col))


def verdicts(model: PipelineModel, texts: DataFrame, keep: tuple[str, ...] = ("text_id",),
             text_col: str = "text") -> DataFrame:
    """Score incoming texts and name each verdict; blank texts are skipped."""
    scored = score(model, scorable_texts(texts, text_col), keep, text_col)
    return scored.withColumn("verdict", verdict("prediction"))


def score_words(model: PipelineModel, words: DataFrame, word_col: str = "word") -> DataFrame:
    """Score each word as a one-word text: ``word, margin, probability, prediction``."""
    return score(model, words, (word_col,), text_col=word_col)


def top_scored_words(scored_words: DataFrame, side: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most extreme words of one side with their ``rank`` (1 = most).

    ``positive`` takes the highest margins, ``negative`` the lowest; ties go to
    the word first in code-point order. Planned as a distributed top-k.
    """
    margin = F.col("margin").desc() if side == "positive" else F.col("margin").asc()
    order = [margin, F.col("word").asc()]
    top = scored_words.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def indicative_words(model: PipelineModel, comments: DataFrame, k: int = TOP_WORDS,
                     threshold: int = FREQUENT_WORD_THRESHOLD) -> DataFrame:
    """``side, rank, word, margin``: the ``k`` frequent words a model scores most
    sarcastic and the ``k`` it scores most sincere."""
    vocab = frequent_vocabulary(valid_comments(comments), threshold)
    scored = score_words(model, vocab)
    sides = [
        top_scored_words(scored, side, k).select(F.lit(side).alias("side"), "rank", "word", "margin")
        for side in ("positive", "negative")
    ]
    return sides[0].unionByName(sides[1])


def explain_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """How much every word of a text adds to its log-odds of being sarcastic.

    ``model`` is a linear one over token counts, so a word adds as often as it
    occurs what it scores as a one-word text, less the intercept. ``texts``
    holds ``text_id, text``; returns ``text_id, token, n, contribution, margin``.
    """
    rows = texts.select("text_id", F.col("text").alias(TEXT_COL))
    scored = scores(model.transform(rows), model).select("text_id", "margin", F.explode(model_tokens(TEXT_COL)).alias(TEXT_COL))
    words = scored.groupBy("text_id", "margin", TEXT_COL).agg(F.count("*").alias("n")).withColumnRenamed("margin", "text_margin")
    alone = scores(model.transform(words), model)
    added = F.col("n") * (F.col("margin") - F.lit(model.stages[-1].intercept))
    return alone.select("text_id", F.col(TEXT_COL).alias("token"), "n", added.alias("contribution"), F.col("text_margin").alias("margin"))


def exact_naive_bayes(comments: DataFrame, num_features: int = DEFAULT_NUM_FEATURES,
                          smoothing: float = 1.0) -> PipelineModel:
    """Multinomial naive Bayes on TF-IDF of model tokens, fitted on every
    trainable comment. Closed-form, so it is exactly reproducible."""
    rows = with_target(valid_comments(comments).select("label", TEXT_COL))
    pipe = Pipeline(stages=tfidf_pipeline(TEXT_COL, num_features).getStages() + [
        SpreadNaiveBayes(featuresCol="features", labelCol=TARGET_COL, smoothing=smoothing)
    ])
    return pipe.fit(rows)


def class_scores(model: PipelineModel, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus both raw scores, the probability of label 1 and the
    prediction (1.0 iff the positive raw score is higher)."""
    out = model.transform(df)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return out.select(
        *keep,
        raw[0].alias("raw_negative"),
        raw[1].alias("raw_positive"),
        prob[1].alias("prob_positive"),
        F.when(raw[1] > raw[0], 1.0).otherwise(0.0).alias("prediction"),
    )
