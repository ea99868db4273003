"""The six feature-plus-classifier recipes, as data.

A recipe names its feature stages (model tokens -> ``features``), its
classifier (``features`` + ``target`` -> raw scores) and its parameter
defaults. Every fitted recipe is a plain ``pyspark.ml.PipelineModel`` that
reads the ``comment`` column, so it can be saved, reloaded and applied to
any table or stream that has one.

Every recipe trains on the raw 0/1 label (label 1 is positive whichever
class is commoner) and is evaluated by the margin: the positive minus the
negative raw score, or for linear models, whose raw scores are (-m, m), the
model's margin m itself (the log-odds for logistic regression).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, NGram, Tokenizer

from ironyml.operators.features import EMBEDDING_PARTITIONS, word2vec_stage
from ironyml.plans.estimators import SeenLogisticRegression, SpreadNaiveBayes

TEXT_COL = "comment"
TOKENS_COL = "tokens"
FEATURES_COL = "features"
TARGET_COL = "target"

# Parameters that hold whole numbers; search spaces store every value as a double.
INTEGER_PARAMS = frozenset(
    {"num_features", "max_iter", "ngram_n", "window_size", "num_trees", "max_depth", "max_bins",
     "embedding_partitions", "min_count", "aggregation_depth"}
)


# Levels of the tree that sums gradients, the same on every cluster.
AGGREGATION_DEPTH = 2


def typed(params: dict[str, float]) -> dict[str, float | int]:
    return {k: int(round(v)) if k in INTEGER_PARAMS else float(v) for k, v in params.items()}


@dataclass(frozen=True)
class Recipe:
    """A named feature pipeline and classifier with parameter defaults.

    ``feature_params`` lists the parameters that change the feature stages;
    candidates that agree on them share one feature fit during tuning.
    """

    name: str
    feature_params: tuple[str, ...]
    defaults: dict[str, float]
    build_features: Callable[[dict], list] = field(repr=False)
    build_classifier: Callable[[dict], object] = field(repr=False)

    def params(self, overrides: dict[str, float] | None = None) -> dict:
        merged = dict(self.defaults)
        merged.update(overrides or {})
        return typed(merged)

    def feature_key(self, params: dict) -> tuple:
        p = self.params(params)
        return tuple((k, p.get(k)) for k in self.feature_params)

    def feature_pipeline(self, params: dict, text_col: str = TEXT_COL) -> Pipeline:
        p = self.params(params)
        return Pipeline(stages=[Tokenizer(inputCol=text_col, outputCol=TOKENS_COL)] + self.build_features(p))

    def classifier(self, params: dict):
        return self.build_classifier(self.params(params))

    def pipeline(self, params: dict, text_col: str = TEXT_COL) -> Pipeline:
        p = self.params(params)
        return Pipeline(
            stages=[Tokenizer(inputCol=text_col, outputCol=TOKENS_COL)]
            + self.build_features(p)
            + [self.build_classifier(p)]
        )


def _tfidf(p: dict) -> list:
    return [
        HashingTF(inputCol=TOKENS_COL, outputCol="term_counts", numFeatures=p["num_features"]),
        IDF(inputCol="term_counts", outputCol=FEATURES_COL),
    ]


def _ngram_tfidf(p: dict) -> list:
    return [
        NGram(n=p["ngram_n"], inputCol=TOKENS_COL, outputCol="ngrams"),
        HashingTF(inputCol="ngrams", outputCol="term_counts", numFeatures=p["num_features"]),
        IDF(inputCol="term_counts", outputCol=FEATURES_COL),
    ]


def _embedding(p: dict) -> list:
    return [
        word2vec_stage(
            tokens_col=TOKENS_COL,
            out_col=FEATURES_COL,
            window=p["window_size"],
            min_count=p["min_count"],
            num_partitions=p["embedding_partitions"],
        )
    ]


def _logistic(p: dict, kind: type[LogisticRegression] = LogisticRegression) -> LogisticRegression:
    return kind(
        featuresCol=FEATURES_COL,
        labelCol=TARGET_COL,
        regParam=p["reg_param"],
        elasticNetParam=p["elastic_net_param"],
        maxIter=p["max_iter"],
        aggregationDepth=p.get("aggregation_depth", AGGREGATION_DEPTH),
    )


def _hashed_logistic(p: dict) -> LogisticRegression:
    return _logistic(p, SeenLogisticRegression)


def _svm(p: dict) -> LinearSVC:
    return LinearSVC(
        featuresCol=FEATURES_COL, labelCol=TARGET_COL, regParam=p["reg_param"],
        aggregationDepth=p.get("aggregation_depth", AGGREGATION_DEPTH),
    )


def _forest(p: dict) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol=TARGET_COL,
        numTrees=p["num_trees"],
        maxDepth=p["max_depth"],
        maxBins=p["max_bins"],
        impurity="entropy",
        featureSubsetStrategy="auto",
        seed=1234,
    )


def _naive_bayes(p: dict) -> SpreadNaiveBayes:
    return SpreadNaiveBayes(featuresCol=FEATURES_COL, labelCol=TARGET_COL, smoothing=p["smoothing"])


_EMBEDDING_DEFAULTS = {"window_size": 5.0, "min_count": 5.0, "embedding_partitions": float(EMBEDDING_PARTITIONS)}

# Recipe names and their default hyperparameters, in the order recipes are
# listed for selection (the first listed wins a tie).
TFIDF_LOGISTIC = Recipe(
    "tf-idf",
    ("num_features",),
    {"num_features": 524288.0, "reg_param": 0.01, "elastic_net_param": 0.07, "max_iter": 25.0},
    _tfidf,
    _hashed_logistic,
)
WORD2VEC_LOGISTIC = Recipe(
    "word2vec",
    ("window_size", "min_count", "embedding_partitions"),
    {**_EMBEDDING_DEFAULTS, "reg_param": 0.01, "elastic_net_param": 0.08, "max_iter": 20.0},
    _embedding,
    _logistic,
)
NAIVE_BAYES = Recipe(
    "Naive-Bayes with TF_IDF",
    ("num_features",),
    {"num_features": 262144.0, "smoothing": 1.0},
    _tfidf,
    _naive_bayes,
)
WORD2VEC_SVM = Recipe(
    "linearSVC",
    ("window_size", "min_count", "embedding_partitions"),
    {**_EMBEDDING_DEFAULTS, "reg_param": 0.01},
    _embedding,
    _svm,
)
WORD2VEC_FOREST = Recipe(
    "Random Forest",
    ("window_size", "min_count", "embedding_partitions"),
    {**_EMBEDDING_DEFAULTS, "num_trees": 30.0, "max_depth": 10.0, "max_bins": 25.0},
    _embedding,
    _forest,
)
NGRAM_LOGISTIC = Recipe(
    "NGram-LR",
    ("ngram_n", "num_features"),
    {"ngram_n": 2.0, "num_features": 262144.0, "reg_param": 0.01, "elastic_net_param": 0.08, "max_iter": 20.0},
    _ngram_tfidf,
    _hashed_logistic,
)

ALL_RECIPES = (
    TFIDF_LOGISTIC,
    WORD2VEC_LOGISTIC,
    NAIVE_BAYES,
    WORD2VEC_SVM,
    WORD2VEC_FOREST,
    NGRAM_LOGISTIC,
)
RECIPES = {r.name: r for r in ALL_RECIPES}
DEFAULT_RECIPES = (TFIDF_LOGISTIC.name,)


def recipe(name: str) -> Recipe:
    try:
        return RECIPES[name]
    except KeyError:
        raise KeyError(f"unknown recipe {name!r}; known: {sorted(RECIPES)}") from None
