"""Hold-out tuning: candidate generation, validation and refitting.

Candidates come from a search-space table with one row per recipe,
parameter and kind of draw:

* ``grid``: try every value in ``choices`` (the cross product over a
  recipe's grid rows);
* ``choice``: draw uniformly from ``choices``;
* ``log_uniform``: draw log-uniformly between ``low`` and ``high``.

The search space is configuration (a handful of rows that does not grow
with the data), so it is read to the driver. Candidates are fitted on Spark:
candidates that agree on the feature parameters share one feature fit, whose
output is persisted while their classifiers train.
"""

from __future__ import annotations

import itertools
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironyml.functions.vectors import margin_of
from ironyml.operators.evaluation import MissingClassError, auc_value
from ironyml.operators.split import DEFAULT_SEED, hash_split
from ironyml.plans.recipes import FEATURES_COL, TARGET_COL, Recipe, recipe

GRID, CHOICE, LOG_UNIFORM = "grid", "choice", "log_uniform"
INNER_TRAIN_SHARE = 0.8
# Fits submitted to Spark at once, as ``TrainValidationSplit(parallelism=...)``:
# small fits leave executor slots idle, so independent ones overlap.
DEFAULT_PARALLELISM = 4
# Feature pipelines held at once: the driver keeps every word's vector for each.
FEATURE_FITS = 1


def inner_seed(seed: int) -> int:
    """Seed of the validation split inside the training rows.

    It differs from the outer seed: with the same seed every training row
    would fall on the inner-train side and the validation side would be empty.
    """
    return seed + 1


@dataclass(frozen=True)
class SpaceRow:
    recipe: str
    param: str
    kind: str
    choices: tuple[float, ...] | None
    low: float | None
    high: float | None
    draws: int | None


def read_space(space: DataFrame) -> list[SpaceRow]:
    rows = space.select("recipe", "param", "kind", "choices", "low", "high", "draws").distinct().collect()
    out = [
        SpaceRow(r["recipe"], r["param"], r["kind"],
                 tuple(r["choices"]) if r["choices"] is not None else None,
                 r["low"], r["high"], r["draws"])
        for r in rows
    ]
    return sorted(out, key=lambda s: (s.recipe, s.kind, s.param))


def grid_candidates(space: list[SpaceRow], recipe_name: str) -> list[dict[str, float]]:
    """Cross product of the recipe's ``grid`` rows (one empty candidate if none)."""
    rows = sorted((s for s in space if s.recipe == recipe_name and s.kind == GRID), key=lambda s: s.param)
    if not rows:
        return [{}]
    values = [[float(v) for v in (s.choices or ())] for s in rows]
    return [dict(zip([s.param for s in rows], combo)) for combo in itertools.product(*values)]


def _rng(recipe_name: str, seed: int) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(recipe_name.encode("utf-8"))])


def random_candidates(space: list[SpaceRow], recipe_name: str, seed: int = DEFAULT_SEED) -> list[dict[str, float]]:
    """Seeded random search over the recipe's ``choice`` and ``log_uniform`` rows.

    The number of candidates is the largest ``draws`` among those rows. Each
    candidate draws every such parameter independently, with replacement, so
    candidates may repeat. Other parameters keep their grid value (the first
    choice of their grid row). Returns no candidate when the recipe has no
    random rows.
    """
    random_rows = sorted(
        (s for s in space if s.recipe == recipe_name and s.kind in (CHOICE, LOG_UNIFORM)), key=lambda s: s.param
    )
    if not random_rows:
        return []
    n = max(int(s.draws or 1) for s in random_rows)
    drawn = {s.param for s in random_rows}
    fixed = {
        s.param: float(s.choices[0])
        for s in space
        if s.recipe == recipe_name and s.kind == GRID and s.param not in drawn and s.choices
    }
    rng = _rng(recipe_name, seed)
    out = []
    for _ in range(n):
        cand = dict(fixed)
        for s in random_rows:
            if s.kind == CHOICE:
                cand[s.param] = float(s.choices[int(rng.integers(len(s.choices)))])
            else:
                lo, hi = np.log(float(s.low)), np.log(float(s.high))
                cand[s.param] = float(np.exp(rng.uniform(lo, hi)))
        out.append(cand)
    return out


def job_candidates(space: list[SpaceRow], recipe_name: str, seed: int = DEFAULT_SEED) -> list[dict[str, float]]:
    """The candidates a recipe is tuned over by default.

    A recipe with grid rows uses its grid (other kinds are ignored); a recipe
    with only random rows uses one seeded random search.
    """
    if any(s.recipe == recipe_name and s.kind == GRID for s in space):
        return grid_candidates(space, recipe_name)
    drawn = random_candidates(space, recipe_name, seed)
    return drawn or [{}]


def with_target(df: DataFrame, label_col: str = "label") -> DataFrame:
    return df.withColumn(TARGET_COL, F.col(label_col).cast("double"))


# Raw scores of logistic regression are (-m, m), m being the log-odds of label
# 1, which is taken as its margin.
_LOG_ODDS_MODELS = (LogisticRegressionModel,)


def margin_column(model) -> Column:
    """The margin of a fitted classifier or pipeline: positive minus negative
    raw score, or the log-odds for logistic regression.

    Either way it is positive exactly when label 1 is predicted, and for
    logistic regression and naive Bayes ``1 / (1 + exp(-margin))`` is the
    probability of label 1.
    """
    last = model.stages[-1] if isinstance(model, PipelineModel) else model
    if isinstance(last, _LOG_ODDS_MODELS):
        return F.try_element_at(vector_to_array(F.col("rawPrediction")), F.lit(2))
    return margin_of("rawPrediction")


def scores(predictions: DataFrame, model) -> DataFrame:
    """Add ``margin``, ``probability`` (of label 1, null without one) and
    ``prediction`` (1.0 exactly when the margin is positive)."""
    prob = (
        F.try_element_at(vector_to_array(F.col("probability")), F.lit(2))
        if "probability" in predictions.columns
        else F.lit(None).cast("double")
    )
    return predictions.withColumn("margin", margin_column(model)).withColumn("probability", prob).withColumn(
        "prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0)
    )


@dataclass
class Trial:
    recipe: str
    trial: int
    params: dict[str, float]
    validation_auc: float


def _check_classes(df: DataFrame, what: str) -> None:
    seen = {r[0] for r in df.select(TARGET_COL).distinct().collect()}
    if seen != {0.0, 1.0}:
        raise MissingClassError(f"{what} must hold both classes, found labels {sorted(seen)}")


def validate_candidates(
    rec: Recipe,
    candidates: list[dict[str, float]],
    inner_train: DataFrame,
    validation: DataFrame,
    label_col: str = "label",
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Trial]:
    """Fit each candidate on ``inner_train`` and score it on ``validation``.

    Candidates sharing feature parameters share one fitted feature pipeline;
    the featurised rows stay persisted while that group's classifiers fit.
    The classifiers within a group are fitted up to ``parallelism`` at a time,
    one group after another.
    """
    groups: dict[tuple, list[int]] = {}
    for i, cand in enumerate(candidates):
        groups.setdefault(rec.feature_key(cand), []).append(i)

    def run_group(members: list[int]) -> list[tuple[int, Trial]]:
        feats = rec.feature_pipeline(candidates[members[0]]).fit(inner_train)
        train_f = feats.transform(inner_train).select(FEATURES_COL, TARGET_COL).persist(StorageLevel.MEMORY_AND_DISK)
        valid_f = feats.transform(validation).select(FEATURES_COL, label_col).persist(StorageLevel.MEMORY_AND_DISK)

        def trial(i: int) -> Trial:
            model = rec.classifier(candidates[i]).fit(train_f)
            scored = scores(model.transform(valid_f), model)
            return Trial(rec.name, i + 1, dict(candidates[i]), auc_value(scored, label_col, "margin"))

        try:
            with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(members)))) as pool:
                return list(zip(members, pool.map(trial, members)))
        finally:
            train_f.unpersist()
            valid_f.unpersist()

    trials: list[Trial | None] = [None] * len(candidates)
    with ThreadPoolExecutor(max_workers=FEATURE_FITS) as pool:
        for done in pool.map(run_group, list(groups.values())):
            for i, t in done:
                trials[i] = t
    return [t for t in trials if t is not None]


def best_trial(trials: list[Trial]) -> Trial:
    """Highest validation AUC; the first candidate wins a tie."""
    best = trials[0]
    for t in trials[1:]:
        if t.validation_auc > best.validation_auc:
            best = t
    return best


@dataclass
class HoldoutResult:
    recipe: str
    trials: list[Trial]
    best: Trial
    model: PipelineModel | None
    n_inner_train: int
    n_validation: int


def split_for_validation(train: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    return hash_split(train, "comment_id", inner_seed(seed), INNER_TRAIN_SHARE)


def holdout_validation(
    rec: Recipe | str,
    candidates: list[dict[str, float]],
    train: DataFrame,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
    refit: bool = True,
    parallelism: int = DEFAULT_PARALLELISM,
) -> HoldoutResult:
    """Validate every candidate on a held-out part of ``train``, then refit the
    best on all of ``train``. Test rows are never passed in.

    With a single candidate the refit does not depend on validation, so both
    fits run at the same time.
    """
    rec = recipe(rec) if isinstance(rec, str) else rec
    train = with_target(train, label_col) if TARGET_COL not in train.columns else train
    inner, validation = split_for_validation(train, seed)
    _check_classes(inner, "inner training rows")
    _check_classes(validation, "validation rows")
    early_refit = None
    with ThreadPoolExecutor(max_workers=1) as pool:
        if refit and len(candidates) == 1 and parallelism > 1:
            early_refit = pool.submit(rec.pipeline(candidates[0]).fit, train)
        trials = validate_candidates(rec, candidates, inner, validation, label_col, parallelism)
        best = best_trial(trials)
        if early_refit is not None:
            model = early_refit.result()
        else:
            model = rec.pipeline(best.params).fit(train) if refit else None
    return HoldoutResult(rec.name, trials, best, model, inner.count(), validation.count())
