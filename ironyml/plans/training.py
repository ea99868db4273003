"""Training jobs: tune recipes on training rows, select, refit and evaluate.

The flow of the main job:

1. keep trainable records (label 0 or 1, non-blank text) and only the
   columns the models read;
2. split them by a seeded key hash into train (80%) and test (20%);
3. tune each enabled recipe on a second hash split of the training rows;
4. keep the recipe with the highest validation AUC (first listed on ties)
   and refit it on all training rows;
5. score the test rows once and report the exact test AUC.

Test rows are only ever read in step 5.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironyml.functions.text import append_context, clean
from ironyml.operators.evaluation import MissingClassError, auc_value
from ironyml.operators.filters import valid_comments
from ironyml.operators.split import DEFAULT_SEED, hash_split
from ironyml.plans.recipes import ALL_RECIPES, DEFAULT_RECIPES, TEXT_COL, Recipe, recipe
from ironyml.plans.tuning import (
    DEFAULT_PARALLELISM,
    HoldoutResult,
    SpaceRow,
    Trial,
    holdout_validation,
    job_candidates,
    scores,
    with_target,
)
from ironyml.sources.tables import spread

KEY = "comment_id"
LABEL = "label"


def model_input(comments: DataFrame, key: str = KEY, text_col: str = TEXT_COL,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Trainable rows reduced to ``key, label, comment, target`` (plus ``carry``
    columns) and spread over the cluster so tokenising and fitting run in parallel."""
    valid = valid_comments(comments, LABEL, text_col).select(
        key, LABEL, F.col(text_col).alias(TEXT_COL), *carry
    )
    return with_target(spread(valid, key))


def train_test(rows: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    return hash_split(rows, KEY, seed, 0.8)


def score_rows(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = (KEY, LABEL)) -> DataFrame:
    """Apply a fitted recipe: ``keep`` columns plus margin, probability, prediction."""
    return scores(model.transform(rows), model).select(*keep, "margin", "probability", "prediction")


@dataclass
class Selection:
    """Outcome of tuning several recipes and keeping the best."""

    recipe: str
    validation_auc: float
    model: PipelineModel
    holdouts: list[HoldoutResult] = field(default_factory=list)
    n_train: int = 0
    n_test: int = 0
    test_auc: float | None = None

    @property
    def trials(self) -> list[Trial]:
        return [t for h in self.holdouts for t in h.trials]


def tune_recipes(
    train: DataFrame,
    space: list[SpaceRow],
    recipes: tuple[str | Recipe, ...] = DEFAULT_RECIPES,
    seed: int = DEFAULT_SEED,
    candidates: dict[str, list[dict[str, float]]] | None = None,
    refit_all: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[HoldoutResult]:
    """Hold-out tuning of each recipe on the same validation rows.

    ``recipes`` holds built-in recipe names or user-defined ``Recipe``
    objects; a recipe's candidates come from ``candidates`` when given there,
    else from its rows in ``space``.
    """
    def tune(item: str | Recipe) -> HoldoutResult:
        rec = recipe(item) if isinstance(item, str) else item
        cands = (candidates or {}).get(rec.name) or job_candidates(space, rec.name, seed)
        return holdout_validation(rec, cands, train, seed, LABEL, refit=refit_all, parallelism=parallelism)

    # One recipe after another: the candidates of each keep the cluster busy, and
    # the driver holds the models of one recipe's fits at a time.
    return [tune(item) for item in recipes]


def select(holdouts: list[HoldoutResult]) -> HoldoutResult:
    """The recipe with the highest best validation AUC; first listed wins ties."""
    best = holdouts[0]
    for h in holdouts[1:]:
        if h.best.validation_auc > best.best.validation_auc:
            best = h
    return best


def fit_best(
    train: DataFrame,
    space: list[SpaceRow],
    recipe_names: tuple[str | Recipe, ...] = DEFAULT_RECIPES,
    seed: int = DEFAULT_SEED,
    candidates: dict[str, list[dict[str, float]]] | None = None,
) -> Selection:
    """Tune ``recipe_names`` on a validation part of ``train`` and refit the winner on all of it."""
    # A single recipe is refitted inside its tuning (alongside validation
    # when it has one candidate); otherwise only the winner is refitted.
    single = len(recipe_names) == 1
    holdouts = tune_recipes(train, space, recipe_names, seed, candidates, refit_all=single)
    win = select(holdouts)
    if single:
        model = win.model
    else:
        chosen = next(r for r in recipe_names if (r if isinstance(r, str) else r.name) == win.recipe)
        chosen = recipe(chosen) if isinstance(chosen, str) else chosen
        model = chosen.pipeline(win.best.params).fit(train)
    return Selection(win.recipe, win.best.validation_auc, model, holdouts)


def train_and_select(
    comments: DataFrame,
    space: list[SpaceRow],
    recipe_names: tuple[str | Recipe, ...] = DEFAULT_RECIPES,
    seed: int = DEFAULT_SEED,
    evaluate: bool = True,
    candidates: dict[str, list[dict[str, float]]] | None = None,
) -> Selection:
    """Tune ``recipe_names`` on training rows, refit the winner on all of them
    and (optionally) evaluate it once on the test rows. Without both labels among
    those, the test AUC is None."""
    rows = model_input(comments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = train_test(rows, seed)
        result = fit_best(train, space, recipe_names, seed, candidates)
        result.n_train = train.count()
        result.n_test = test.count()
        if evaluate:
            try:
                result.test_auc = auc_value(score_rows(result.model, test))
            except MissingClassError:  # the report then holds a null
                result.test_auc = None
        return result
    finally:
        rows.unpersist()


def compare_all(
    comments: DataFrame, space: list[SpaceRow], seed: int = DEFAULT_SEED
) -> list[tuple[str, float, float, bool]]:
    """Tune all six recipes, refit each on all training rows, score each once
    on test. Returns ``(recipe, validation_auc, test_auc, selected)``; the
    selection looks at validation AUC only."""
    rows = model_input(comments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = train_test(rows, seed)
        holdouts, test_aucs = [], []
        for rec in ALL_RECIPES:
            [found] = tune_recipes(train, space, (rec.name,), seed, refit_all=True)
            test_aucs.append(auc_value(score_rows(found.model, test)))
            holdouts.append(replace(found, model=None))  # models with word vectors are large
        winner = select(holdouts).recipe
        return [(h.recipe, h.best.validation_auc, auc, h.recipe == winner) for h, auc in zip(holdouts, test_aucs)]
    finally:
        rows.unpersist()


def context_variants(comments: DataFrame, variant: str) -> dict[str, DataFrame]:
    """The plain comments and one variant of the model input.

    ``parent_context``, ``subreddit_context`` and ``author_context`` append
    that field to each valid comment (no separator, null adds nothing);
    validity is judged on the plain comment. ``cleaned`` replaces the comment
    by its basic-cleaned form, and validity is judged after cleaning.
    """
    sources = {"parent_context": "parent_comment", "subreddit_context": "subreddit", "author_context": "author"}
    plain = valid_comments(comments)
    if variant in sources:
        changed = plain.withColumn(TEXT_COL, append_context(TEXT_COL, sources[variant], ""))
    elif variant == "cleaned":
        changed = valid_comments(comments.withColumn(TEXT_COL, clean(TEXT_COL, "basic")))
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return {"plain": plain, variant: changed}
