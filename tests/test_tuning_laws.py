"""Laws of the tuning and selection jobs over all six recipes."""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from ironyml.jobs import models
from ironyml.plans import recipes, tuning
from tests.conftest import data_dir


def test_few_feature_pipelines_are_fitted_at_once(spark, monkeypatch):
    running, most, lock = set(), [0], threading.Lock()

    class Watched(IDF):
        def _fit(self, rows):
            with lock:
                running.add(self.uid)
                most[0] = max(most[0], len(running))
            try:
                return super()._fit(rows)
            finally:
                with lock:
                    running.discard(self.uid)

    monkeypatch.setattr(recipes, "IDF", Watched)
    rows = tuning.with_target(spark.range(40).selectExpr("concat('w', id % 5, ' x') AS comment", "CAST(id % 2 AS int) AS label"))
    candidates = [{"num_features": 2.0**n, "smoothing": 1.0} for n in range(6, 12)]
    trials = tuning.validate_candidates(recipes.NAIVE_BAYES, candidates, rows, rows)
    assert [t.params for t in trials] == candidates and most[0] == 1


def test_tuning_and_selection_laws(spark):
    root = data_dir("sf0.001")
    report = models.tuning_report(spark, root).collect()
    assert len(report) == 11
    assert Counter(r.recipe for r in report) == {
        "tf-idf": 1, "NGram-LR": 4, "word2vec": 3, "linearSVC": 1, "Random Forest": 1, "Naive-Bayes with TF_IDF": 1
    }
    for name in {r.recipe for r in report}:
        rows = [r for r in report if r.recipe == name]
        assert sum(r.is_best for r in rows) == 1
        assert len({r.best_auc for r in rows}) == 1
        assert rows[0].best_auc == max(r.validation_auc for r in rows)
        assert [r for r in rows if r.is_best][0].validation_auc == rows[0].best_auc

    grid = models.grid_search(spark, root)
    assert grid.count() == 10 and grid.where("recipe = 'linearSVC'").count() == 0

    chosen = models.select_best_model(spark, root).first()
    assert chosen.validation_auc == max(r.validation_auc for r in report)

    drawn = models.random_search(spark, root)
    assert Counter(r.recipe for r in drawn.collect()) == {"tf-idf": 8, "linearSVC": 1}
    assert drawn.where(~F.col("params")["reg_param"].between(1e-4, 1.0)).count() == 0

    on_test = models.evaluate_on_test(spark, root).first()
    accuracy = models.test_accuracy(spark, root).first()
    counts = models.confusion_counts(spark, root).first()
    assert on_test.recipe == accuracy.recipe == counts.recipe == chosen.recipe
    total = counts.true_positive + counts.false_positive + counts.true_negative + counts.false_negative
    assert total == on_test.n_test == accuracy.n_test
    assert abs((counts.true_positive + counts.true_negative) / total - accuracy.accuracy) < 1e-12
