"""Training straight from exported files."""

from __future__ import annotations

from tests.conftest import data_dir

from ironyml.jobs import models


def _export(spark, folder: str, labels: list[int]) -> str:
    # Exported comments made up for the test; the last line is blank text.
    lines = [f"{y}\t{'oh sure' if y else 'thank you'} {i}\tann\tsub\t1\t1\t0\t2015-01\t2015-01-01\tparent"
             for i, y in enumerate(labels)] + ["1\t \tann\tsub\t1\t1\t0\t2015-01\t2015-01-01\tparent"]
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(f"{folder}/source_file=a.tsv")
    return folder


def test_one_label_alone_gives_counts_and_no_auc(spark, scratch_dir):
    row = models.train_from_export(spark, _export(spark, scratch_dir, [1] * 40), data_dir("sf0.001")).first()
    assert (row.n_lines, row.n_valid, row.n_train + row.n_test) == (41, 40, 40)
    assert row.recipe == "tf-idf" and row.validation_auc is None and row.test_auc is None


def test_both_labels_train_a_model_that_tells_them_apart(spark, scratch_dir):
    row = models.train_from_export(spark, _export(spark, scratch_dir, [0, 1] * 60), data_dir("sf0.001")).first()
    assert row.n_valid == 120 and 0 < row.n_test < row.n_train
    assert row.validation_auc > 0.9 and row.test_auc > 0.9
