"""Languages where no document is labelled."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ironyml.llm import language


@pytest.mark.parametrize("rows", ["true", "false"])
def test_languages_without_labels(spark, docs, rows):
    table = docs.where(rows).withColumn("lang", F.lit(None).cast("string"))
    model = language.fit_language_model(table, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = language.predict_language(table, model).collect()
    assert len(found) == table.count() and all((r["lang_pred"], r["score"]) == ("und", 0) for r in found)
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.count() == table.where(F.col("text").rlike(r"\p{L}")).count()
