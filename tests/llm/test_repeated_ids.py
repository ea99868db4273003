"""Near duplicates among documents with missing or repeated ids."""

from __future__ import annotations

import corpus_pipeline

from .conftest import prose


def test_documents_without_id_stay_and_repeated_rows_become_one(spark):
    a, b, c, d = (prose(seed, 80) for seed in range(4))
    rows = [(None, a), (None, b), (1, c), (1, c), (2, c), (3, d)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (1, c), (3, d)], key=str)
