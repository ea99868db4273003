"""Jobs that write tables: quarantine and ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from ironyml.jobs import corpus, ingest
from ironyml.sources import store, tables
from tests.conftest import data_dir


def test_quarantine_and_trainable_rows_partition_the_table(spark):
    root = data_dir("odd")
    rejected = corpus.quarantine_bad_rows(spark, root)
    base = store.workspace(spark, "tables", store.slug(root))
    trainable = store.read_published(spark, f"{base}/trainable_comments")
    comments = tables.comments(spark, root)
    bad_keys = rejected.select("comment_id")
    assert rejected.count() == bad_keys.distinct().count()
    in_quarantine = comments.join(bad_keys, "comment_id", "left_semi").count()
    assert trainable.count() + in_quarantine == comments.count()
    assert trainable.join(bad_keys, "comment_id", "left_semi").count() == 0
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_text", "blank_text", "bad_label"}


def test_ingest_replaces_its_table_on_rerun(spark):
    root = data_dir("sf0.001")
    first = ingest.ingest_labelled_tsv(spark, root).count()
    second = ingest.ingest_labelled_tsv(spark, root).count()
    assert first == second > 0
    kept = ingest.ingest_labelled_tsv(spark, root)
    assert kept.where(F.col("comment").isNull() | (F.translate("comment", " ", "") == "")).count() == 0
    assert kept.select("source_file", "line_no").distinct().count() == first
