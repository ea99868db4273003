"""Ingest jobs: parse raw comment export lines into labelled tables.

The export arrives either as the headerless TSV files themselves or as a
table of their lines (``source_file, line_no, line``). Either way every
line is parsed by Spark's CSV parser with the fixed ten-field schema (see
``ironyml.sources.tsv``), one line at a time, so files of any size parse in
parallel and every record keeps its file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironyml.operators.filters import drop_blank_text
from ironyml.sources import store, tables
from ironyml.sources.tsv import parse_comment_lines, scan_export_files


def scan_comment_lines(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, line_no`` and the ten parsed fields of each non-empty line."""
    return parse_comment_lines(tables.comment_lines(spark, root))


def ingest_labelled_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the export, drop null and blank comments and write the result as
    the labelled table; a re-run replaces the table readers see.

    Labels are kept as parsed (validation before training rejects the rest).
    Returns the table as written.
    """
    parsed = parse_comment_lines(tables.comment_lines(spark, root))
    kept = drop_blank_text(parsed)
    location = store.workspace(spark, "tables", store.slug(root), "labelled_comments")
    store.publish_table(kept, location)
    return store.read_published(spark, location)


def scan_export(spark: SparkSession, export_path: str) -> DataFrame:
    """``source_file, line_no`` and the ten parsed fields of each non-empty line
    of the exported files under ``export_path``."""
    return scan_export_files(spark, export_path)


def ingest_export(spark: SparkSession, export_path: str, destination: str) -> DataFrame:
    """Read the exported files, drop null and blank comments and publish the
    result as the labelled table at ``destination``; a re-run replaces the
    table readers see. Returns the table as written."""
    kept = drop_blank_text(scan_export_files(spark, export_path))
    store.publish_table(kept, destination)
    return store.read_published(spark, destination)
