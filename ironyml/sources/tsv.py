"""Headerless tab-separated comment exports.

An export line holds the ten comment fields in a fixed order, separated by
tabs. Parsing is Spark's CSV parser with the declared schema, no header and
no inference, in permissive mode: a bad integer nulls only its own column,
missing fields are null, fields past the tenth are ignored, a quoted field
may hold tabs and loses its quotes, and an unclosed opening quote takes the
rest of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironyml.schema import COMMENT_FIELDS, COMMENT_RECORD, COMMENT_RECORD_DDL

# Reader options; everything not set keeps Spark's CSV defaults
# (quote '"', escape '\\', permissive mode, empty field read as null).
TSV_OPTIONS = {"sep": "\t", "header": "false", "mode": "PERMISSIVE"}


def parse_comment_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file", "line_no")
) -> DataFrame:
    """Parse a table of raw export lines into comment records.

    ``lines`` holds one physical line per row. A trailing carriage return is
    not data, and empty lines give no row. The ``keep`` columns (by default
    the file name and line number) are carried in front of the ten fields.
    """
    body = F.regexp_replace(F.col(line_col), "\\r\\z", "")
    parsed = lines.select(*keep, body.alias("_body")).where(F.col("_body") != F.lit(""))
    record = F.from_csv(F.col("_body"), COMMENT_RECORD_DDL, {k: v for k, v in TSV_OPTIONS.items() if k != "header"})
    return parsed.select(*keep, record.alias("_r")).select(
        *keep, *[F.col(f"_r.{name}").alias(name) for name in COMMENT_FIELDS]
    )


def read_comment_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read exported TSV files with the ten-field schema.

    Adds ``source_file``, the file name each record came from. Spark's CSV
    reader skips empty lines itself.
    """
    return (
        spark.read.options(**TSV_OPTIONS)
        .schema(COMMENT_RECORD)
        .csv(paths)
        .select(F.col("_metadata.file_name").alias("source_file"), *COMMENT_FIELDS)
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, line``: every physical line of the exported
    files under ``path``, numbered from 1 within its file.

    ``source_file`` is the file's name, or the ``source_file`` folder value
    when the export is stored in ``source_file=<name>`` folders. Lines are
    numbered without ever holding a whole file in one task: each file split
    numbers its own lines in read order, and a split's offset is the line
    count of the earlier splits of its file (one small row per split).
    """
    raw = spark.read.text(path)
    name = F.col("source_file") if "source_file" in raw.columns else F.col("_metadata.file_name")
    lines = raw.select(
        name.alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    lines = lines.withColumn("_pos", F.row_number().over(Window.partitionBy("_path", "_start").orderBy("_seq")))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("_path", "_start")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("_path", "_start", "_offset")
    )
    return lines.join(splits, ["_path", "_start"]).select(
        "source_file", (F.col("_offset") + F.col("_pos")).cast("int").alias("line_no"), "line"
    )


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported TSV files under ``path`` with the ten-field schema:
    ``source_file, line_no`` and the parsed fields of every non-empty line."""
    return parse_comment_lines(read_export_lines(spark, path))
