"""Readers for the tables a job works on.

Every table lives as ``<root>/<name>.parquet``. Readers return lazy
DataFrames; callers select the columns they need so that only those columns
are decoded from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def comments(spark: SparkSession, root: str) -> DataFrame:
    """Labelled comments: ``comment_id`` plus the ten comment fields."""
    return read_table(spark, root, "comments")


def comment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw exported TSV lines: ``line_id, source_file, line_no, line``."""
    return read_table(spark, root, "comment_lines")


def incoming_texts(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled texts to score, in delivery order."""
    return read_table(spark, root, "incoming_texts")


def search_space(spark: SparkSession, root: str) -> DataFrame:
    """Hyperparameter search space: one row per recipe, parameter and kind."""
    return read_table(spark, root, "search_space")


# Rows per task worth spreading a table for. Iterative fits aggregate one
# dense gradient per partition per iteration, so tiny partitions cost more
# in aggregation than they save in compute.
ROWS_PER_TASK = 20_000


def spread(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when the scan yields too few tasks.

    The target is one task per ``rows_per_task`` rows, capped at the
    cluster's parallelism. A large table arrives in many splits and is left
    alone; a table stored as one large row group would otherwise tokenise
    and train in a single task. Hashing on a key keeps the layout
    deterministic across runs.
    """
    spark = df.sparkSession
    have = df.rdd.getNumPartitions()
    cap = spark.sparkContext.defaultParallelism
    if have >= cap:
        return df
    target = min(cap, max(1, -(-df.count() // rows_per_task)))
    if have >= target:
        return df
    return df.repartition(target, F.col(key))
