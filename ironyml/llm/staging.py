"""Written intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ironyml.sources.store import workspace


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    The table goes to a new folder ``staging/<name>-<id>`` of the shared
    workspace. Results are lazy and may read it at any later time, so it is
    never removed here; clear old staging folders with a retention rule.
    """
    path = workspace(df.sparkSession, "staging", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
