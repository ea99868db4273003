"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ironyml-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ironyml-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("ironyml.workspace", f"{scratch}/workspace")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ironyml-test-")


def normalise(value):
    """Comparable form of a cell: floats rounded, arrays and maps as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if type(value).__name__ == "Decimal":
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def _coarse(value):
    """Sort key of a cell: doubles to 6 significant digits."""
    if isinstance(value, float):
        return float(f"{value:.6g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got, want) -> None:
    """Rows equal as multisets, doubles within 1e-9 (relative or absolute)."""
    got, want = rows_of(got), rows_of(want)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
