"""Where jobs keep what they write: tables, models and stream state.

Written tables and saved models live under one shared workspace folder, by
default ``<spark.checkpoint.dir>/ironyml``: the folder a cluster names for
checkpoints is visible to every executor and survives executor loss.

Outputs are published as immutable snapshots. A job writes a fresh snapshot
folder and only then adds one entry to the output's ``_published`` log;
readers resolve the newest logged snapshot. Re-running a job therefore
replaces what readers see, a failed run is never visible, and nothing is
ever deleted or overwritten in place.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_published"


def _shared_root(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "ironyml keeps its tables, models and stream state there"
        )
    # A single-machine session with no checkpoint folder: take a fresh one.
    root = tempfile.mkdtemp(prefix="ironyml-")
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    spark.conf.set("ironyml.workspace", f"{root}/ironyml")
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of a folder inside the shared workspace (not created here).

    ``ironyml.workspace`` overrides the default location.
    """
    root = spark.conf.get("ironyml.workspace", None)
    if not root:
        root = f"{_shared_root(spark)}/ironyml"
        root = spark.conf.get("ironyml.workspace", None) or root
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def slug(text: str) -> str:
    """A path-safe name for ``text`` (an input folder, a recipe, ...)."""
    return re.sub(r"[^A-Za-z0-9._-]+", "_", text).strip("_") or "default"


def fingerprint(*inputs: DataFrame) -> str:
    """A short digest of the files behind DataFrames read from files.

    It covers every file's path, size and modification time, combined in
    Spark, so a table rewritten under its old name counts as another version.
    """
    file = [F.col(f"_metadata.{part}") for part in ("file_path", "file_size", "file_modification_time")]
    parts = []
    for df in inputs:
        files = df.select(*file).distinct()
        parts.append(str(tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())))
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _log_run(spark: SparkSession, root: str, run_id: str, path: str, kind: str, note: str = "") -> None:
    row = spark.createDataFrame(
        [(run_id, path, kind, note, time.time())],
        "run_id string, path string, kind string, note string, published_at double",
    )
    # One folder per entry: concurrent publishers never share an output
    # folder (or its temporary commit folder).
    row.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{_LOG}/entry={run_id}")


def latest_entry(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """``(path, note)`` of the newest published snapshot under ``root``, or None."""
    try:
        # Entries are read as plain files wherever they sit under the log.
        log = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{_LOG}")
    except AnalysisException:  # no run has been published yet
        return None
    last = log.orderBy(F.col("run_id").desc()).select("path", "note").limit(1).collect()
    return (last[0]["path"], last[0]["note"]) if last else None


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published snapshot under ``root``, or None."""
    entry = latest_entry(spark, root)
    return entry[0] if entry else None


def publish_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its path."""
    spark = df.sparkSession
    run_id = new_run_id()
    path = f"{root}/snapshot={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _log_run(spark, root, run_id, path, "table")
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest published snapshot of the table at ``root``."""
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(path)


def save_model(model: PipelineModel, root: str, spark: SparkSession, note: str = "") -> str:
    """Save a fitted pipeline as a new snapshot under ``root``; return its path.

    ``note`` is kept in the log next to the path (the recipe name, say).
    """
    run_id = new_run_id()
    path = f"{root}/snapshot={run_id}"
    model.save(path)
    _log_run(spark, root, run_id, path, "model", note)
    return path


def load_latest_model(spark: SparkSession, root: str) -> tuple[PipelineModel, str] | None:
    """``(model, note)`` of the newest saved model under ``root``, or None."""
    entry = latest_entry(spark, root)
    return (PipelineModel.load(entry[0]), entry[1]) if entry else None
