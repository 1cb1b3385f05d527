"""Materialize intermediate results on shared storage so they survive executor loss.

Each application creates its own folder under `spark.checkpoint.dir` and deletes it on exit.
Nothing outside that folder is ever deleted.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchlake.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current workspace, or in the application folder if none is active."""
    return f"{_workspace.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_application_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application folder, unaffected by workspace cleanup."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder for the `with` block's scratch data, and delete it when the block exits."""
    folder = new_path(spark, label)
    token = _workspace.set(folder)
    try:
        yield folder
    finally:
        _workspace.reset(token)
        _delete_folder(spark, folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, in their own session unless `spark` is given.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer accurate
    size statistics for deciding whether to broadcast.
    """
    spark = spark or rows.sparkSession
    path = new_path(spark, "rows")
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate global aggregates over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized, observation.get


def release(*frames: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in frames:
        if path := _materialized_paths.pop(df, None):
            _delete_folder(df.sparkSession, path)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = files.resolve_path(spark, folder)
    fs.delete(path, True)


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _application_folders:
            folder = files.qualify_path(spark, f"{root}/matchlake-{uuid.uuid4().hex}")
            fs, path = files.resolve_path(spark, folder)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"
