"""Helpers for running this package's Arrow code in Spark tasks with bounded memory and disk usage."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.session import RUNTIME_DEFAULTS, apply_defaults
from matchlake.sources import files
from matchlake.sources.scratch import new_application_path

# Input batches from Spark are sliced to this size to keep intermediate arrays small.
BATCH_BYTES = 1 << 20

# Maximum row count for broadcasting a narrow DataFrame (a few numeric columns).
MAX_BROADCAST_ROWS = 500_000

TEXT_DEFAULTS = {
    **RUNTIME_DEFAULTS,
    # Batches sent to Python workers are held off-heap and cannot be spilled.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_to: set[str] = set()
_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func`, which yields lists of columns, to each partition.

    Batches passed to `func` are never empty, and exceed `batch_bytes` only if they contain a single row.
    """
    prepare_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in slice_by_bytes(batch, batch_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Like `map_partitions`, but `func` maps a single batch to a single list of columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def slice_by_bytes(
    rows: pa.RecordBatch | pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator:
    """Yield consecutive slices of `rows`, each containing at most `max_bytes` or a single row."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from slice_by_bytes(rows[: len(rows) // 2], max_bytes)
        yield from slice_by_bytes(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is at most `max_rows` and the session allows broadcast joins."""
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return F.broadcast(df) if broadcast_enabled and row_count <= max_rows else df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files as each action in the block finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def prepare_executors(spark: SparkSession) -> None:
    """Apply the session defaults for long texts and ship the library to executors, so they need not install it."""
    sc = apply_defaults(spark, TEXT_DEFAULTS).sparkContext
    with _lock:
        if sc.applicationId in _shipped_to:
            return
        archive_uri = f"{new_application_path(spark, 'matchlake')}.zip"
        filesystem, path = files.resolve_path(spark, archive_uri)
        stream = filesystem.create(path)
        try:
            stream.write(_zip_sources())
        finally:
            stream.close()
        sc.addPyFile(archive_uri)
        _shipped_to.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [("matchlake", resources.files("matchlake"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
