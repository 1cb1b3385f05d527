"""Spark session setup and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from matchlake.operators.skew import get_shuffle_task_count

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed JSON is expensive to parse per byte, so even small files benefit from more tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Payloads can be many kilobytes, so the default batch of 4096 rows allocates very large arrays.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Cached payloads also need small batches: a task buffers up to 100 of them while writing or reading.
    "spark.sql.inMemoryColumnarStorage.batchSize": "64",
    # By default, reading a list of files launches one task per file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Payloads with duplicate keys are still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every expression and a full description of every plan slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Iterative jobs and micro-batches rerun the same stages, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> SparkSession:
    """Apply `defaults` without overriding values already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_scan_parallelism(spark: SparkSession) -> SparkSession:
    """Target two scan tasks per core. Row groups are not splittable, so one per core can double a task's load."""
    return apply_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(2 * get_shuffle_task_count(spark))},
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("matchlake").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
