"""Data skew utilities: detect hot keys and repartition ahead of expensive transformations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.scratch import materialize_measured

# Session config that overrides the row count above which a group is considered skewed.
MAX_GROUP_ROWS_CONF = "spark.matchlake.maxGroupRows"

# Groups up to this size are never worth splitting.
SMALL_GROUP_ROWS = 50_000


class SkewProfile(NamedTuple):
    """Materialized `rows` and their `hot` keys, each with the number of partitions (`parts`) to split it into."""

    rows: DataFrame
    hot: DataFrame | None
    total_parts: int = 0


def measure_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Find hot keys: by default, those exceeding both `SMALL_GROUP_ROWS` and half the average rows per task.

    With this threshold, the number of hot keys and partitions scales with the task count, not the row count.
    """
    materialized_df, metrics = materialize_measured(df, total=F.count("*"))
    row_limit = get_group_row_limit(df.sparkSession, metrics["total"])
    if metrics["total"] <= row_limit:
        return SkewProfile(materialized_df, None)
    partition_counts_df = materialized_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / row_limit).cast("int").alias("parts")
    )
    hot_keys_df, skew_metrics = materialize_measured(
        partition_counts_df.where(F.col("parts") > 1), parts=F.sum("parts")
    )
    return (
        SkewProfile(materialized_df, hot_keys_df, skew_metrics["parts"])
        if skew_metrics["parts"]
        else SkewProfile(materialized_df, None)
    )


def get_group_row_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group is split, for a dataset of `total_rows` rows."""
    return int(
        spark.conf.get(MAX_GROUP_ROWS_CONF, None)
        or max(SMALL_GROUP_ROWS, total_rows // get_shuffle_task_count(spark) // 2)
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, for compute-heavy transformations on small inputs."""
    return df.repartition(get_shuffle_task_count(df.sparkSession), *keys)


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
