"""Joins that handle skewed keys.

None of them forces a broadcast. Spark broadcasts a side only when its measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.skew import get_group_row_limit, repartition_across_cores
from matchlake.sources.scratch import materialize, materialize_measured

# Up to this many matches per row, a key's output size tracks its input size, which AQE uses to split skewed keys.
FAN_OUT_THRESHOLD = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key only when both join inputs come directly from a
    shuffle, which a table just aggregated by that key does not. Null-safe join keys force that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all columns of `keys_df`."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no match in `keys_df`, joining on all columns of `keys_df`."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_anti")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many inner or left join. Null keys never match.

    Skew is measured by each key's output row count. A skewed key is salted into a grid: each side is split
    into buckets, and each pair of buckets is joined in its own cell. AQE cannot replace this, because it
    never splits the right side of a left join and it measures skew by input size.
    """
    spark, keys = left.sparkSession, list(keys)
    right = materialize(right.dropna(subset=keys))
    right_counts_df = right.groupBy(*keys).agg(F.count("*").alias("_rights"))
    hot_keys_df = right_counts_df.where(
        F.col("_rights") > min(FAN_OUT_THRESHOLD, get_group_row_limit(spark, 0))
    )
    if hot_keys_df.isEmpty():
        return left.join(right, keys, how)

    left = materialize(left)
    pair_count = F.col("_lefts").cast("double") * F.col("_rights")
    key_counts_df, metrics = materialize_measured(
        left.groupBy(*keys).agg(F.count("*").alias("_lefts")).join(hot_keys_df, keys),
        pairs=F.sum(pair_count),
        most=F.max(pair_count),
    )
    # Cells are hash-partitioned, so several per task are needed to balance the load.
    max_pairs_per_cell = get_group_row_limit(spark, int(metrics["pairs"] or 0) // 8)
    if (metrics["most"] or 0) <= max_pairs_per_cell:
        return left.join(right, keys, how)
    cell_count = F.ceil(pair_count / max_pairs_per_cell)
    right_bucket_count = F.least(
        F.ceil(F.sqrt(cell_count * F.col("_rights") / F.col("_lefts"))), cell_count
    )
    grid_sizes_df = key_counts_df.where(cell_count > 1).select(
        *keys,
        F.ceil(cell_count / right_bucket_count).alias("_down"),
        right_bucket_count.alias("_across"),
    )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        return repartition_across_cores(
            lookup_join(df, grid_sizes_df, keys)
            .fillna(1, [salt_axis, replication_axis])
            .withColumn(
                f"{salt_axis}_at", F.pmod(F.xxhash64(*df.columns), F.col(salt_axis))
            )
            .withColumn(
                f"{replication_axis}_at",
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
            ),
            *salted_keys,
        )

    salted_keys = [*keys, "_down", "_across", "_down_at", "_across_at"]
    salted_right_df = (
        salt_and_replicate(right, "_across", "_down")
        .withColumn("_found", F.lit(True))
        .hint("merge")
    )
    joined_df = salt_and_replicate(left, "_down", "_across").join(
        salted_right_df, salted_keys, how
    )
    return joined_df.where(F.col("_found") | (F.col("_across") == 1)).drop(
        *salted_keys[len(keys) :], "_found"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bucket_count: Column,
    how: str = "inner",
) -> DataFrame:
    """Join across all cores by salting right rows into `bucket_count` buckets and replicating left rows to each."""
    replicated_df = left.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    salted_df = right.withColumn(
        "_salt", F.pmod(F.xxhash64(*right.columns), bucket_count).cast("int")
    )
    keys = [*keys, "_salt"]
    return (
        repartition_across_cores(replicated_df, *keys)
        .join(repartition_across_cores(salted_df, *keys).hint("merge"), keys, how)
        .drop("_salt")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
