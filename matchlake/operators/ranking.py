"""Exact ranks and medians from counts per distinct value, so no task sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.joins import lookup_join
from matchlake.operators.sequences import OrderedGroups
from matchlake.operators.skew import measure_skew


def with_rank(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's rank within its key, by `rank_by` descending. Ties share a rank, as in SQL `RANK`."""
    order = [F.desc(column) for column in rank_by]
    df, hot_keys_df, _ = measure_skew(df, keys)
    if hot_keys_df is None:
        return df.withColumn(
            output_col,
            F.rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
        )
    value_counts_df = df.groupBy(*keys, *rank_by).agg(F.count("*").alias("_level"))
    cumulative_df = (
        OrderedGroups.of(value_counts_df, keys, order)
        .running_sum({"_so_far": F.col("_level")})
        .rows
    )
    ranks_df = cumulative_df.select(
        *keys, *rank_by, (F.col("_so_far") - F.col("_level") + 1).alias(output_col)
    )
    return lookup_join(df, ranks_df, [*keys, *rank_by])


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of the non-null values per key, averaging the middle two when the count is even."""
    value_counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_level"))
    )
    groups = OrderedGroups.of(value_counts_df, keys, [value_col])
    midpoints_df = groups.rows.groupBy(*keys).agg((F.sum("_level") / 2).alias("_half"))
    cumulative_df = groups.running_sum({"_so_far": F.col("_level")}).rows
    spans_midpoint = F.col("_half").between(
        F.col("_so_far") - F.col("_level"), F.col("_so_far")
    )
    return (
        lookup_join(cumulative_df, midpoints_df, keys)
        .where(spans_midpoint)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
