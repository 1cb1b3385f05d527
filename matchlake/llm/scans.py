"""Prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sum(
    value: Column | str, group_columns: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Return the sum of `value` over the preceding rows in each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*group_columns)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group, ordered by the `part` column and then by `order`.

    Each part is summed independently and only the per-part totals are combined, so no task processes a whole group.
    The grouping columns must not be null.
    """
    keys = [*group_columns, "part"]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys,
        exclusive_prefix_sum("total", group_columns, ["part"]).alias(output_column),
    )
    return df.join(offsets, keys).withColumn(
        output_column, F.col(output_column) + exclusive_prefix_sum(value, keys, order)
    )
