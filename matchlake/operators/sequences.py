"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in a single task. `OrderedGroups` measures group sizes first and
uses a standard window when all are small. Otherwise it range-partitions the large groups into slices,
evaluates the window per slice, and corrects the results across slice boundaries using a few rows or
one subtotal per slice. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.operators.joins import anti_join, lookup_join, semi_join
from matchlake.operators.skew import measure_skew
from matchlake.sources.scratch import materialize

# A row's slice ID, increasing with the sort order. Null for groups that were not split.
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered within each group. Rows that tie on `order` must be exact duplicates."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Materialize `df` and split any skewed groups into slices."""
        df, hot_keys_df, num_partitions = measure_skew(df, keys)
        if hot_keys_df is None:
            return cls(df, keys, order, sliced=False)
        hot_keys_df = hot_keys_df.select(*keys)
        # The file row index breaks ties, so a run of duplicates can be split across partitions.
        indexed_df = df.withColumn("_place", F.col("_metadata.row_index"))
        partitioned_df = semi_join(indexed_df, hot_keys_df).repartitionByRange(
            num_partitions, *keys, *order, "_place"
        )
        sliced_df = partitioned_df.withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        ).drop("_place")
        unsliced_df = anti_join(df, hot_keys_df).withColumn(
            _SLICE_COLUMN, F.lit(None).cast("int")
        )
        return cls(
            unsliced_df.unionByName(materialize(sliced_df)), keys, order, sliced=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.frame.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent window operations see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number per group and use it as the new sort order, which also orders duplicates."""
        return replace(self.running_sum({output_col: F.lit(1)}), order=[output_col])

    def running_sum(self, values: Mapping[str, Column]) -> OrderedGroups:
        """Add the cumulative sum of each value within its group, including the current row."""
        return self._running(
            values,
            F.sum,
            lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum, offset),
        )

    def running_max(self, values: Mapping[str, Column]) -> OrderedGroups:
        """Add the cumulative maximum of each value within its group, including the current row and ignoring nulls."""
        return self._running(values, F.max, F.greatest)

    def nearby(
        self, max_offset: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add the columns from `build_columns(window)`, which may look at most `max_offset` rows back or ahead."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        if not self.sliced:
            return replace(
                self, frame=self.frame.withColumns(build_columns(group_window))
            )

        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        slice_size = F.count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        row_number = F.row_number().over(slice_window)
        boundary_distance = F.when(
            F.col(_SLICE_COLUMN).isNotNull(),
            F.least(row_number, slice_size + 1 - row_number),
        )
        depth_df = self.frame.withColumn(
            "_depth", F.coalesce(boundary_distance, F.lit(2 * max_offset + 1))
        )
        depth = F.col("_depth")
        interior_df = depth_df.withColumns(build_columns(slice_window)).where(
            depth > max_offset
        )
        boundary_df = (
            depth_df.where(depth <= 2 * max_offset)
            .withColumns(build_columns(group_window))
            .where(depth <= max_offset)
        )
        return replace(
            self, frame=materialize(interior_df.unionByName(boundary_df).drop("_depth"))
        )

    def _running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        partition_cols = [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partial_df = self.frame.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
        if not self.sliced:
            return replace(self, frame=partial_df)

        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            self.frame.where(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*partition_cols)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                *partition_cols,
                *(
                    aggregate(F.col(name))
                    .over(preceding_window)
                    .alias(f"_before_{name}")
                    for name in values
                ),
            )
        )
        combined_df = (
            lookup_join(partial_df, carryover_df, partition_cols)
            .withColumns(
                {
                    name: combine(F.col(name), F.col(f"_before_{name}"))
                    for name in values
                }
            )
            .drop(*(f"_before_{name}" for name in values))
        )
        return replace(self, frame=materialize(combined_df))
