"""As-of joins that union both sides into one sorted timeline instead of comparing rows pairwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.clock import epoch_micros
from matchlake.operators.joins import lookup_join, union_all
from matchlake.operators.sequences import OrderedGroups

# Time bucket width as a multiple of the tolerance. Targets near a boundary are replicated to the adjacent bucket.
_TIME_BUCKET_FACTOR = 4


def with_nearest(
    df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    target_time: str,
    target_id: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the ID and timestamp of the nearest target with the same keys, and the number of `candidates`.

    A candidate is a target at most `tolerance` before or after the row. Ties go to the smallest ID, and
    nulls never match. Both sides are first reduced to distinct timestamps, so a window partition holds
    only a few days of timestamps for one key, regardless of how many rows share them. `df` is read
    twice; if its plan ends in a shuffle, as staged tables do, Spark reuses that shuffle.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    probe_times_df = df.select(*keys, F.col(row_time).alias("_time")).dropna()
    target_times_df = targets_df.select(
        *keys, F.col(target_time).alias("_time"), F.col(target_id).alias("_id")
    ).dropna()
    nearest_df = _find_nearest_targets(
        _build_timeline(probe_times_df, target_times_df, keys, tolerance_micros),
        keys,
        tolerance_micros,
    )
    return lookup_join(
        df, nearest_df.withColumnRenamed("_time", row_time), [*keys, row_time]
    ).select(
        *df.columns,
        F.col("_nearest.id").alias(target_id),
        F.col("_nearest.time").alias(target_time),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def with_previous(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest `history_df` record with the same keys strictly before each row, as the struct `output_col`.

    Timestamp ties go to the greatest record, comparing columns from left to right.
    """
    state = F.struct(
        time_col,
        *(column for column in history_df.columns if column not in (*keys, time_col)),
    )
    timeline_df = union_all(
        [df, history_df.select(*keys, time_col, state.alias("_state"))]
    )
    is_history = F.col("_state").isNotNull()
    groups = OrderedGroups.of(timeline_df, keys, [time_col, is_history])
    return (
        groups.running_max({output_col: F.col("_state")})
        .rows.where(~is_history)
        .drop("_state")
    )


def _build_timeline(
    probe_times_df: DataFrame,
    target_times_df: DataFrame,
    keys: Sequence[str],
    tolerance_micros: int,
) -> DataFrame:
    """Return one row per key, time bucket and timestamp, with a probe flag (`_asked`), `_targets` count and minimum `_id`."""
    bucket_width = F.lit(max(_TIME_BUCKET_FACTOR * tolerance_micros, 1))

    def get_bucket_start(offset: int) -> Column:
        micros = epoch_micros(F.col("_time")) + offset
        return micros - F.pmod(micros, bucket_width)

    probes_df = probe_times_df.withColumn("_stretch", get_bucket_start(0))
    targets_df = target_times_df.withColumn(
        "_stretch",
        F.explode(
            F.sequence(
                get_bucket_start(-tolerance_micros),
                get_bucket_start(tolerance_micros),
                bucket_width,
            )
        ),
    )
    return (
        union_all([probes_df, targets_df])
        .groupBy(*keys, "_stretch", "_time")
        .agg(
            F.bool_or(F.col("_id").isNull()).alias("_asked"),
            F.count("_id").alias("_targets"),
            F.min("_id").alias("_id"),
        )
        .withColumn("_at", epoch_micros(F.col("_time")))
    )


def _find_nearest_targets(
    timeline_df: DataFrame, keys: Sequence[str], tolerance_micros: int
) -> DataFrame:
    """Return the `_nearest` target and number of `candidates` for each probe timestamp with at least one candidate."""
    micros = F.col("_at")
    asc_window, desc_window = (
        Window.partitionBy(*keys, "_stretch").orderBy(order)
        for order in (micros.asc(), micros.desc())
    )

    def count_targets_up_to(offset: int) -> Column:
        return F.coalesce(
            F.sum("_targets").over(
                asc_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    def find_last_target(window: WindowSpec) -> Column:
        target = F.when(F.col("_targets") > 0, F.struct(micros, "_id", "_time"))
        last_target = F.last(target, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        gap = F.abs(last_target["_at"] - micros)
        return F.when(
            gap <= tolerance_micros,
            F.struct(
                gap.alias("gap"),
                last_target["_id"].alias("id"),
                last_target["_time"].alias("time"),
            ),
        )

    nearest = F.least(find_last_target(asc_window), find_last_target(desc_window))
    return (
        timeline_df.withColumns(
            {
                "_nearest": nearest,
                "candidates": count_targets_up_to(tolerance_micros)
                - count_targets_up_to(-tolerance_micros - 1),
            }
        )
        .where(F.col("_asked") & (F.col("candidates") > 0))
        .select(*keys, "_time", "_nearest", "candidates")
    )
