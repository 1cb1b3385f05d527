"""Select the top N rows or the latest record for each key.

Spark plans these as a partial group limit before the shuffle, so each task emits at most `limit`
rows per key, even for skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per key. If given, `rank` names a column for the 1-based row number."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = rows.withColumn("_rank", row_number).where(F.col("_rank") <= limit)
    return top_df.withColumnRenamed("_rank", rank) if rank else top_df.drop("_rank")


def latest_loaded(
    versions: DataFrame,
    keys: Sequence[str],
    then_by: Sequence[str] = (),
    unstamped_wins: bool = True,
) -> DataFrame:
    """Deduplicate by key, keeping the version with the latest `loaded_at`.

    A null `loaded_at` counts as the latest if `unstamped_wins` is true, and as the oldest otherwise. Ties
    go to the greatest `batch_id`, then `then_by`, then the remaining columns from left to right, so the
    result is deterministic regardless of row order or partitioning.
    """
    timestamp_order = (
        F.desc_nulls_first("loaded_at")
        if unstamped_wins
        else F.desc_nulls_last("loaded_at")
    )
    columns = dict.fromkeys(["batch_id", *then_by, *versions.columns])
    tiebreakers = [
        F.desc_nulls_last(name) for name in columns if name not in (*keys, "loaded_at")
    ]
    return top_per_key(versions, keys, [timestamp_order, *tiebreakers])
