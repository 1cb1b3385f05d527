"""Bronze compaction: deduplicate the identical snapshots delivered by overlapping polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_snapshots(odds_raw: DataFrame) -> DataFrame:
    """Deduplicate snapshots, adding the number of `copies` and the first batch id of each.

    Keeps the same record that staging would select, so the result can be used in place of `odds_raw`.
    Rows are grouped by payload hash, and map-side aggregation merges duplicates before the shuffle.
    """
    sort_key = F.struct(
        F.col("loaded_at").isNull().alias("unstamped"), "loaded_at", "batch_id"
    )
    return (
        odds_raw.groupBy(
            "sport", "event_date", F.sha2("data", 256).alias("data_sha256")
        )
        .agg(
            F.count("*").alias("copies"),
            F.min("batch_id").alias("first_batch_id"),
            F.max(sort_key).alias("kept"),
            F.any_value("data").alias("data"),
        )
        .withColumns(
            {"batch_id": F.col("kept.batch_id"), "loaded_at": F.col("kept.loaded_at")}
        )
        .drop("kept")
    )
