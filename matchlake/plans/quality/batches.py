"""Audits of the batches ingested into bronze and of the results that polling missed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import clock
from matchlake.functions.football import FINISHED
from matchlake.functions.leaves import as_long, as_text
from matchlake.operators.joins import union_all
from matchlake.operators.parsing import Field, read_fields
from matchlake.plans.warehouse.payloads import LINEAGE_COLUMNS
from matchlake.sources.feeds import ODDS, Feed
from matchlake.sources.scratch import materialize

BATCH_KEY = ["source_table", "batch_id"]

# Match statuses for which no result is expected.
CALLED_OFF_STATUSES = ("POSTPONED", "CANCELLED", "AWARDED")


def audit_batches(
    tables: Mapping[Feed, DataFrame], late_after_hours: int = 1
) -> DataFrame:
    """Count rows, distinct records, new records, loads and late-arriving rows per table and batch."""
    record_counts = materialize(
        union_all(_extract_record_ids(df, feed) for feed, df in tables.items())
        .groupBy(*BATCH_KEY, "record_id", "loaded_at")
        .agg(F.count("*").alias("copies"))
    )
    new_records = (
        record_counts.dropna(subset=["record_id"])
        .groupBy("source_table", "record_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("new_records"))
    )
    is_late = F.col("loaded_at") > clock.compact_time(F.col("batch_id")) + clock.hours(
        late_after_hours
    )
    batch_totals = record_counts.groupBy(*BATCH_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("record_id").isNull(), F.col("copies")).otherwise(0)).alias(
            "rows_without_id"
        ),
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("loaded_at").alias("loads"),
        F.sum(F.when(is_late, F.col("copies")).otherwise(0)).alias("late_rows"),
    )
    return (
        batch_totals.join(new_records, BATCH_KEY, "left")
        .fillna({"new_records": 0})
        .select(
            *BATCH_KEY,
            "row_count",
            "rows_without_id",
            "records",
            "new_records",
            "loads",
            "late_rows",
        )
    )


def find_overdue_matches(matches: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Find matches that still have no result and are older than the latest poll's lookback window.

    Regular polls will not request those dates again, so these matches stay unresolved until they are backfilled.
    The latest poll is derived from `matches`, so a poll that is loaded but not yet staged is ignored.
    """
    polled_at = clock.compact_time(F.col("batch_id"))
    latest_poll_date = matches.agg(F.max(polled_at).cast("date")).first()[0]
    status = F.col("match_status")
    has_result = (
        (status == FINISHED)
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )
    age_days = F.date_diff(F.lit(latest_poll_date), F.col("match_at_utc").cast("date"))
    return (
        matches.dropna(subset=["match_id"])
        .where(
            (age_days > lookback_days)
            & (status.isNull() | ~(has_result | status.isin(*CALLED_OFF_STATUSES)))
        )
        .select(
            "match_id",
            "competition",
            "match_at_utc",
            status,
            polled_at.alias("last_polled_at"),
        )
        .withColumn("days_since_kickoff", age_days)
    )


def _extract_record_ids(df: DataFrame, feed: Feed) -> DataFrame:
    record_ids = read_fields(
        df,
        [Field("record_id", feed.record_id, as_text if feed is ODDS else as_long)],
        LINEAGE_COLUMNS,
    )
    return record_ids.withColumns(
        {
            "source_table": F.lit(feed.table),
            "record_id": F.col("record_id").cast("string"),
        }
    )
