"""Quarantine bronze rows with missing keys, which staging would otherwise collapse into one row or drop."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.leaves import as_long
from matchlake.operators.joins import union_all
from matchlake.operators.parsing import PAYLOAD, build_schema, with_payload
from matchlake.plans.warehouse import payloads
from matchlake.sources.feeds import ODDS, Feed
from matchlake.sources.lake import UTIL, Lake


class QuarantineResult(NamedTuple):
    """The published `quarantine` table and the valid rows (`sound`), keyed by bronze table name."""

    quarantine: DataFrame
    sound: dict[str, DataFrame]


def quarantine_invalid_rows(
    tables: Mapping[Feed, DataFrame], lake: Lake
) -> QuarantineResult:
    """Publish invalid rows to `quarantine` and register valid rows as `<table>_sound` temp views.

    Valid rows keep the source schema, so staging can read them in place of the bronze table. They are
    a filtered view of bronze, not a copy.
    """
    validated = {feed: with_quarantine_reason(df, feed) for feed, df in tables.items()}
    invalid_rows = union_all(
        df.dropna(subset=["reason"]).select(
            F.lit(feed.table).alias("source_table"),
            F.col(feed.competition).alias("competition"),
            *payloads.LINEAGE_COLUMNS,
            "reason",
            "data",
        )
        for feed, df in validated.items()
    )
    valid_by_table = {
        feed.table: df.where(F.col("reason").isNull()).drop("reason")
        for feed, df in validated.items()
    }
    for table, df in valid_by_table.items():
        df.createOrReplaceTempView(f"{table}_sound")
    return QuarantineResult(
        lake.publish(UTIL, "quarantine", invalid_rows), valid_by_table
    )


def with_quarantine_reason(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a `reason` column with each bronze row's first validation failure, or null if it is valid."""
    payload = F.col(PAYLOAD)
    record_id = payload[feed.record_id]
    reason = F.when(payload.isNull(), "NO_PAYLOAD")
    if feed is ODDS:
        nested_schema = {
            **payloads.EVENT_TEAMS_SCHEMA,
            **payloads.build_markets_schema(["id"]),
        }
        entries = payloads.price_entries(payload["markets"])
        reason = (
            reason.when(record_id.isNull(), "NO_ID")
            .when(
                payload["teams"].isNull() | (F.size(payload["teams"]) == 0), "NO_TEAMS"
            )
            .when(
                F.exists(entries, lambda entry: entry["value"]["id"].isNull()),
                "NO_PRICE_ID",
            )
        )
    else:
        nested_schema = {}
        reason = reason.when(as_long(record_id).isNull(), "NO_ID")
    return with_payload(df, build_schema([feed.record_id], nested_schema)).select(
        *df.columns, reason.alias("reason")
    )
