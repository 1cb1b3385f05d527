"""Ingest a collector's DataFrames directly into bronze, bypassing the inbox."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import compact_time
from matchlake.operators.checks import Report
from matchlake.operators.joins import union_all
from matchlake.sources.bronze import Bronze
from matchlake.sources.feeds import Feed
from matchlake.sources.ingest import DAILY_RUN, file_report, load_lines


def new_batch_id() -> str:
    """Return the current UTC time as `yyyyMMdd_HHmmss`, plus microseconds to avoid collisions between runs."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"


def ingest_poll(
    records: Mapping[Feed, DataFrame], bronze: Bronze, batch_id: str | None = None
) -> Report:
    """Load one polling run from per-feed DataFrames of JSON `data` and routing columns.

    The same guarantees apply as for landed files: each feed is loaded atomically, in order, and
    only once per `batch_id`.
    """
    now = new_batch_id()
    lines = union_all(
        build_envelope_lines(df, feed, batch_id or now) for feed, df in records.items()
    )
    load_lines(
        lines.withColumn("landed_at", compact_time(F.lit(now))), bronze, DAILY_RUN
    )
    return file_report(bronze, DAILY_RUN)


def build_envelope_lines(records: DataFrame, feed: Feed, batch_id: str) -> DataFrame:
    """Serialize each record as a JSON envelope in `line_text`, with the feed's file name in `file_path`."""
    metadata = F.to_json(
        F.struct(*(name for name, _ in feed.routing), F.lit(batch_id).alias("batch_id"))
    )
    payload = F.coalesce("data", F.lit("null"))
    line = F.concat(
        F.lit(f'{{"{feed.payload}":'), payload, F.lit(","), F.substr(metadata, F.lit(2))
    )
    return records.select(
        F.lit(f"{feed.prefix}{batch_id}.json").alias("file_path"),
        line.alias("line_text"),
    )
