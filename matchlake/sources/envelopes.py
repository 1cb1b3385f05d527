"""Parse the JSON envelope that wraps each landed record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.parsing import PAYLOAD, build_schema, with_payload
from matchlake.sources.feeds import FEEDS, ODDS
from matchlake.sources.landing import by_feed

NOT_AN_OBJECT = "NOT_AN_OBJECT"
BAD_EVENT_DATE = "BAD_EVENT_DATE"

# Payloads are parsed as VARIANT so that undeclared fields also reach bronze.
ENVELOPE_SCHEMA = build_schema(
    (field for feed in FEEDS for field in feed.envelope),
    nested={feed.payload: "variant" for feed in FEEDS},
)


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each `line_text` from the feed files into bronze columns.

    `blank` flags null, empty or whitespace-only lines. Invalid lines get an error code in `fault` and
    keep their raw text in `faulty_text`.
    """
    path = F.col("file_path")
    envelope = F.col(PAYLOAD)
    record = by_feed(path, [F.to_json(envelope[feed.payload]) for feed in FEEDS])
    raw_date = F.when(F.col("target_table") == ODDS.table, envelope["event_date"])
    event_date = F.when(
        raw_date.rlike(r"^\d{4}-\d\d-\d\d\z"), raw_date.try_cast("date")
    )
    error_code = (
        F.when(F.col("blank"), None)
        .when(envelope.isNull(), NOT_AN_OBJECT)
        .when(raw_date.isNotNull() & event_date.isNull(), BAD_EVENT_DATE)
    )
    routed = lines.withColumns(
        {
            "target_table": by_feed(path, [feed.table for feed in FEEDS]),
            "blank": F.coalesce(~F.col("line_text").rlike(r"(?U)\S"), F.lit(True)),
        }
    ).where(F.col("target_table").isNotNull())
    return with_payload(routed, ENVELOPE_SCHEMA, F.col("line_text")).select(
        "file_path",
        "landed_at",
        "target_table",
        "blank",
        error_code.alias("fault"),
        F.when(error_code.isNotNull(), F.col("line_text")).alias("faulty_text"),
        F.nullif(record, F.lit("null")).alias("data"),
        envelope["competition"].alias("competition"),
        envelope["sport"].alias("sport"),
        event_date.alias("event_date"),
        envelope["batch_id"].alias("batch_id"),
    )
