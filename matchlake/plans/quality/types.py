"""Count payload values that staging silently casts to null and that would fail a strict read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.leaves import as_time, is_numeric, is_integer_string
from matchlake.operators.checks import Report, build_report
from matchlake.operators.joins import union_all
from matchlake.operators.parsing import PAYLOAD, build_schema, with_payload
from matchlake.plans.warehouse import payloads
from matchlake.sources.feeds import MATCHES, ODDS, TEAMS, Feed

CHECKED_FIELDS = {
    MATCHES: (
        "id",
        "homeTeam.id",
        "awayTeam.id",
        "score.fullTime.home",
        "score.fullTime.away",
        "utcDate",
    ),
    TEAMS: ("id",),
    ODDS: ("sport_id", "score.score_home", "score.score_away", "event_date"),
}
CHECKED_PRICE_FIELDS = ("price", "updated_at", "closed_at")
TIME_FIELDS = {"utcDate", "event_date", "updated_at", "closed_at"}

SOUND = "sound"
MISSING = "missing"
UNREADABLE = "unreadable"
NOT_UTC = "not_utc"


def check_types(tables: Mapping[Feed, DataFrame]) -> Report:
    """Count missing, unparseable and non-UTC values per typed field. Unparseable values fail the check."""
    counts = union_all(
        _count_findings(_classify_fields(df, feed), feed) for feed, df in tables.items()
    )
    return build_report(
        "fields on which a strict typed read would fail", counts, F.col(UNREADABLE) > 0
    )


def _classify_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one status column per checked field. Each value's status appears once; other rows hold null."""
    paths = CHECKED_FIELDS[feed]
    nested_schema = (
        payloads.build_markets_schema(CHECKED_PRICE_FIELDS) if feed is ODDS else {}
    )
    parsed = with_payload(df, build_schema(paths, nested_schema))
    payload_statuses = [_classify_value(PAYLOAD, path).alias(path) for path in paths]
    if feed is not ODDS:
        return parsed.select(*payload_statuses)

    # Check both grains in one pass by keeping payload-level statuses only on each payload's first exploded row.
    exploded = parsed.select(
        *payload_statuses, F.col(PAYLOAD).alias("part"), F.lit(True).alias("first")
    )
    for level in (*payloads.MARKET_LEVELS, "prices"):
        children = (
            F.map_entries("part.prices")
            if level == "prices"
            else F.col(f"part.{level}")
        )
        exploded = (
            exploded.select("*", F.posexplode_outer(children))
            .withColumns(
                {
                    "part": F.col("col"),
                    "first": F.col("first") & (F.coalesce("pos", F.lit(0)) == 0),
                }
            )
            .drop("pos", "col")
        )
    price_statuses = {
        "key": F.when(is_integer_string(F.col("part.key")), SOUND).otherwise(
            UNREADABLE
        ),
        **{name: _classify_value("part.value", name) for name in CHECKED_PRICE_FIELDS},
    }
    return exploded.select(
        *(F.when(F.col("first"), F.col(f"`{path}`")).alias(path) for path in paths),
        *(
            F.when(F.col("part").isNotNull(), status).alias(f"prices.{name}")
            for name, status in price_statuses.items()
        ),
    )


def _classify_value(parent: str, path: str) -> Column:
    value = F.col(f"{parent}.{path}")
    null_case = F.when(value.isNull(), MISSING)
    if path in TIME_FIELDS:
        return (
            null_case.when(as_time(value).isNull(), UNREADABLE)
            .when(value.endswith("Z"), SOUND)
            .otherwise(NOT_UTC)
        )
    return null_case.when(is_numeric(value), SOUND).otherwise(UNREADABLE)


def _count_findings(statuses: DataFrame, feed: Feed) -> DataFrame:
    def count_statuses(field: str) -> Column:
        status = F.col(f"`{field}`")
        issue_counts = [
            F.count_if(status == issue).alias(issue)
            for issue in (MISSING, UNREADABLE, NOT_UTC)
        ]
        return F.struct(
            F.lit(field).alias("field"), F.count(status).alias("checked"), *issue_counts
        )

    totals = statuses.agg(
        F.array(*map(count_statuses, statuses.columns)).alias("fields")
    )
    return totals.select(F.lit(feed.table).alias("source_table"), F.inline("fields"))
