"""Define the match, team and odds payload fields and flatten them into typed rows, without deduplicating."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.leaves import (
    as_flag,
    as_int,
    as_long,
    as_text,
    as_time,
    key_as_int,
)
from matchlake.operators.parsing import (
    PAYLOAD,
    RepeatedField,
    Field,
    parsed_once,
    read_fields,
    build_schema,
    with_payload_fields,
)

LINEAGE_COLUMNS = ("batch_id", "loaded_at")

MATCH_FIELDS = (
    Field("match_id", "id", as_long),
    Field("match_at_utc", "utcDate", as_time),
    Field("match_status", "status"),
    Field("home_team_id", "homeTeam.id", as_long),
    Field("home_team_name", "homeTeam.name"),
    Field("away_team_id", "awayTeam.id", as_long),
    Field("away_team_name", "awayTeam.name"),
    Field("home_score", "score.fullTime.home", as_int),
    Field("away_score", "score.fullTime.away", as_int),
)

TEAM_FIELDS = (
    Field("team_id", "id", as_long),
    Field("team_name", "name"),
    Field("short_name", "shortName"),
    Field("tla", "tla"),
    Field("country", "area.name"),
)

EVENT_FIELDS = (
    Field("odds_event_id", "event_id"),
    Field("event_at_utc", "event_date", as_time),
)
EVENT_STATE_FIELDS = (
    Field(
        "match_status",
        "score.event_status",
        lambda status: F.replace(status, F.lit("STATUS_")),
    ),
    Field("home_goals", "score.score_home", as_int),
    Field("away_goals", "score.score_away", as_int),
    Field("venue_name", "score.venue_name"),
    Field("season_name", "schedule.season_type"),
    Field("sport_id", "sport_id", as_int),
)
EVENT_TEAM_FIELDS = (
    Field("team_id", "team_id", as_long),
    Field("name", "name"),
    Field("is_home", "is_home", as_flag),
    Field("is_away", "is_away", as_flag),
)
EVENT_TEAMS_SCHEMA = {
    "teams": f"array<{build_schema(field.path for field in EVENT_TEAM_FIELDS)}>"
}
EVENT_PARTS = (
    *EVENT_FIELDS,
    *EVENT_STATE_FIELDS,
    RepeatedField("teams", EVENT_TEAM_FIELDS),
)

# Nested arrays of an odds event, outermost first, mapped to the fields of their elements.
MARKET_LEVELS = {
    "markets": (
        Field("market_id", "market_id", as_int),
        Field("market_name", "name"),
        Field("market_description", "market_description"),
    ),
    "participants": (
        Field("participant_id", "id", as_long),
        Field("participant_name_raw", "name"),
        Field("participant_type", "type"),
    ),
    "lines": (
        Field("line_id", "id"),
        Field("line_value", "value"),
    ),
}

# Fields of each value in a line's `prices` map, which is keyed by sportsbook id.
PRICE_FIELDS = (
    Field("price_id", "id"),
    Field("odds_price", "price", as_int),
    Field("price_delta", "price_delta", as_int),
    Field("is_main_line", "is_main_line", as_flag),
    Field("odds_updated_at", "updated_at", as_time),
    Field("odds_closed_at", "closed_at", as_time),
)

QUOTE_COLUMNS = (
    *(
        field.name
        for fields in (EVENT_FIELDS, *MARKET_LEVELS.values())
        for field in fields
    ),
    "sportsbook_id",
    *(field.name for field in PRICE_FIELDS),
    *LINEAGE_COLUMNS,
)


def match_versions(matches_raw: DataFrame) -> DataFrame:
    """Parse raw matches into one typed row per ingested version."""
    return read_fields(matches_raw, MATCH_FIELDS, ["competition", *LINEAGE_COLUMNS])


def team_versions(teams_raw: DataFrame) -> DataFrame:
    """Parse raw teams into one typed row per ingested version of a team in a competition."""
    return read_fields(teams_raw, TEAM_FIELDS, ["competition", *LINEAGE_COLUMNS])


def parse_odds(odds_raw: DataFrame) -> AbstractContextManager[list[DataFrame]]:
    """Parse snapshots once, yielding DataFrames that `event_snapshots` and `quotes` accept in place of `odds_raw`."""
    return parsed_once(
        odds_raw, [*EVENT_PARTS, _build_markets_spec(QUOTE_COLUMNS)], LINEAGE_COLUMNS
    )


def event_snapshots(odds_raw: DataFrame) -> DataFrame:
    """Return one typed row per snapshot that lists teams, with the home and away teams pivoted into columns."""
    teams = F.col(f"{PAYLOAD}.teams")

    def get_team_field(side: str, extract: Callable[[Column], Column]) -> Column:
        return F.array_max(
            F.transform(
                teams, lambda team: F.when(as_flag(team[f"is_{side}"]), extract(team))
            )
        )

    sides = ("home", "away")
    return (
        with_payload_fields(odds_raw, EVENT_PARTS)
        .where(F.size(teams) > 0)
        .select(
            *(field.of() for field in EVENT_FIELDS),
            *(
                get_team_field(side, lambda team: as_text(team["name"])).alias(
                    f"{side}_team_name"
                )
                for side in sides
            ),
            *(
                get_team_field(side, lambda team: as_long(team["team_id"])).alias(
                    f"{side}_team_odds_id"
                )
                for side in sides
            ),
            *(field.of() for field in EVENT_STATE_FIELDS),
            *LINEAGE_COLUMNS,
        )
    )


def quotes(odds_raw: DataFrame, columns: Sequence[str] = QUOTE_COLUMNS) -> DataFrame:
    """Flatten each snapshot into one typed row per price, parsing only the fields needed for `columns`."""
    prune_fields = partial(_filter_fields, columns)
    df = with_payload_fields(
        odds_raw, [*prune_fields(EVENT_FIELDS), _build_markets_spec(columns)]
    )
    parent, fields = PAYLOAD, EVENT_FIELDS
    # Cast each level before exploding the next, so a field is converted once rather than once per price.
    for level, inner_fields in MARKET_LEVELS.items():
        df = df.select("*", *(field.of(parent) for field in prune_fields(fields)))
        df = df.withColumn(level, F.explode(f"{parent}.{level}"))
        parent, fields = level, inner_fields
    return (
        df.select("*", *(field.of(parent) for field in prune_fields(fields)))
        .select("*", F.explode(f"{parent}.prices").alias("book", "price"))
        .select(
            "*",
            key_as_int(F.col("book")).alias("sportsbook_id"),
            *(f.of("price") for f in prune_fields(PRICE_FIELDS)),
        )
        .select(*columns)
    )


def build_markets_schema(
    price_paths: Sequence[str], columns: Sequence[str] = ()
) -> dict[str, str]:
    """Build the `markets` schema with `price_paths` for each price and `columns` from the parent levels."""
    schema = {"prices": f"map<string, {build_schema(price_paths)}>"}
    for level, fields in reversed(MARKET_LEVELS.items()):
        schema = {
            level: f"array<{build_schema((f.path for f in fields if f.name in columns), schema)}>"
        }
    return schema


def price_entries(markets: Column) -> Column:
    """Flatten all `prices` maps of a payload into a single array of (`key`, `value`) structs."""

    def flat_map(parents: Column, get_children: Callable[[Column], Column]) -> Column:
        return F.flatten(F.array_compact(F.transform(parents, get_children)))

    participants = flat_map(markets, lambda market: market["participants"])
    lines = flat_map(participants, lambda participant: participant["lines"])
    return flat_map(lines, lambda line: F.map_entries(line["prices"]))


def _filter_fields(columns: Sequence[str], fields: Iterable[Field]) -> list[Field]:
    return [field for field in fields if field.name in columns]


def _build_markets_spec(columns: Sequence[str]) -> RepeatedField:
    spec = RepeatedField(
        "prices", _filter_fields(columns, PRICE_FIELDS) or PRICE_FIELDS[:1], keyed=True
    )
    for level, fields in reversed(MARKET_LEVELS.items()):
        spec = RepeatedField(level, [*_filter_fields(columns, fields), spec])
    return spec
