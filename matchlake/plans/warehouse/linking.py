"""Link matches to odds events. The feeds share no id, so team names are the join key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import fan_out_join, lookup_join
from matchlake.operators.timeline import with_nearest

LINK_KEY = ["home_link_name", "away_link_name"]
EVENT_LINK_KEY_MAP = dict(zip(("home_team_name", "away_team_name"), LINK_KEY))

KICKOFF_TOLERANCE = timedelta(hours=24)


def normalized_matches(matches: DataFrame, team_map: DataFrame) -> DataFrame:
    """Add `home_team_norm` and `away_team_norm` by applying the team name mapping once."""
    return _map_home_away_names(matches, team_map, "team_name", "team_norm")


def with_link_names(matches: DataFrame, team_map: DataFrame) -> DataFrame:
    """Add the join key columns by applying the team name mapping twice."""
    composed_map = _map_team_name(team_map, team_map, "odds_api_name", "odds_api_name")
    return _map_home_away_names(matches, composed_map, "team_name", "link_name")


def matches_with_events(
    normalized: DataFrame, team_map: DataFrame, events: DataFrame
) -> DataFrame:
    """Left join each match to every event with the same home and away teams, regardless of date.

    A recurring fixture fans out to one row per event. Use `with_nearest_event` to select a single one.
    """
    event_details = events.withColumnsRenamed(EVENT_LINK_KEY_MAP).select(
        *LINK_KEY,
        "odds_event_id",
        F.col("match_status").alias("odds_match_status"),
        "home_goals",
        "away_goals",
        "venue_name",
        "season_name",
        F.col("event_at_utc").alias("odds_event_at_utc"),
    )
    named_matches = _map_home_away_names(normalized, team_map, "team_norm", "link_name")
    return fan_out_join(named_matches, event_details, LINK_KEY, "left").drop(*LINK_KEY)


def with_nearest_event(named_matches: DataFrame, events: DataFrame) -> DataFrame:
    """Join each match with a non-null id to the event with the same teams and the nearest kick-off."""
    return with_nearest(
        named_matches.dropna(subset=["match_id"]),
        events.withColumnsRenamed(
            {**EVENT_LINK_KEY_MAP, "event_at_utc": "odds_event_at_utc"}
        ),
        LINK_KEY,
        row_time="match_at_utc",
        target_time="odds_event_at_utc",
        target_id="odds_event_id",
        tolerance=KICKOFF_TOLERANCE,
    )


def get_event_team_names(events: DataFrame) -> DataFrame:
    """Return the distinct home and away team names in `events` as a single `name` column."""
    return (
        events.select(F.explode(F.array(*EVENT_LINK_KEY_MAP)).alias("name"))
        .dropna()
        .distinct()
    )


def _map_home_away_names(
    matches: DataFrame, team_map: DataFrame, source_suffix: str, target_suffix: str
) -> DataFrame:
    for side in ("home", "away"):
        matches = _map_team_name(
            matches, team_map, f"{side}_{source_suffix}", f"{side}_{target_suffix}"
        )
    return matches


def _map_team_name(
    df: DataFrame, team_map: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    lookup = team_map.select(
        F.col("football_api_name").alias(source_col),
        F.col("odds_api_name").alias("_mapped"),
    )
    return (
        lookup_join(df, lookup, [source_col])
        .withColumn(target_col, F.coalesce("_mapped", source_col))
        .drop("_mapped")
    )
