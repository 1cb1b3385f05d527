"""Column expressions for match results, league points, seasons and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN = "HOME_WIN"
AWAY_WIN = "AWAY_WIN"
DRAW = "DRAW"
WIN, LOSS = "WIN", "LOSS"
HOME, AWAY = "HOME", "AWAY"
FINISHED = "FINISHED"

# Maps the column prefix of each selection in a three-way market to its match result.
OUTCOMES = {"home": HOME_WIN, "away": AWAY_WIN, "draw": DRAW}

# Placeholder for nulls in a surrogate key; existing keys depend on this exact string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def match_result(home_score: Column, away_score: Column) -> Column:
    """Return HOME_WIN, AWAY_WIN or DRAW. Defaults to DRAW if either score is null."""
    return (
        F.when(home_score > away_score, HOME_WIN)
        .when(home_score < away_score, AWAY_WIN)
        .otherwise(DRAW)
    )


def points(goals_for: Column, goals_against: Column) -> Column:
    """Return league points: 3 for a win, 1 for a draw, and 0 for a loss or a null score."""
    return (
        F.when(goals_for > goals_against, 3)
        .when(goals_for == goals_against, 1)
        .otherwise(0)
    )


def team_result(points_won: Column) -> Column:
    """Map a team's match points to WIN, DRAW or LOSS."""
    return F.when(points_won == 3, WIN).when(points_won == 1, DRAW).otherwise(LOSS)


def season(kickoff: Column) -> Column:
    """Return the start year of the season containing `kickoff`. Seasons start on 1 July."""
    return F.year(F.add_months(kickoff.cast("date"), -6))


def surrogate_key(*columns: Column) -> Column:
    """Build a surrogate key as the MD5 hex digest of the hyphen-separated column values."""
    key_parts = [
        F.coalesce(column.cast("string"), F.lit(NULL_KEY_PART)) for column in columns
    ]
    return F.md5(F.concat_ws("-", *key_parts))
