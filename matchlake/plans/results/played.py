"""Filters that select the matches used in standings, ratings and evaluations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import (
    AWAY_WIN,
    DRAW,
    FINISHED,
    HOME_WIN,
    match_result,
)


def filter_valid_fixtures(matches: DataFrame) -> DataFrame:
    """Return matches with a non-null id, kick-off time and both team ids, regardless of status."""
    return matches.dropna(
        subset=["match_id", "match_at_utc", "home_team_id", "away_team_id"]
    )


def played_matches(matches: DataFrame) -> DataFrame:
    """Return finished fixtures that have a score, adding an `actual_result` column."""
    return (
        filter_valid_fixtures(matches)
        .where(F.col("match_status") == FINISHED)
        .dropna(subset=["home_score", "away_score"])
        .withColumn(
            "actual_result", match_result(F.col("home_score"), F.col("away_score"))
        )
    )


def exclude_self_matches(matches: DataFrame) -> DataFrame:
    """Drop matches where the feed lists the same team as both home and away."""
    return matches.where(F.col("home_team_id") != F.col("away_team_id"))


def result_counts() -> list[Column]:
    """Return the `matches`, `home_wins`, `draws` and `away_wins` aggregate expressions for played matches."""
    results = {"home_wins": HOME_WIN, "draws": DRAW, "away_wins": AWAY_WIN}
    count_exprs = [
        F.count_if(F.col("actual_result") == result).alias(name)
        for name, result in results.items()
    ]
    return [F.count("actual_result").alias("matches"), *count_exprs]
