"""Entry points for match result analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.relations import Relations
from matchlake.plans.results import form, history, ratings, standings
from matchlake.sources.lake import Source


def league_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the standings for each competition and season."""
    return standings.compute_final_standings(Relations(spark, source)["played_matches"])


def standings_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's points and position after every match date."""
    return standings.compute_standings_by_date(
        Relations(spark, source)["played_matches"]
    )


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Return the head-to-head record for each pair of teams, regardless of which played at home."""
    return standings.compute_head_to_head(Relations(spark, source)["played_matches"])


def competition_month_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results, goals and home advantage by competition and month, with subtotals."""
    return standings.compute_monthly_rollup(Relations(spark, source)["played_matches"])


def current_form_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the teams in each competition by their last five results."""
    return form.rank_teams_by_form(Relations(spark, source)["played_matches"])


def team_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return form.compute_streaks(Relations(spark, source)["played_matches"])


def pre_match_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's form before every fixture, including unplayed fixtures."""
    return form.compute_pre_match_form(
        Relations(spark, source).sharing("stg_matches")["stg_matches"]
    )


def match_state_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of each match's kick-off, status and score, with its batch range."""
    return history.build_state_history(Relations(spark, source)["match_versions"])


def team_elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's monthly Elo rating across all competitions."""
    return ratings.compute_monthly_elo(Relations(spark, source)["played_matches"])


def team_strength_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return one schedule-adjusted rating per team, comparable across leagues connected by cup matches."""
    return ratings.compute_colley_ratings(Relations(spark, source)["played_matches"])
