"""League standings and other aggregates over played matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import clock
from matchlake.functions.football import DRAW, HOME, LOSS, WIN, season
from matchlake.operators.joins import lookup_join
from matchlake.operators.ranking import with_rank
from matchlake.plans.results.played import result_counts
from matchlake.plans.warehouse.facts import unpivot_sides
from matchlake.sources.scratch import materialize

LEAGUE_SEASON_KEY = ["competition", "season"]
STANDINGS_ORDER = ["points", "goal_difference", "goals_for"]

# Aggregation levels of the monthly report, indexed by grouping id.
ROLLUP_LEVELS = ["competition_month", "competition", "month", "total"]


def compute_final_standings(played_matches: DataFrame) -> DataFrame:
    """Compute the standings per competition and season. Teams tied on all criteria share a position."""
    result = F.col("match_result")
    totals = (
        _unpivot_sides_with_season(played_matches)
        .groupBy(*LEAGUE_SEASON_KEY, "team_id")
        .agg(
            F.count("*").alias("played"),
            F.count_if(result == WIN).alias("wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.count_if(result == LOSS).alias("losses"),
            *(
                F.sum(name).alias(name)
                for name in ("goals_for", "goals_against", "goal_difference", "points")
            ),
            F.sum(
                F.when(F.col("match_location") == HOME, F.col("points")).otherwise(0)
            ).alias("home_points"),
        )
    )
    return with_rank(totals, LEAGUE_SEASON_KEY, STANDINGS_ORDER, "position").drop(
        "goal_difference"
    )


def compute_standings_by_date(played_matches: DataFrame) -> DataFrame:
    """Compute the standings as of each match date, including every team that has played so far.

    Matches are first aggregated per team and day. A season spans at most 367 local days, which bounds
    both the running-total window and the array of dates over which a total is forward-filled.
    """
    match_date = F.col("match_date_pl")
    daily_totals = materialize(
        _unpivot_sides_with_season(played_matches)
        .groupBy(
            *LEAGUE_SEASON_KEY,
            "team_id",
            clock.local_date(F.col("match_at_utc")).alias("match_date_pl"),
        )
        .agg(
            F.count("*").alias("played"),
            *(F.sum(name).alias(name) for name in STANDINGS_ORDER),
        )
    )
    team_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "team_id").orderBy(match_date)
    total_exprs = {
        name: F.sum(name).over(team_window) for name in ("played", *STANDINGS_ORDER)
    }
    running_totals = daily_totals.withColumns(
        {**total_exprs, "next_played": F.lead(match_date).over(team_window)}
    )
    season_dates = daily_totals.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.collect_set(match_date).alias("days_of_play")
    )
    fill_dates = F.filter(
        "days_of_play",
        lambda d: (d >= match_date) & F.coalesce(d < F.col("next_played"), F.lit(True)),
    )
    forward_filled = lookup_join(
        running_totals, season_dates, LEAGUE_SEASON_KEY
    ).select(
        *LEAGUE_SEASON_KEY,
        F.explode(fill_dates).alias("match_date_pl"),
        "team_id",
        *total_exprs,
    )
    return with_rank(
        forward_filled,
        [*LEAGUE_SEASON_KEY, "match_date_pl"],
        STANDINGS_ORDER,
        "position",
    )


def compute_head_to_head(played_matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents. Team A is the one with the lower id."""
    result = F.col("match_result")
    return (
        unpivot_sides(played_matches)
        .where(F.col("team_id") < F.col("opponent_id"))
        .groupBy(
            F.col("team_id").alias("team_a_id"), F.col("opponent_id").alias("team_b_id")
        )
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(result == WIN).alias("team_a_wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.count_if(result == LOSS).alias("team_b_wins"),
            F.sum("goals_for").alias("team_a_goals"),
            F.sum("goals_against").alias("team_b_goals"),
            F.max(F.struct("match_at_utc", "match_id"))["match_id"].alias(
                "last_match_id"
            ),
        )
    )


def compute_monthly_rollup(played_matches: DataFrame) -> DataFrame:
    """Aggregate results, teams and average goals by competition and local month, with subtotals and a grand total."""
    is_home = F.col("side") == 0
    # Both sides count as teams, but only the home row keeps the result and score, to avoid double counting.
    teams = F.posexplode(F.array("home_team_id", "away_team_id")).alias(
        "side", "team_id"
    )
    appearances = played_matches.select("*", teams).select(
        "competition",
        clock.truncate_to_month(clock.local_date(F.col("match_at_utc"))).alias(
            "month_pl"
        ),
        "team_id",
        *(
            F.when(is_home, F.col(name)).alias(name)
            for name in ("actual_result", "home_score", "away_score")
        ),
    )
    cube = appearances.cube("competition", "month_pl").agg(
        F.get(F.lit(ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
        *result_counts(),
        F.count_distinct("team_id").alias("teams"),
        F.avg("home_score").alias("avg_home_goals"),
        F.avg("away_score").alias("avg_away_goals"),
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def _unpivot_sides_with_season(matches: DataFrame) -> DataFrame:
    goal_diff = F.col("goals_for").cast("bigint") - F.col("goals_against")
    return unpivot_sides(matches).withColumns(
        {"season": season(F.col("match_at_utc")), "goal_difference": goal_diff}
    )
