"""Team ratings adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import truncate_to_month
from matchlake.functions.football import DRAW, HOME_WIN, LOSS, WIN
from matchlake.operators.joins import lookup_join, union_all
from matchlake.operators.linear import conjugate_gradient
from matchlake.plans.results.played import exclude_self_matches
from matchlake.plans.warehouse.facts import unpivot_sides
from matchlake.sources.scratch import materialize, materialize_measured

ELO_START, ELO_SCALE, ELO_STEP = 1500.0, 400, 20


def compute_monthly_elo(played: DataFrame) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    A month's matches are rated as one batch using the ratings at the start of that month. Only the months
    are processed sequentially, each with one join and one aggregation over its own matches.
    """
    result = F.col("actual_result")
    home_score = (
        F.when(result == HOME_WIN, 1.0).when(result == DRAW, 0.5).otherwise(0.0)
    )
    pairings, metrics = materialize_measured(
        exclude_self_matches(played)
        .groupBy(
            truncate_to_month(F.col("match_at_utc")).alias("month_start"),
            "home_team_id",
            "away_team_id",
        )
        .agg(F.count("*").alias("matches"), F.sum(home_score).alias("home_score"))
        .sortWithinPartitions("month_start"),
        months=F.collect_set("month_start"),
    )
    columns = ["team_id", "month_start", "matches", "rating"]
    ratings = (
        pairings.limit(0)
        .select("home_team_id", "month_start", "matches", F.lit(ELO_START))
        .toDF(*columns)
    )
    monthly_ratings = [ratings]
    for month in sorted(metrics["months"]):
        ratings = materialize(
            _update_elo_ratings(ratings, pairings.where(F.col("month_start") == month))
        )
        monthly_ratings.append(ratings.where(F.col("matches").isNotNull()))
    return union_all(monthly_ratings)


def compute_colley_ratings(played: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rate each team using Colley's method ("Colley's bias free college football ranking method", 2002).

    The matrix is diagonally dominant with a margin of 2 in every row, so each rating's error is bounded
    by half the largest residual.
    """
    result = F.col("match_result")
    pairings = materialize(
        unpivot_sides(exclude_self_matches(played))
        .groupBy("team_id", "opponent_id")
        .agg(
            F.count("*").alias("played"),
            F.count_if(result == WIN).alias("wins"),
            F.count_if(result == LOSS).alias("losses"),
        )
    )
    team_totals = pairings.groupBy("team_id").agg(
        *(F.sum(name).alias(name) for name in ("played", "wins", "losses"))
    )
    equations = team_totals.select(
        "team_id", 2.0 + F.col("played"), 1 + (F.col("wins") - F.col("losses")) / 2
    )
    off_diagonal = pairings.select("team_id", "opponent_id", -F.col("played"))
    solution = conjugate_gradient(
        equations.toDF("row", "diagonal", "constant"),
        off_diagonal.toDF("row", "column", "value"),
        2 * tolerance,
    )
    return team_totals.join(solution.toDF("team_id", "rating"), "team_id")


def _update_elo_ratings(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        side_ratings = ratings.select(
            F.col("team_id").alias(f"{side}_team_id"), F.col("rating").alias(side)
        )
        pairings = lookup_join(pairings, side_ratings, [f"{side}_team_id"]).fillna(
            {side: ELO_START}
        )
    expected_score = 1 / (
        1 + F.pow(F.lit(10.0), (F.col("away") - F.col("home")) / ELO_SCALE)
    )
    home_delta = ELO_STEP * (F.col("home_score") - F.col("matches") * expected_score)
    delta_by_team = F.create_map(
        "home_team_id", home_delta, "away_team_id", -home_delta
    )
    rating_deltas = pairings.select(
        "month_start", "matches", F.explode(delta_by_team).alias("team_id", "gain")
    )
    new_rating = F.coalesce(F.max("rating"), F.lit(ELO_START)) + F.coalesce(
        F.sum("gain"), F.lit(0.0)
    )
    return (
        union_all([ratings.select("team_id", "rating"), rating_deltas])
        .groupBy("team_id")
        .agg(
            F.max("month_start").alias("month_start"),
            F.sum("matches").alias("matches"),
            new_rating.alias("rating"),
        )
    )
