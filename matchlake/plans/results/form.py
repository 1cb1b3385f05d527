"""Team form and streaks, computed from results in chronological order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.football import DRAW, LOSS, WIN
from matchlake.operators.latest import top_per_key
from matchlake.operators.ranking import with_rank
from matchlake.operators.sequences import OrderedGroups
from matchlake.operators.timeline import with_previous
from matchlake.plans.results.played import filter_valid_fixtures, played_matches
from matchlake.plans.warehouse.facts import FORM_WINDOW_SIZE, unpivot_sides

COMPETITION_TEAM_KEY = ["competition", "team_id"]
MATCH_ORDER = ["match_at_utc", "match_id", "match_location"]


def rank_teams_by_form(played: DataFrame) -> DataFrame:
    """Rank the teams in each competition by points from their last five matches."""
    recent = top_per_key(
        unpivot_sides(played),
        COMPETITION_TEAM_KEY,
        [F.desc(name) for name in MATCH_ORDER],
        FORM_WINDOW_SIZE,
        "recency",
    )
    result_code = F.substring("match_result", 1, 1)
    codes_oldest_first = [
        F.max(F.when(F.col("recency") == rank, result_code))
        for rank in range(FORM_WINDOW_SIZE, 0, -1)
    ]
    form = recent.groupBy(*COMPETITION_TEAM_KEY).agg(
        F.concat_ws("", *codes_oldest_first).alias("form"),
        F.sum("points").alias("points_last_5"),
        F.avg("goals_for").alias("avg_goals_last_5"),
        F.max("match_at_utc").alias("last_match_at_utc"),
    )
    return with_rank(form, ["competition"], ["points_last_5"], "form_rank")


def compute_streaks(played: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak.

    The streak length at a given match is the number of matches since the last streak-breaking result.
    """
    result = F.col("match_result")
    match_number = F.col("number")
    last_seen = {
        f"last_{outcome}": F.when(result == outcome, match_number).otherwise(0)
        for outcome in (WIN, DRAW, LOSS)
    }
    groups = OrderedGroups.of(
        unpivot_sides(played).select("team_id", *MATCH_ORDER, result),
        ["team_id"],
        MATCH_ORDER,
    )

    def matches_since(*outcomes: str) -> Column:
        return match_number - F.array_max(
            F.array(*(f"last_{outcome}" for outcome in outcomes))
        )

    streak_length = F.greatest(
        matches_since(DRAW, LOSS), matches_since(WIN, LOSS), matches_since(WIN, DRAW)
    )
    return (
        groups.numbered("number")
        .running_max(last_seen)
        .rows.groupBy("team_id")
        .agg(
            F.count("*").alias("played"),
            F.max(matches_since(DRAW, LOSS)).alias("longest_win"),
            F.max(matches_since(LOSS)).alias("longest_unbeaten"),
            F.max(matches_since(WIN, DRAW)).alias("longest_loss"),
            F.max_by(result, match_number).alias("current_result"),
            F.max_by(streak_length, match_number).alias("current_length"),
        )
    )


def compute_pre_match_form(matches: DataFrame) -> DataFrame:
    """Compute each team's form before every fixture, using only strictly earlier results."""

    def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - FORM_WINDOW_SIZE, 0)
        return {
            "matches_before": F.count("*").over(rolling_window),
            "points_before": F.sum("points").over(rolling_window),
            "avg_goals_for": F.avg("goals_for").over(rolling_window),
            "avg_goals_against": F.avg("goals_against").over(rolling_window),
        }

    measures = ["points", "goals_for", "goals_against"]
    results = unpivot_sides(played_matches(matches)).select(
        *COMPETITION_TEAM_KEY, *MATCH_ORDER, *measures
    )
    post_match_form = (
        OrderedGroups.of(results, COMPETITION_TEAM_KEY, MATCH_ORDER)
        .nearby(FORM_WINDOW_SIZE - 1, build_rolling_metrics)
        .rows.drop(*measures)
    )
    team_fixtures = unpivot_sides(filter_valid_fixtures(matches)).select(
        *COMPETITION_TEAM_KEY, *MATCH_ORDER
    )
    return with_previous(
        team_fixtures, post_match_form, COMPETITION_TEAM_KEY, "match_at_utc", "form"
    ).select(
        "match_id",
        "match_location",
        "team_id",
        "competition",
        *(
            F.coalesce(f"form.{name}", F.lit(0)).alias(name)
            for name in ("matches_before", "points_before")
        ),
        "form.avg_goals_for",
        "form.avg_goals_against",
        F.col("form.match_at_utc").alias("previous_match_at_utc"),
    )
