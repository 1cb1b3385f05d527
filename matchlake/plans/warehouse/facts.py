"""Gold fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions import clock, football, odds
from matchlake.functions.football import AWAY, FINISHED, HOME, OUTCOMES
from matchlake.operators.joins import FAN_OUT_THRESHOLD, lookup_join
from matchlake.operators.sequences import OrderedGroups
from matchlake.operators.skew import repartition_across_cores

FORM_WINDOW_SIZE = 5
FORM_GROUP_KEY = ["team", "competition"]
DAILY_GROUP_KEY = ["match_date_pl", "competition"]

MATCH_FACT_COLUMNS = [
    "match_id",
    "competition",
    "match_at_utc",
    "match_at_pl",
    "match_date_pl",
    "match_time_pl",
    "home_team_name",
    "away_team_name",
    "home_score",
    "away_score",
    "match_status",
    "result",
    "loaded_at",
]


def with_kickoff_and_result(matches: DataFrame) -> DataFrame:
    """Add the local kick-off as a timestamp, a date and an `HH:mm` string, plus the match `result`."""
    local_kickoff = clock.to_local_time(F.col("match_at_utc"))
    return matches.select(
        "*",
        local_kickoff.alias("match_at_pl"),
        local_kickoff.cast("date").alias("match_date_pl"),
        clock.format_hour_minute(local_kickoff).alias("match_time_pl"),
        football.match_result(F.col("home_score"), F.col("away_score")).alias("result"),
    )


def match_facts(matches: DataFrame) -> DataFrame:
    """Build the match fact rows, including local kick-off and result."""
    return with_kickoff_and_result(matches).select(*MATCH_FACT_COLUMNS)


def is_closed_moneyline() -> Column:
    """Return a predicate for moneyline prices on which betting has closed."""
    return (F.col("market_id") == odds.MONEYLINE) & F.col("odds_closed_at").isNotNull()


def filter_closed_moneyline(prices: DataFrame) -> DataFrame:
    """Filter to moneyline prices on which betting has closed."""
    return prices.where(is_closed_moneyline())


def average_closing_odds(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the average home, away and draw closing prices per event."""
    participant_names = {
        "home": F.col("home_team_name"),
        "away": F.col("away_team_name"),
        "draw": odds.DRAW_NAME,
    }
    avg_prices = (
        filter_closed_moneyline(prices)
        .groupBy("odds_event_id", "participant_name")
        .agg(F.avg("odds_price").alias("mean"))
    )
    event_teams = events.select("odds_event_id", "home_team_name", "away_team_name")
    return (
        avg_prices.join(event_teams, "odds_event_id")
        .groupBy("odds_event_id")
        .agg(
            *(
                F.max(F.when(F.col("participant_name") == name, F.col("mean"))).alias(
                    f"{side}_odds"
                )
                for side, name in participant_names.items()
            )
        )
    )


def matches_against_odds(linked: DataFrame, closing_odds: DataFrame) -> DataFrame:
    """Compare each match result with the closing odds and market favourite of each linked event.

    A match with k events has k identical rows in the match fact, and each is paired with all k
    events. Replicating every linked row k times produces the same rows without a self-join.
    Matches with a null id are not joined to any odds.
    """
    has_id = F.col("match_id").isNotNull()
    duplicate_counts = (
        linked.where(has_id)
        .groupBy("match_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    match_events = linked.withColumn(
        "odds_event_id", F.when(has_id, F.col("odds_event_id"))
    )
    evaluated = evaluate_against_odds(
        lookup_join(match_events, duplicate_counts, ["match_id"]),
        closing_odds,
        "odds_event_id",
        "copies",
    )
    if not duplicate_counts.where(F.col("copies") > FAN_OUT_THRESHOLD).isEmpty():
        evaluated = repartition_across_cores(evaluated, "match_id", "odds_event_id")
    copy_index = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return evaluated.withColumn("copy", copy_index).drop(
        "odds_event_id", "copies", "copy"
    )


def evaluate_stored_facts_against_odds(
    match_fact: DataFrame, linked: DataFrame, closing_odds: DataFrame
) -> DataFrame:
    """Compare a match fact that has one row per id with the closing odds. A match with k events yields k rows."""
    return evaluate_against_odds(
        match_fact.join(linked.select("match_id", "odds_event_id"), "match_id", "left"),
        closing_odds,
    )


def evaluate_against_odds(
    match_events: DataFrame, closing_odds: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each match to its closing odds on `odds_event_id` and evaluate the market's prediction."""
    prices = {side: F.col(f"{side}_odds") for side in OUTCOMES}
    actual = football.match_result(F.col("home_score"), F.col("away_score"))
    predicted = odds.favourite(**prices)
    # Many matches have no event. Salt their null join key with the match id to avoid skewing one task.
    salted_matches = match_events.withColumn(
        "dealt_by", F.coalesce("odds_event_id", F.col("match_id").cast("string"))
    )
    salted_odds = closing_odds.withColumn("dealt_by", F.col("odds_event_id"))
    return lookup_join(
        salted_matches, salted_odds, ["odds_event_id", "dealt_by"]
    ).select(
        "match_id",
        "competition",
        clock.local_date(F.col("match_at_utc")).alias("match_date_pl"),
        "home_team_name",
        "away_team_name",
        "home_score",
        "away_score",
        actual.alias("actual_result"),
        *prices.values(),
        *(
            odds.implied_probability(price).alias(f"{side}_implied_prob")
            for side, price in prices.items()
        ),
        predicted.alias("market_predicted_result"),
        (predicted == actual).alias("market_correct"),
        predicted.isNotNull().alias("has_complete_odds"),
        *extra_columns,
    )


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into a home and an away row, with team, opponent, goals and points."""

    def build_side(location: str, side: str, opponent_side: str) -> Column:
        return F.struct(
            F.lit(location).alias("match_location"),
            F.col(f"{side}_team_id").alias("team_id"),
            F.col(f"{side}_team_name").alias("team"),
            F.col(f"{opponent_side}_team_id").alias("opponent_id"),
            F.col(f"{opponent_side}_team_name").alias("opponent"),
            F.col(f"{side}_score").alias("goals_for"),
            F.col(f"{opponent_side}_score").alias("goals_against"),
        )

    sides = matches.select(
        "*",
        F.inline(
            F.array(build_side(HOME, "home", "away"), build_side(AWAY, "away", "home"))
        ),
    )
    points = football.points(F.col("goals_for"), F.col("goals_against"))
    return sides.withColumns(
        {"points": points, "match_result": football.team_result(points)}
    )


def unpivot_finished_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each finished match into a home and an away row."""
    return unpivot_sides(matches.where(F.col("match_status") == FINISHED))


def team_match_stats(linked: DataFrame) -> DataFrame:
    """Return one row per side of each finished match, with a surrogate key built from match and team."""
    return unpivot_finished_sides(linked).select(
        football.surrogate_key(F.col("match_id"), F.col("team")).alias("team_match_pk"),
        "match_id",
        "match_at_utc",
        "competition",
        "season_name",
        "team",
        "opponent",
        "match_location",
        "goals_for",
        "goals_against",
        F.try_subtract("goals_for", "goals_against").alias("goal_differential"),
        "points",
        "match_result",
        "batch_id",
        "loaded_at",
    )


def team_form(team_matches: DataFrame) -> DataFrame:
    """Compute rolling five-match points and average goals per team and competition."""

    def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(0, FORM_WINDOW_SIZE - 1)
        return {
            "points_last_5": F.sum("points").over(frame),
            "avg_goals_last_5": F.avg("goals_for").over(frame),
        }

    output_columns = [*FORM_GROUP_KEY, "match_at_utc", "match_result", "points"]
    newest_first = [
        F.desc_nulls_first(name)
        for name in ("match_at_utc", "match_id", "match_location")
    ]
    results = team_matches.select(
        *output_columns, "match_id", "match_location", "goals_for"
    )
    return (
        OrderedGroups.of(results, FORM_GROUP_KEY, newest_first)
        .numbered("match_number_desc")
        .nearby(FORM_WINDOW_SIZE - 1, build_rolling_metrics)
        .rows.select(
            *output_columns, "points_last_5", "avg_goals_last_5", "match_number_desc"
        )
    )


def daily_competition(matches: DataFrame) -> DataFrame:
    """Count matches per local date and competition, and average the goals of those that have a score."""
    goals = F.col("home_score").cast("bigint") + F.col("away_score")
    return matches.groupBy(*DAILY_GROUP_KEY).agg(
        F.count("*").alias("matches_count"), F.avg(goals).alias("avg_goals")
    )
