"""Reconcile the match feed with the odds feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import FINISHED
from matchlake.functions.odds import FINAL, MONEYLINE
from matchlake.operators.joins import anti_join, lookup_join, union_all
from matchlake.plans.warehouse.linking import (
    LINK_KEY,
    get_event_team_names,
    with_nearest_event,
)


def find_feed_discrepancies(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return fixtures that are missing from one feed or have a score or kick-off mismatch."""
    odds_events = events.select(
        "odds_event_id",
        "event_at_utc",
        "home_goals",
        "away_goals",
        F.col("match_status").alias("event_status"),
    )
    both_finished = (F.col("match_status") == FINISHED) & (
        F.col("event_status") == FINAL
    )
    same_score = F.equal_null("home_score", "home_goals") & F.equal_null(
        "away_score", "away_goals"
    )
    discrepancy = (
        F.when(F.col("odds_event_id").isNull(), "MATCH_ONLY")
        .when(F.col("match_id").isNull(), "EVENT_ONLY")
        .when(both_finished & ~same_score, "SCORE_DIFFERS")
        .when(F.col("match_at_utc") != F.col("event_at_utc"), "TIME_DIFFERS")
    )
    # Use two joins: a full outer join could not split the skewed partition of matches with no event.
    matches_with_events = lookup_join(links, odds_events, ["odds_event_id"])
    unlinked_events = anti_join(odds_events, links.select("odds_event_id"))
    compared = union_all([matches_with_events, unlinked_events]).select(
        "match_id",
        "odds_event_id",
        discrepancy.alias("finding"),
        "match_at_utc",
        "event_at_utc",
        "home_score",
        "away_score",
        "home_goals",
        "away_goals",
    )
    return compared.dropna(subset=["finding"])


def find_swapped_fixtures(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return unlinked matches that would link to an event if the home and away teams were swapped."""
    unlinked = links.where(F.col("candidates") == 0)
    match_cols = [
        "match_id",
        "competition",
        "match_at_utc",
        "home_team_name",
        "away_team_name",
    ]
    swapped = with_nearest_event(
        unlinked.select(*match_cols, *reversed(LINK_KEY)).toDF(*match_cols, *LINK_KEY),
        events,
    )
    return swapped.where(F.col("candidates") > 0).select(
        *match_cols, "odds_event_id", "odds_event_at_utc"
    )


def diagnose_coverage_gaps(
    evaluated_matches: DataFrame, events: DataFrame, prices: DataFrame
) -> DataFrame:
    """For each played match without complete odds, report the first failed lookup from team names to closing prices."""
    moneylines = (
        prices.where(F.col("market_id") == MONEYLINE)
        .dropna(subset=["price_id", "odds_event_id"])
        .groupBy("odds_event_id")
        .agg(F.count("odds_closed_at").alias("closed_prices"))
    )
    gaps = lookup_join(
        evaluated_matches.where(~F.col("has_complete_odds")),
        moneylines,
        ["odds_event_id"],
    )
    known_names = get_event_team_names(events).withColumn("known", F.lit(True))
    for join_key in LINK_KEY:
        gaps = lookup_join(
            gaps, known_names.toDF(join_key, f"{join_key}_known"), [join_key]
        )
    reason = (
        F.when(
            F.col("home_team_name").isNull() | F.col("away_team_name").isNull(),
            "NO_TEAM_NAME",
        )
        .when(
            F.col("home_link_name_known").isNull()
            | F.col("away_link_name_known").isNull(),
            "UNKNOWN_NAME",
        )
        .when(F.col("odds_event_id").isNull(), "NO_EVENT")
        .when(F.col("closed_prices").isNull(), "NO_MONEYLINE")
        .when(F.col("closed_prices") == 0, "NOT_CLOSED")
        .otherwise("SIDE_MISSING")
    )
    return gaps.select(
        "match_id", "competition", "odds_event_id", reason.alias("reason")
    )
