"""Settlement and returns of hypothetical bets placed at closing prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import odds
from matchlake.functions.football import OUTCOMES
from matchlake.operators.joins import lookup_join
from matchlake.plans.market.closing import PRICE_COLUMNS

# Matches a plain decimal that is a multiple of 0.5. Quarter lines are excluded because they split the stake.
WHOLE_OR_HALF_LINE_PATTERN = r"^[+-]?(\d+(\.[05]0*)?|\.[05]0*)\z"


def compute_flat_stake_returns(matches: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute returns per sportsbook from staking one unit on every home side, away side, draw or favourite."""
    # Several matches may share an event, so pre-aggregate their results to avoid join fan-out.
    result_counts = matches.groupBy("odds_event_id").agg(
        F.count("*").alias("bets"),
        *(F.count_if(F.col("actual_result") == r).alias(r) for r in OUTCOMES.values()),
    )

    def settle_bets(strategy: str, side: str) -> Column:
        wins = F.col(OUTCOMES[side])
        total_payout = wins * odds.payout(F.col(f"{side}_price"))
        return F.struct(
            F.lit(strategy).alias("strategy"),
            wins.alias("wins"),
            total_payout.alias("returned"),
        )

    favourite = odds.favourite(*map(F.col, PRICE_COLUMNS))
    favourite_bets = [
        F.when(favourite == result, settle_bets("FAVOURITE", side))
        for side, result in OUTCOMES.items()
    ]
    strategies = F.array(
        *(settle_bets(side.upper(), side) for side in OUTCOMES),
        F.coalesce(*favourite_bets),
    )
    return (
        lookup_join(quotes, result_counts, ["odds_event_id"], "inner")
        .select("sportsbook_id", "bets", F.inline(strategies))
        .groupBy("sportsbook_id", "strategy")
        .agg(*(F.sum(name).alias(name) for name in ("bets", "wins", "returned")))
        .withColumn("return_rate", F.col("returned") / F.col("bets"))
    )


def settle_lines(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Settle the closed handicap and totals prices of finished events as WON, LOST or PUSH."""
    final_scores = (
        events.where(F.col("match_status") == odds.FINAL)
        .select(
            "odds_event_id",
            "home_team_name",
            "away_team_name",
            "home_goals",
            "away_goals",
        )
        .dropna(subset=["home_goals", "away_goals"])
    )
    closed_prices = (
        prices.where(F.col("market_id").isin(odds.HANDICAP, odds.TOTALS))
        .where(F.col("line_value").rlike(WHOLE_OR_HALF_LINE_PATTERN))
        .dropna(subset=["price_id", "odds_closed_at"])
        .withColumn("line", F.col("line_value").try_cast("double"))
    )
    participant = F.col("participant_name")
    line = F.col("line")
    margin = F.col("margin")
    home, away = (
        F.col(column).cast("bigint") for column in ("home_goals", "away_goals")
    )
    handicap_margin = F.when(
        participant == F.col("home_team_name"), home - away + line
    ).when(participant == F.col("away_team_name"), away - home + line)
    totals_margin = F.when(participant == "Over", home + away - line).when(
        participant == "Under", line - home - away
    )
    return (
        lookup_join(closed_prices, final_scores, ["odds_event_id"], "inner")
        .withColumn(
            "margin",
            F.when(F.col("market_id") == odds.HANDICAP, handicap_margin).otherwise(
                totals_margin
            ),
        )
        .where(margin.isNotNull())
        .select(
            "price_id",
            "odds_event_id",
            "market_id",
            "sportsbook_id",
            "participant_name",
            "odds_price",
            "line",
            "margin",
            F.when(margin > 0, "WON")
            .when(margin < 0, "LOST")
            .otherwise("PUSH")
            .alias("settlement"),
        )
    )
