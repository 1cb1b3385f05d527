"""Arithmetic on American odds: +150 wins 150 on a stake of 100, and -110 stakes 110 to win 100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.football import AWAY_WIN, DRAW, HOME_WIN

# Market ids in the odds feed.
MONEYLINE, HANDICAP, TOTALS = 1, 2, 3

# Participant types in the odds feed, and the participant name it uses for a draw.
TEAM_TYPE = "TYPE_TEAM"
RESULT_TYPE = "TYPE_RESULT"
DRAW_NAME = "Draw"

# Status of a completed event in the odds feed.
FINAL = "FINAL"


def implied_probability(price: Column) -> Column:
    """Return the break-even probability of a bet at `price`, or null if the price is 0."""
    odds = price.cast("double")
    stake = F.when(odds < 0, -odds).when(odds > 0, 100.0)
    return stake / (F.abs(odds) + 100)


def probability_to_price(probability: Column) -> Column:
    """Convert `probability` to integer American odds, returning null if it is 0 or 1."""
    odds_against = F.try_divide(1 - probability, probability)
    odds_on = F.try_divide(probability, 1 - probability)
    return F.round(
        100 * F.when(probability <= 0.5, odds_against).otherwise(-odds_on)
    ).try_cast("int")


def payout(price: Column) -> Column:
    """Return the payout of a winning one-unit bet, including the stake (decimal odds)."""
    return F.when(price > 0, 1 + price / 100).when(price < 0, 1 - 100 / price)


def favourite(home: Column, away: Column, draw: Column) -> Column:
    """Return the outcome with the lowest price: DRAW on a tie for lowest, or null if any price is null."""
    return (
        F.when(home.isNull() | away.isNull() | draw.isNull(), None)
        .when(home < F.least(away, draw), HOME_WIN)
        .when(away < F.least(home, draw), AWAY_WIN)
        .otherwise(DRAW)
    )
