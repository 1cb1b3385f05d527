"""Closing moneyline quotes per sportsbook, and played matches evaluated against them.

Unlike `fct_match_vs_odds`, these relations include only played matches, count each once, use only
main lines, and average probabilities. Averaging American odds is invalid because they are
discontinuous between -100 and +100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import odds
from matchlake.functions.football import OUTCOMES
from matchlake.functions.numbers import round_for_comparison
from matchlake.operators.joins import lookup_join
from matchlake.plans.results.played import played_matches
from matchlake.plans.warehouse.facts import is_closed_moneyline

QUOTE = ["odds_event_id", "sportsbook_id"]
PRICE_COLUMNS = [f"{side}_price" for side in OUTCOMES]
IMPLIED_PROB_COLUMNS = [f"{side}_implied_prob" for side in OUTCOMES]

# The columns that `closing_quotes` reads from `prices`, excluding `price_id`.
OFFER_COLUMNS = [
    *QUOTE,
    "participant_name",
    "participant_type",
    "odds_price",
    "market_id",
    "is_main_line",
    "odds_closed_at",
]

EVALUATION_COLUMNS = [
    "match_id",
    "competition",
    "actual_result",
    "odds_event_id",
    "sportsbooks",
    *IMPLIED_PROB_COLUMNS,
    "market_predicted_result",
    "market_correct",
    "has_complete_odds",
]


def is_closing_price() -> Column:
    """Return whether a price is a closed main moneyline price that is nonzero, and so implies a probability."""
    return is_closed_moneyline() & F.col("is_main_line") & (F.col("odds_price") != 0)


def closing_quotes(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per event and sportsbook with a closing main-line price for all three outcomes."""
    valid_prices = prices.where(is_closing_price()).dropna(subset=["price_id", *QUOTE])
    participant = F.col("participant_name")
    is_team = F.col("participant_type") == odds.TEAM_TYPE
    participant_side = (
        F.when(is_team & (participant == F.col("home_team_name")), "home")
        .when(is_team & (participant == F.col("away_team_name")), "away")
        .when(
            (F.col("participant_type") == odds.RESULT_TYPE)
            & (participant == odds.DRAW_NAME),
            "draw",
        )
    )
    side_prices = [
        F.max(F.when(participant_side == side, F.col("last")))["odds_price"]
        for side in OUTCOMES
    ]
    # Deduplicating offers first removes skew on the event key. The join and all later aggregations share one shuffle.
    return (
        valid_prices.groupBy(*QUOTE, participant, "participant_type")
        .agg(F.max(F.struct("price_id", "odds_price")).alias("last"))
        .join(
            events.select("odds_event_id", "home_team_name", "away_team_name"),
            "odds_event_id",
        )
        .groupBy(*QUOTE)
        .agg(
            *(price.alias(column) for price, column in zip(side_prices, PRICE_COLUMNS))
        )
        .dropna(subset=PRICE_COLUMNS)
        .withColumns(
            {
                implied: odds.implied_probability(F.col(price))
                for implied, price in zip(IMPLIED_PROB_COLUMNS, PRICE_COLUMNS)
            }
        )
        .withColumn("overround", overround())
    )


def evaluated_matches(links: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each played match with its event's mean closing probabilities and the market's predicted result."""
    consensus = quotes.groupBy("odds_event_id").agg(
        F.count("*").alias("sportsbooks"),
        *(F.avg(name).alias(name) for name in IMPLIED_PROB_COLUMNS),
    )
    predicted_result = odds.favourite(
        *(-round_for_comparison(F.col(name)) for name in IMPLIED_PROB_COLUMNS)
    )
    return (
        lookup_join(played_matches(links), consensus, ["odds_event_id"])
        .fillna({"sportsbooks": 0})
        .withColumn("market_predicted_result", predicted_result)
        .withColumn(
            "market_correct", F.col("market_predicted_result") == F.col("actual_result")
        )
        .withColumn("has_complete_odds", F.col("sportsbooks") > 0)
    )


def priced_matches(evaluated: DataFrame) -> DataFrame:
    """Filter evaluated matches to those with complete odds."""
    return evaluated.where("has_complete_odds")


def unpivot_forecasts(priced: DataFrame) -> DataFrame:
    """Unpivot each match into three rows, one per `outcome`, with its `fair_prob` and a `happened` flag."""
    probs_by_outcome = F.create_map(
        *(
            part
            for side, result in OUTCOMES.items()
            for part in (F.lit(result), fair_probability(side))
        )
    )
    forecasts = priced.select(
        "actual_result", F.explode(probs_by_outcome).alias("outcome", "fair_prob")
    )
    return forecasts.select(
        "outcome",
        "fair_prob",
        (F.col("outcome") == F.col("actual_result")).alias("happened"),
    )


def overround() -> Column:
    """Return the sum of the three implied probabilities. The excess over 1 is the sportsbook's margin."""
    return sum(map(F.col, IMPLIED_PROB_COLUMNS))


def fair_probability(side: str) -> Column:
    """Return the implied probability of `home`, `away` or `draw`, normalized to remove the margin."""
    return F.col(f"{side}_implied_prob") / overround()


def fair_probability_of_result(result: Column) -> Column:
    """Return the fair probability of the outcome in `result`."""
    return F.coalesce(
        *(
            F.when(result == outcome, fair_probability(side))
            for side, outcome in OUTCOMES.items()
        )
    )
