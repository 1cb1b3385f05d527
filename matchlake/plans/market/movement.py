"""Price history and line movement, reconstructed from overlapping bronze snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import clock, odds
from matchlake.operators.joins import lookup_join
from matchlake.operators.sequences import OrderedGroups
from matchlake.plans.warehouse import payloads
from matchlake.sources.scratch import materialize

HOURS_BEFORE_KICKOFF = (24, 6, 1, 0)


def filter_main_moneyline(prices: DataFrame) -> DataFrame:
    """Filter prices to the main line of the moneyline market."""
    return prices.where((F.col("market_id") == odds.MONEYLINE) & F.col("is_main_line"))


def delivered_updates(odds_raw: DataFrame) -> DataFrame:
    """Extract price updates with their `valid_from` timestamps, including duplicates across snapshots."""
    return (
        payloads.quotes(
            odds_raw, ["price_id", "odds_updated_at", "odds_price", "loaded_at"]
        )
        .where(F.col("price_id").isNotNull() & (F.col("odds_price") != 0))
        .withColumnRenamed("odds_updated_at", "valid_from")
    )


def merge_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by price id and update time, keeping the maximum `odds_price` and latest `loaded_at`."""
    max_aggs = [F.max(name).alias(name) for name in ("odds_price", "loaded_at")]
    return (
        updates.groupBy("price_id", "valid_from")
        .agg(*max_aggs)
        .dropna(subset=["valid_from", "odds_price"])
    )


def price_periods(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history: one row per period of constant value, with the previous value."""
    price = F.col("odds_price")
    return (
        OrderedGroups.of(updates.drop("loaded_at"), ["price_id"], ["valid_from"])
        .nearby(1, lambda window: {"previous_price": F.lag(price).over(window)})
        .where(~price.eqNullSafe(F.col("previous_price")))
        .nearby(1, lambda window: {"valid_to": F.lead("valid_from").over(window)})
        .rows.select(
            "price_id", "valid_from", "valid_to", "odds_price", "previous_price"
        )
    )


def get_prices_as_of_offsets(
    prices: DataFrame,
    updates: DataFrame,
    hour_offsets: Sequence[int] = HOURS_BEFORE_KICKOFF,
) -> DataFrame:
    """Return each main moneyline price as of the given numbers of hours before kick-off."""
    lines = materialize(
        filter_main_moneyline(prices)
        .dropna(subset=["price_id", "event_at_utc"])
        .select(
            "price_id",
            "odds_event_id",
            "event_at_utc",
            "sportsbook_id",
            "participant_name",
        )
    )

    def price_as_of(hours_before: int) -> Column:
        is_known_at_cutoff = F.col("valid_from") <= F.col("event_at_utc") - clock.hours(
            hours_before
        )
        return F.max_by(
            "odds_price", F.when(is_known_at_cutoff, F.col("valid_from"))
        ).alias(f"price_{hours_before}h")

    kickoffs = lines.select("price_id", "event_at_utc")
    as_of_prices = (
        lookup_join(updates, kickoffs, ["price_id"], "inner")
        .groupBy("price_id")
        .agg(*map(price_as_of, hour_offsets))
    )
    return lines.join(as_of_prices, "price_id", "left")


def compute_line_movement(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Summarize main moneyline movement from open to close per event and participant, across all sportsbooks."""
    selection_key = ["odds_event_id", "participant_name"]
    lines = (
        filter_main_moneyline(prices)
        .select("price_id", *selection_key, "odds_closed_at")
        .dropna()
    )
    implied_prob = odds.implied_probability(F.col("odds_price"))
    opening = F.col("opening")
    closing = F.col("closing")
    return (
        lookup_join(periods, lines, ["price_id"], "inner")
        .where(F.col("valid_from") <= F.col("odds_closed_at"))
        .groupBy(*selection_key, "price_id")
        .agg(
            (F.count("*") - 1).alias("changes"),
            F.min_by(implied_prob, "valid_from").alias("opening"),
            F.max_by(implied_prob, "valid_from").alias("closing"),
        )
        .groupBy(*selection_key)
        .agg(
            F.count("*").alias("prices"),
            F.sum("changes").alias("changes"),
            F.avg(opening).alias("opening_prob"),
            F.avg(closing).alias("closing_prob"),
            F.count_if(closing > opening).alias("shortened"),
            F.count_if(closing < opening).alias("drifted"),
        )
    )
