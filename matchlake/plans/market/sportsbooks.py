"""Sportsbook comparisons: margins, best prices, coverage and price distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import odds
from matchlake.functions.clock import truncate_to_month
from matchlake.functions.football import OUTCOMES
from matchlake.functions.numbers import round_for_comparison
from matchlake.operators.joins import lookup_join
from matchlake.operators.ranking import exact_median
from matchlake.plans.market.closing import PRICE_COLUMNS
from matchlake.plans.warehouse import payloads

PRICE_QUANTILES = {"p05_price": 0.05, "p50_price": 0.5, "p95_price": 0.95}


def find_best_prices(quotes: DataFrame) -> DataFrame:
    """Find the best closing price per event and outcome, and flag events where backing all three is an arbitrage."""
    best_price_aggs = []
    for side, price in zip(OUTCOMES, PRICE_COLUMNS):
        sort_key = F.struct(-F.col(price).cast("bigint"), "sportsbook_id")
        best_price_aggs += [
            F.max(price).alias(price),
            F.min(sort_key)["sportsbook_id"].alias(f"{side}_book"),
        ]
    return (
        quotes.groupBy("odds_event_id")
        .agg(F.count("*").alias("sportsbooks"), *best_price_aggs)
        .withColumn(
            "best_overround",
            sum(odds.implied_probability(F.col(price)) for price in PRICE_COLUMNS),
        )
        .withColumn("is_arbitrage", round_for_comparison(F.col("best_overround")) < 1)
    )


def compare_sportsbooks(quotes: DataFrame) -> DataFrame:
    """Compute each sportsbook's closing margin and count its best or tied-best prices on events with a competitor."""
    event_best_prices = quotes.groupBy("odds_event_id").agg(
        (F.count("*") > 1).alias("has_rival"),
        *(F.max(price).alias(f"best_{price}") for price in PRICE_COLUMNS),
    )
    best_price_count = sum(
        (F.col("has_rival") & (F.col(price) == F.col(f"best_{price}"))).cast("int")
        for price in PRICE_COLUMNS
    )
    sportsbook_stats = (
        lookup_join(quotes, event_best_prices, ["odds_event_id"])
        .groupBy("sportsbook_id")
        .agg(
            F.count("*").alias("events"),
            F.avg("overround").alias("mean_overround"),
            F.count_if("has_rival").alias("contested"),
            F.sum(best_price_count).alias("best_prices"),
        )
    )
    medians = exact_median(quotes, ["sportsbook_id"], "overround", "median_overround")
    return sportsbook_stats.join(medians, "sportsbook_id").select(
        "sportsbook_id",
        "events",
        "mean_overround",
        "median_overround",
        "contested",
        "best_prices",
    )


def estimate_coverage(odds_raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Count quotes and estimate distinct events and prices for each sportsbook, per month and overall.

    HyperLogLog sketches are merged instead of ids, so the shuffle does not grow with the history.
    """
    return (
        payloads.quotes(
            odds_raw, ["sportsbook_id", "event_date", "odds_event_id", "price_id"]
        )
        .dropna(subset=["sportsbook_id"])
        .withColumn("month_start", truncate_to_month(F.col("event_date")))
        .groupingSets(
            [["sportsbook_id", "month_start"], ["sportsbook_id"]],
            "sportsbook_id",
            "month_start",
        )
        .agg(
            F.count("*").alias("quotes"),
            F.approx_count_distinct("odds_event_id", relative_error).alias(
                "approx_events"
            ),
            F.approx_count_distinct("price_id", relative_error).alias("approx_prices"),
        )
    )


def estimate_price_quantiles(
    odds_raw: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the distribution of all raw prices per market and sportsbook using mergeable quantile sketches."""
    price = F.col("odds_price")
    quantiles = F.percentile_approx(
        price, list(PRICE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        payloads.quotes(odds_raw, ["market_id", "sportsbook_id", "odds_price"])
        .dropna()
        .where(price != 0)
        .groupBy("market_id", "sportsbook_id")
        .agg(
            F.count("*").alias("quotes"),
            F.min(price).alias("min_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
            F.max(price).alias("max_price"),
        )
    )
