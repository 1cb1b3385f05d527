"""Entry points for the betting market analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.market import accuracy, closing, movement, settlement, sportsbooks
from matchlake.plans.relations import Relations
from matchlake.plans.results.form import compute_pre_match_form
from matchlake.plans.results.played import played_matches
from matchlake.sources.lake import Source


def sportsbook_closing_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sportsbook's complete closing moneyline per event, with implied probabilities and overround."""
    return Relations(spark, source)["closing_quotes"]


def match_vs_odds_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per played match, comparing its result with its nearest event's mean closing probabilities."""
    return Relations(spark, source)["evaluated_matches"].select(
        *closing.EVALUATION_COLUMNS
    )


def market_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute odds coverage, favourite hit rate, Brier score and log loss per competition."""
    return accuracy.compute_accuracy_by_competition(
        Relations(spark, source)["evaluated_matches"]
    )


def odds_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare observed frequencies with closing probabilities, by outcome and probability bin."""
    return accuracy.calibration(Relations(spark, source)["priced_matches"])


def biggest_upsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten wins with the lowest closing probability in each competition."""
    return accuracy.find_biggest_upsets(Relations(spark, source)["priced_matches"])


def expected_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each team's actual points with the expected points implied by the closing odds."""
    return accuracy.compare_actual_to_expected_points(
        Relations(spark, source)["priced_matches"]
    )


def form_vs_market(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize results by gap in recent form, to show whether form adds information beyond the closing odds."""
    priced, matches = (
        Relations(spark, source)
        .sharing("stg_matches")
        .get("priced_matches", "stg_matches")
    )
    return accuracy.summarize_results_by_form_gap(
        priced, compute_pre_match_form(matches)
    )


def sportsbook_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sportsbook's closing margin and how often it offered the best price."""
    return sportsbooks.compare_sportsbooks(
        Relations(spark, source).sharing("closing_quotes")["closing_quotes"]
    )


def best_price_arbitrage(spark: SparkSession, source: Source) -> DataFrame:
    """Find the best closing price per event and outcome, and flag arbitrage opportunities."""
    return sportsbooks.find_best_prices(Relations(spark, source)["closing_quotes"])


def approx_sportsbook_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct event and price counts for each sportsbook, per month and overall."""
    return sportsbooks.estimate_coverage(Relations(spark, source)["odds_raw"])


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of all raw prices per market and sportsbook."""
    return sportsbooks.estimate_price_quantiles(Relations(spark, source)["odds_raw"])


def flat_stake_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute returns per sportsbook from staking one unit on every home side, away side, draw or favourite."""
    links, quotes = Relations(spark, source).get("nearest_links", "closing_quotes")
    return settlement.compute_flat_stake_returns(played_matches(links), quotes)


def line_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Settle closed handicap and totals prices against the final score."""
    return settlement.settle_lines(
        *Relations(spark, source).get("stg_odds_market_lines", "odds_events_latest")
    )


def price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full history of every price as validity periods (SCD Type 2)."""
    return Relations(spark, source)["price_periods"]


def prices_before_kickoff(spark: SparkSession, source: Source) -> DataFrame:
    """Return each main moneyline price as of 24, 6, 1 and 0 hours before kick-off."""
    return movement.get_prices_as_of_offsets(
        *Relations(spark, source).get("stg_odds_market_lines", "price_updates")
    )


def line_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize moneyline movement from open to close per event and participant."""
    return movement.compute_line_movement(
        *Relations(spark, source).get("stg_odds_market_lines", "price_periods")
    )
