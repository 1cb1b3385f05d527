"""Accuracy of closing odds as predictions of match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import AWAY_WIN, DRAW, HOME, HOME_WIN, OUTCOMES
from matchlake.functions.numbers import round_for_comparison
from matchlake.operators.latest import top_per_key
from matchlake.plans.market.closing import (
    fair_probability,
    fair_probability_of_result,
    unpivot_forecasts,
)
from matchlake.plans.results.played import result_counts
from matchlake.plans.warehouse.facts import FORM_WINDOW_SIZE, unpivot_sides


def compute_accuracy_by_competition(evaluated_df: DataFrame) -> DataFrame:
    """Compute odds coverage, the favourite's hit rate, Brier score and log loss per competition."""
    actual = F.col("actual_result")
    squared_errors = [
        F.pow(fair_probability(side) - (actual == result).cast("int"), 2)
        for side, result in OUTCOMES.items()
    ]
    return evaluated_df.groupBy("competition").agg(
        F.count("*").alias("matches"),
        F.count_if("has_complete_odds").alias("priced"),
        F.count_if("market_correct").alias("hits"),
        F.avg(F.col("market_correct").cast("int")).alias("hit_rate"),
        F.avg(sum(squared_errors)).alias("brier"),
        F.avg(-F.ln(fair_probability_of_result(actual))).alias("log_loss"),
    )


def calibration(priced_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed frequency of each outcome per bin of market-implied probability."""
    bin_index = F.least(
        F.floor(round_for_comparison(num_bins * F.col("fair_prob"))),
        F.lit(num_bins - 1),
    ).cast("int")
    return (
        unpivot_forecasts(priced_df)
        .groupBy("outcome", bin_index.alias("band"))
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if("happened").alias("happened"),
            F.avg("fair_prob").alias("mean_prob"),
        )
        .withColumn("observed_rate", F.col("happened") / F.col("forecasts"))
    )


def find_biggest_upsets(priced_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` upset wins with the lowest market-implied probability in each competition."""
    upsets_df = priced_df.where(
        (F.col("actual_result") != DRAW) & ~F.col("market_correct")
    )
    scored_df = upsets_df.withColumn(
        "winner_prob", fair_probability_of_result(F.col("actual_result"))
    )
    ranked_df = top_per_key(
        scored_df,
        ["competition"],
        [round_for_comparison(F.col("winner_prob")), "match_id"],
        top_n,
        "upset_rank",
    )
    match_cols = [
        "match_id",
        "home_team_name",
        "away_team_name",
        "home_score",
        "away_score",
    ]
    return ranked_df.select("competition", "upset_rank", *match_cols, "winner_prob")


def compare_actual_to_expected_points(priced_df: DataFrame) -> DataFrame:
    """Compute actual points and market-implied expected points per competition and team."""
    team_win_result = F.when(F.col("match_location") == HOME, HOME_WIN).otherwise(
        AWAY_WIN
    )
    return (
        unpivot_sides(priced_df)
        .groupBy("competition", "team_id")
        .agg(
            F.count("*").alias("matches"),
            F.sum("points").alias("points"),
            F.sum(
                3 * fair_probability_of_result(team_win_result)
                + fair_probability("draw")
            ).alias("expected_points"),
            F.count_if(F.col("market_predicted_result") == team_win_result).alias(
                "times_favourite"
            ),
        )
    )


def summarize_results_by_form_gap(
    priced_df: DataFrame, form_df: DataFrame
) -> DataFrame:
    """Compare results with market expectations by form gap: home minus away points over the previous five matches."""
    sign = F.when(F.col("match_location") == HOME, 1).otherwise(-1)
    form_gaps_df = (
        form_df.where(F.col("matches_before") == FORM_WINDOW_SIZE)
        .groupBy("match_id")
        .agg(
            F.count("*").alias("sides_in_form"),
            F.sum(sign * F.col("points_before")).cast("int").alias("form_gap"),
        )
        .where(F.col("sides_in_form") == 2)
    )
    return (
        priced_df.join(form_gaps_df, "match_id")
        .groupBy("form_gap")
        .agg(
            *result_counts(),
            F.sum(fair_probability("home")).alias("expected_home_wins"),
            F.count_if("market_correct").alias("market_hits"),
        )
    )
