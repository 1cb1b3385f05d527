"""Entry points for the models. Those with a `cut` date train on matches before it and predict those on or after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.models import outcomes, recalibration, seasons
from matchlake.plans.models.goals import GoalModel
from matchlake.plans.relations import Relations
from matchlake.plans.results.form import compute_pre_match_form
from matchlake.plans.warehouse.facts import (
    average_closing_odds,
    filter_closed_moneyline,
)
from matchlake.plans.warehouse.staging import detailed_on_moneyline
from matchlake.sources.lake import Source
from matchlake.sources.scratch import materialize

DEFAULT_CUTOFF_DATE = date(2025, 3, 1)


def match_outcome_model(
    spark: SparkSession, source: Source, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Train on form and closing odds before `cut`, and predict outcome probabilities for the remaining matches."""
    evaluated, matches = (
        Relations(spark, source)
        .sharing("stg_matches")
        .get("evaluated_matches", "stg_matches")
    )
    train_df, test_df = _split_train_test(
        materialize(
            outcomes.build_features(evaluated, compute_pre_match_form(matches))
        ),
        cut,
    )
    return outcomes.predict(outcomes.fit(train_df), test_df)


def team_goal_model(
    spark: SparkSession, source: Source, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Fit attack and defence factors before `cut`, and predict both sides' expected goals for the remaining matches."""
    train_df, test_df = _split_train_test(
        Relations(spark, source).sharing("played_matches")["played_matches"], cut
    )
    predictions = GoalModel.fit(train_df).predict(test_df)
    return predictions.select(
        "match_id",
        "home_score",
        "away_score",
        "expected_home_goals",
        "expected_away_goals",
    )


def odds_recalibration(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an isotonic calibration from market probabilities to observed outcome frequencies."""
    return recalibration.fit_isotonic_calibration(
        Relations(spark, source)["priced_matches"]
    )


def season_title_chances(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate each season to estimate every team's probability of finishing top or bottom, and its expected position."""
    return seasons.simulate_title_chances(Relations(spark, source)["evaluated_matches"])


def _split_train_test(matches: DataFrame, cut: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("match_at_utc").cast("date") < cut
    return matches.where(is_before_cutoff), matches.where(~is_before_cutoff)
