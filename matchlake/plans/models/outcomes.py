"""Match result prediction from closing odds and both teams' recent form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import HOME, OUTCOMES
from matchlake.functions.numbers import round_for_comparison
from matchlake.operators.regression import SoftmaxModel
from matchlake.plans.warehouse.facts import FORM_WINDOW_SIZE

FORM_GAP_COLUMNS = ("points_gap", "goals_gap")
FEATURE_COLUMNS = (
    "home_market",
    "away_market",
    "unpriced",
    *FORM_GAP_COLUMNS,
    *(f"unpriced_{gap}" for gap in FORM_GAP_COLUMNS),
)
PROBABILITY_COLUMNS = [f"{side}_prob" for side in OUTCOMES]
REGULARIZATION_STRENGTH = 4.0
MAX_BALANCE = 5.0


def build_features(evaluated: DataFrame, form: DataFrame) -> DataFrame:
    """Build the `FEATURE_COLUMNS` for each played match, without leaking its score.

    Market features are the log-odds of each win relative to the draw. Form features also get an interaction
    term with `unpriced`, since form is far more predictive when there are no odds that already reflect it.
    """
    weight = F.when(F.col("match_location") == HOME, 1).otherwise(-1) / FORM_WINDOW_SIZE
    # Soft-clip with tanh so that one mistyped score cannot dominate the training data.
    clipped_goal_diff = MAX_BALANCE * F.tanh(
        (F.col("avg_goals_for") - F.col("avg_goals_against")) / MAX_BALANCE
    )
    total_goal_diff = F.col("matches_before") * clipped_goal_diff
    form_gaps = form.groupBy("match_id").agg(
        F.sum(weight * F.col("points_before")).alias("points_gap"),
        F.sum(weight * total_goal_diff).alias("goals_gap"),
    )
    unpriced = (~F.col("has_complete_odds")).cast("double")

    def log_odds_vs_draw(side: str) -> Column:
        return round_for_comparison(
            F.ln(F.col(f"{side}_implied_prob") / F.col("draw_implied_prob"))
        ).alias(f"{side}_market")

    return (
        evaluated.join(form_gaps, "match_id")
        .select(
            "match_id",
            "match_at_utc",
            "actual_result",
            log_odds_vs_draw("home"),
            log_odds_vs_draw("away"),
            unpriced.alias("unpriced"),
            *FORM_GAP_COLUMNS,
            *(
                (unpriced * F.col(gap)).alias(f"unpriced_{gap}")
                for gap in FORM_GAP_COLUMNS
            ),
        )
        .fillna(0.0, FEATURE_COLUMNS)
    )


def fit(train_df: DataFrame) -> SoftmaxModel:
    """Fit a softmax regression over the three outcomes on the output of `build_features`."""
    label = F.array_position(F.lit(list(OUTCOMES.values())), F.col("actual_result")) - 1
    return SoftmaxModel.fit(
        train_df.withColumn("label", label),
        FEATURE_COLUMNS,
        len(OUTCOMES),
        REGULARIZATION_STRENGTH,
    )


def predict(model: SoftmaxModel, features: DataFrame) -> DataFrame:
    """Predict probabilities and the most likely result for each `build_features` row. Ties go to the first outcome."""
    max_prob = F.greatest(*PROBABILITY_COLUMNS)
    argmax_candidates = [
        F.when(F.col(f"{side}_prob") == max_prob, result)
        for side, result in OUTCOMES.items()
    ]
    predictions = model.with_probabilities(features, PROBABILITY_COLUMNS)
    return predictions.select(
        "match_id",
        "actual_result",
        *PROBABILITY_COLUMNS,
        F.coalesce(*argmax_candidates).alias("predicted_result"),
    )
