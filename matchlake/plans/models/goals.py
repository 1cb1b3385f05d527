"""A Poisson model of goals with an attack and a defence factor per team (Maher, 1982)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import lookup_join
from matchlake.sources.scratch import materialize_measured, release

TEAM_PAIR_KEY = ["home_team_id", "away_team_id"]


@dataclass(frozen=True)
class GoalModel:
    """Models expected goals as the home or away mean times the team's `attack` and the opponent's `leak` (defence factor)."""

    home_mean: float
    away_mean: float
    teams: DataFrame

    @classmethod
    def fit(
        cls, matches: DataFrame, prior_goals: float = 12.0, tolerance: float = 0.01
    ) -> GoalModel:
        """Fit each team's factors to its observed goals scored and conceded by iterative scaling.

        Every team starts with `prior_goals` scored and conceded at the average rate, which shrinks teams
        with few matches towards the mean. Each iteration is one join and one aggregation over the team
        pairs. Fitting stops when no factor's relative change exceeds `tolerance`.
        """
        goals = {
            side: F.greatest(f"{side}_score", F.lit(0)) for side in ("home", "away")
        }
        team_pairs, totals = materialize_measured(
            matches.groupBy(*TEAM_PAIR_KEY).agg(
                F.count("*").alias("matches"),
                *(F.sum(g).alias(s) for s, g in goals.items()),
            ),
            **{name: F.coalesce(F.sum(name), F.lit(0)) for name in ("matches", *goals)},
        )
        empty_factors = (
            team_pairs.limit(0)
            .select("home_team_id", F.lit(1.0), F.lit(1.0))
            .toDF("team_id", "attack", "leak")
        )
        # Add-one smoothing (one extra 1-1 draw) keeps both means positive, and makes them 1 for empty input.
        model = cls(
            *((totals[side] + 1) / (totals["matches"] + 1) for side in goals),
            empty_factors,
        )
        factors = empty_factors
        while True:
            previous_factors = factors
            factors, metrics = materialize_measured(
                model._rescaled(team_pairs, prior_goals), most=F.max("change")
            )
            release(previous_factors)
            model = replace(model, teams=factors.drop("change"))
            if (metrics["most"] or 0.0) <= tolerance:
                release(team_pairs)
                return model

    def predict(self, matches: DataFrame) -> DataFrame:
        """Add `expected_home_goals` and `expected_away_goals`. Unseen teams default to average factors of 1."""
        return self._with_expectations(matches).select(
            *matches.columns, "expected_home_goals", "expected_away_goals"
        )

    def _with_expectations(self, matches: DataFrame) -> DataFrame:
        for side in ("home", "away"):
            factors = self.teams.toDF(
                *(f"{side}_{name}" for name in self.teams.columns)
            )
            matches = lookup_join(matches, factors, [f"{side}_team_id"]).fillna(
                1.0, [f"{side}_attack", f"{side}_leak"]
            )
        return matches.withColumns(
            {
                "expected_home_goals": self.home_mean
                * F.col("home_attack")
                * F.col("away_leak"),
                "expected_away_goals": self.away_mean
                * F.col("away_attack")
                * F.col("home_leak"),
            }
        )

    def _rescaled(self, team_pairs: DataFrame, prior_goals: float) -> DataFrame:
        def build_factor_stats(factor: str, scoring_side: str) -> Column:
            """Return a struct of the factor's current value, the observed goals, and the expected goals if it were 1."""
            baseline_goals = (
                F.col("matches")
                * F.col(f"expected_{scoring_side}_goals")
                / F.col(factor)
            )
            return F.struct(
                F.col(factor).alias("now"),
                F.col(scoring_side).alias("goals"),
                baseline_goals.alias("if_average"),
            )

        def build_team_stats(side: str, opponent_side: str) -> Column:
            attack = build_factor_stats(f"{side}_attack", side)
            defence = build_factor_stats(f"{side}_leak", opponent_side)
            return F.struct(
                F.col(f"{side}_team_id").alias("team_id"),
                attack.alias("attack"),
                defence.alias("leak"),
            )

        def update_factor(factor: str) -> Column:
            # Decimal sums are order-independent, which keeps the fit deterministic.
            baseline_goals = F.sum(
                F.col(f"{factor}.if_average").cast("decimal(28,9)")
            ).cast("double")
            target = (F.sum(f"{factor}.goals") + prior_goals) / (
                baseline_goals + prior_goals
            )
            # Damp the update: attack and defence are fitted to the same goals, so a full step would overshoot.
            return (2 * target + F.max(f"{factor}.now")) / 3

        team_stats = self._with_expectations(team_pairs).select(
            F.inline(
                F.array(
                    build_team_stats("home", "away"), build_team_stats("away", "home")
                )
            )
        )
        factors = {factor: update_factor(factor) for factor in ("attack", "leak")}
        relative_change = F.greatest(
            *(
                F.abs(value / F.max(f"{factor}.now") - 1)
                for factor, value in factors.items()
            )
        )
        return team_stats.groupBy("team_id").agg(
            *(v.alias(factor) for factor, v in factors.items()),
            relative_change.alias("change"),
        )
