"""Monte Carlo simulation of seasons from closing odds, to measure the role of luck in the final standings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import HOME, OUTCOMES, season
from matchlake.functions.numbers import round_for_comparison
from matchlake.operators.joins import lookup_join
from matchlake.operators.skew import measure_skew, repartition_across_cores
from matchlake.plans.market.closing import fair_probability
from matchlake.plans.results.standings import LEAGUE_SEASON_KEY
from matchlake.plans.warehouse.facts import unpivot_sides

# Simulations run in batches so that even a single team's matches can be distributed across tasks.
SIMULATIONS_PER_BATCH = 50

_TEAM_SEASON_KEY = [*LEAGUE_SEASON_KEY, "team_id"]


def simulate_title_chances(
    evaluated: DataFrame, num_simulations: int = 2_500
) -> DataFrame:
    """Return each team's actual points, its probabilities of finishing top and bottom, and its expected position.

    Matches with complete odds are sampled from their fair probabilities; the rest keep their actual result.
    Teams are ranked by points only. A probability's standard error is at most `0.5 / sqrt(num_simulations)`.
    Samples are hashes of the match and the simulation, so both teams get the same outcome and runs are reproducible.
    """
    outcome_probs = {
        side: F.when(
            F.col("has_complete_odds"), round_for_comparison(fair_probability(side))
        ).otherwise((F.col("actual_result") == result).cast("double"))
        for side, result in OUTCOMES.items()
    }
    matches = unpivot_sides(evaluated).select(
        "competition",
        season(F.col("match_at_utc")).alias("season"),
        "team_id",
        "match_id",
        "points",
        F.when(F.col("match_location") == HOME, 3).otherwise(0).alias("if_home_wins"),
        outcome_probs["home"].alias("home_below"),
        (1 - outcome_probs["away"]).alias("away_from"),
    )
    num_batches = math.ceil(num_simulations / SIMULATIONS_PER_BATCH)
    metric_fields = {
        "top_prob": "tops",
        "bottom_prob": "bottoms",
        "expected_position": "positions",
    }
    return (
        repartition_across_cores(
            _simulate_points(matches, num_batches), *LEAGUE_SEASON_KEY, "set"
        )
        .groupBy(*LEAGUE_SEASON_KEY, "set")
        .agg(F.collect_list(F.struct("team_id", "points", "replayed")).alias("teams"))
        .select(
            *LEAGUE_SEASON_KEY,
            "teams.team_id",
            "teams.points",
            _position_stats(F.col("teams.replayed")).alias("placings"),
        )
        .select(
            *LEAGUE_SEASON_KEY, F.inline(F.arrays_zip("team_id", "points", "placings"))
        )
        .groupBy(*_TEAM_SEASON_KEY, "points")
        .agg(
            *(
                (
                    F.sum(f"placings.{field}") / (num_batches * SIMULATIONS_PER_BATCH)
                ).alias(name)
                for name, field in metric_fields.items()
            )
        )
    )


def _simulate_points(matches: DataFrame, num_batches: int) -> DataFrame:
    """Return one row per team and batch (`set`), with its actual `points` and an array of simulated totals (`replayed`).

    A team's matches are shuffled once. Only hot keys are replicated, with a salt (`lane`) that splits up their batches.
    """
    matches, hot_keys, _ = measure_skew(matches, _TEAM_SEASON_KEY)
    matches = (
        matches.withColumn("parts", F.lit(1))
        if hot_keys is None
        else lookup_join(matches, hot_keys, _TEAM_SEASON_KEY).fillna(1, ["parts"])
    )
    salted_matches = matches.withColumn(
        "lane",
        F.explode(F.sequence(F.lit(0), F.least("parts", F.lit(num_batches)) - 1)),
    )

    def sum_simulated_points(simulation: int) -> Column:
        sample = (
            F.shiftrightunsigned(F.xxhash64("match_id", "set", F.lit(simulation)), 11)
            * 2.0**-53
        )
        home_win_points = F.col("if_home_wins")
        return F.sum(
            F.when(sample < F.col("home_below"), home_win_points)
            .when(sample >= F.col("away_from"), 3 - home_win_points)
            .otherwise(1)
        )

    simulated_points = F.array(
        *(
            sum_simulated_points(simulation).cast("int")
            for simulation in range(1, SIMULATIONS_PER_BATCH + 1)
        )
    )
    return (
        repartition_across_cores(salted_matches, *_TEAM_SEASON_KEY, "lane")
        .withColumn(
            "set", F.explode(F.sequence("lane", F.lit(num_batches - 1), "parts"))
        )
        .groupBy(*_TEAM_SEASON_KEY, "lane", "set")
        .agg(F.sum("points").alias("points"), simulated_points.alias("replayed"))
        .drop("lane")
    )


def _position_stats(simulated_points: Column) -> Column:
    """Count each team's top and bottom finishes and sum its positions, given a team-by-simulation points matrix."""

    @F.arrow_udf("array<struct<tops: bigint, bottoms: bigint, positions: bigint>>")
    def position_stats_batch(league_tables: pa.Array) -> pa.Array:
        team_counts = league_tables.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(team_counts)])
        table_ids = np.repeat(np.arange(len(team_counts)), team_counts)
        starts = offsets[table_ids]
        ends = offsets[table_ids + 1]
        top_counts, bottom_counts, position_sums = np.zeros(
            (3, len(table_ids)), dtype=np.int64
        )
        for points in (
            league_tables.flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, SIMULATIONS_PER_BATCH)
            .T
        ):
            # Pack the table id into the high bits so that one sort orders every league table in the Arrow batch.
            keys = (table_ids << 32) + points
            sorted_keys = np.sort(keys)
            teams_ahead = ends - np.searchsorted(sorted_keys, keys, side="right")
            top_counts += teams_ahead == 0
            bottom_counts += keys == sorted_keys[starts]
            position_sums += teams_ahead + 1
        team_stats = pa.StructArray.from_arrays(
            [top_counts, bottom_counts, position_sums], ["tops", "bottoms", "positions"]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), team_stats)

    return position_stats_batch(simulated_points)
