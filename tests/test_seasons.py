"""Test season simulations against brute force on the same random draws. All clubs and probabilities are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.plans.models import seasons
from tests.comparison import collect_sorted_rows

NUM_SIMULATIONS = 2 * seasons.SIMULATIONS_PER_BATCH


@pytest.fixture
def evaluated(spark):
    return spark.range(40).selectExpr(
        "id AS match_id",
        "if(id < 30, 'PL', NULL) AS competition",
        "timestamp_ntz '2025-01-10 18:00' AS match_at_utc",
        "id % 5 AS home_team_id",
        "id % 3 + 5 AS away_team_id",
        "inline(array(struct('Ash', 'Elm', 1, 0))) AS (home_team_name, away_team_name, home_score, away_score)",
        "'HOME_WIN' AS actual_result",
        "true AS has_complete_odds",
        *(
            f"{prob}d AS {side}_implied_prob"
            for side, prob in (("home", 0.5), ("away", 0.25), ("draw", 0.25))
        ),
    )


def test_simulated_standings_equal_brute_force(evaluated, any_group_size):
    simulations_df = evaluated.selectExpr("*", "explode(array(0, 1)) AS set")
    simulations_df = simulations_df.selectExpr(
        "*", f"explode(sequence(1, {seasons.SIMULATIONS_PER_BATCH})) AS replay"
    )
    standings_by_simulation = defaultdict(Counter)
    expected = defaultdict(lambda: np.zeros(3))
    for row in simulations_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(match_id, set, replay), 62) AS part"
    ).collect():
        home_points, away_points = [(3, 0), (3, 0), (1, 1), (0, 3)][row.part]
        standings = standings_by_simulation[row.competition, row.set, row.replay]
        standings.update({row.home_team_id: home_points, row.away_team_id: away_points})
    for (competition, *_), points in standings_by_simulation.items():
        for club, club_points in points.items():
            position = 1 + sum(
                other_points > club_points for other_points in points.values()
            )
            expected[competition, club] += [
                position == 1,
                club_points == min(points.values()),
                position,
            ]
    actual = collect_sorted_rows(
        seasons.simulate_title_chances(evaluated, NUM_SIMULATIONS)
    )
    assert {(record[0], record[2]): record[4:] for record in actual} == {
        key: (*(n / NUM_SIMULATIONS),) for key, n in expected.items()
    }


def test_ranking_avoids_one_row_per_simulation(evaluated):
    plan = (
        seasons.simulate_title_chances(evaluated, NUM_SIMULATIONS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Window" not in plan and "replay#" not in plan
