"""Test ratings against reference calculations, sketches against exact counts, and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations, product

import numpy as np
import pytest
from matchlake.plans.market.queries import (
    approx_price_quantiles,
    approx_sportsbook_coverage,
)
from matchlake.plans.models import queries as models
from matchlake.plans.results.queries import team_elo_ratings, team_strength_ratings
from matchlake.statements import statement
from tests import awkward
from tests.builders import club_id, event, market, match, price, row, team
from tests.comparison import collect_sorted_rows, run_duckdb


def collect_statement_rows(statement_name, folder, *columns):
    return collect_sorted_rows(run_duckdb(statement(statement_name), folder), *columns)


def get_results_by_side(folder):
    """Return the month, team, opponent and score (1, 0.5 or 0) for both sides of every played match."""
    sides = collect_statement_rows(
        "played_sides", folder, "match_at_utc", "team_id", "opponent_id", "points"
    )
    return [
        (kickoff.date().replace(day=1), a, b, {3: 1, 1: 0.5, 0: 0}[points])
        for kickoff, a, b, points in sides
        if a != b
    ]


def get_training_matches(folder, *columns):
    matches = collect_statement_rows("played_matches", folder, "match_at_utc", *columns)
    return [
        values
        for kickoff, *values in matches
        if kickoff.date() < models.DEFAULT_CUTOFF_DATE
    ]


@pytest.fixture(scope="module")
def league_rows():
    """A made-up league whose clubs differ in strength, among the awkward rows."""
    rng = np.random.default_rng(11)
    strengths = dict(zip("ABCDEFGH", np.linspace(-0.5, 0.5, 8)))
    rows = awkward.tables(seed=5)
    for match_id, (home, away) in enumerate(
        rng.permutation(list(permutations(strengths, 2)) * 10).tolist()
    ):
        goals = rng.poisson(
            1.4
            * np.exp(
                [strengths[home] - strengths[away], strengths[away] - strengths[home]]
            )
        ).tolist()
        kickoff = datetime(2024, 10, 1) + timedelta(hours=12 * match_id)
        rows["matches_raw"].append(
            row(match(match_id, home, away, goals, kickoff.isoformat()))
        )
    return rows


@pytest.fixture(params=["made-up league", "sample"])
def season(request, tables, league_rows):
    return (
        request.getfixturevalue("sample_folder")
        if request.param == "sample"
        else tables(**league_rows)
    )


def test_elo_ratings_equal_sequential_monthly_updates(spark, awkward_folder):
    results = get_results_by_side(awkward_folder)
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for month in sorted({result[0] for result in results}):
        residuals = defaultdict(list)
        for _, club, opponent, score in (
            result for result in results if result[0] == month
        ):
            residuals[club].append(
                score - 1 / (1 + 10 ** ((ratings[opponent] - ratings[club]) / 400))
            )
        for club, values in residuals.items():
            ratings[club] += 20 * sum(values)
            expected[club, month, len(values)] = ratings[club]
    actual = collect_sorted_rows(team_elo_ratings(spark, awkward_folder))
    assert len(actual) == len(expected)
    assert {tuple(key): rating for *key, rating in actual} == pytest.approx(
        expected, abs=1e-9
    )


def test_strength_ratings_solve_colley_system(spark, folder):
    results = get_results_by_side(folder)
    club_index = {
        club: n for n, club in enumerate(sorted({result[1] for result in results}))
    }
    matrix = 2 * np.eye(len(club_index))
    constants = np.ones(len(club_index))
    for _, club, opponent, score in results:
        matrix[club_index[club], [club_index[club], club_index[opponent]]] += 1, -1
        constants[club_index[club]] += score - 0.5
    actual = dict(
        collect_sorted_rows(team_strength_ratings(spark, folder), "team_id", "rating")
    )
    assert actual == pytest.approx(
        dict(zip(club_index, np.linalg.solve(matrix, constants))), abs=1e-9
    )


def test_coverage_estimates_approximate_exact_distinct_counts(spark, folder):
    ids_by_group = defaultdict(list)
    quotes = collect_statement_rows(
        "quotes", folder, "sportsbook_id", "event_date", "odds_event_id", "price_id"
    )
    for book, event_date, *ids in quotes:
        for month in (event_date.replace(day=1), None) if book else ():
            ids_by_group[book, month].append(ids)
    actual = collect_sorted_rows(approx_sportsbook_coverage(spark, folder))
    assert {(book, month): count for book, month, count, *_ in actual} == {
        key: len(ids) for key, ids in ids_by_group.items()
    }
    for book, month, _, *estimates in actual:
        exact_counts = [
            len(set(ids) - {None}) for ids in zip(*ids_by_group[book, month])
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    prices = defaultdict(list)
    for market_id, book, value in collect_statement_rows(
        "quotes", folder, "market_id", "sportsbook_id", "odds_price"
    ):
        if market_id and book and value:
            prices[market_id, book].append(value)
    actual = collect_sorted_rows(approx_price_quantiles(spark, folder))
    assert len(actual) == len(prices)
    for market_id, book, count, min_price, *quantiles, max_price in actual:
        values = prices[market_id, book]
        assert (count, min_price, max_price) == (len(values), values[0], values[-1])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank, max_rank = bisect_left(values, value) + 1, bisect_right(
                values, value
            )
            assert (
                min(
                    abs(rank - probability * count)
                    for rank in range(min_rank, max_rank + 1)
                )
                <= count / 100 + 1
            )


def test_outcome_model_has_lower_log_loss_than_base_rates(spark, season):
    outcome_counts = Counter(
        result for result, in get_training_matches(season, "actual_result")
    )
    predictions = collect_sorted_rows(models.match_outcome_model(spark, season))
    loss = baseline_loss = 0.0
    for _, actual, *probabilities, predicted in predictions:
        prob_by_outcome = dict(zip(("HOME_WIN", "AWAY_WIN", "DRAW"), probabilities))
        assert sum(probabilities) == pytest.approx(1) and predicted == max(
            prob_by_outcome, key=prob_by_outcome.get
        )
        loss -= math.log(prob_by_outcome[actual])
        baseline_loss -= math.log(outcome_counts[actual] / outcome_counts.total())
    assert loss < 0.98 * baseline_loss


def test_goal_model_has_lower_deviance_than_mean_baseline(spark, season):
    def poisson_deviance(goals, expected_goals):
        return np.sum(
            goals * np.log(np.maximum(goals, 1) / expected_goals)
            - goals
            + expected_goals
        )

    mean_goals = np.mean(
        get_training_matches(season, "home_score", "away_score"), axis=0
    )
    predictions = collect_sorted_rows(models.team_goal_model(spark, season))
    goals, expected_goals = np.hsplit(np.array(predictions)[:, 1:], 2)
    assert poisson_deviance(goals, expected_goals) < 0.97 * poisson_deviance(
        goals, mean_goals
    )


@pytest.mark.parametrize("model", [models.match_outcome_model, models.team_goal_model])
def test_model_does_not_depend_on_row_order_or_partitioning(
    spark, tables, league_rows, configure, model
):
    expected = collect_sorted_rows(model(spark, tables(**league_rows)))
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_sorted_rows(
            model(
                spark,
                tables(
                    **{**league_rows, "matches_raw": league_rows["matches_raw"][::-1]}
                ),
            )
        )
        == expected
    )


def test_matches_after_cutoff_are_excluded_from_training(spark, tables):
    source = tables(
        matches_raw=[row(match(1, score=(9, 0), at="2025-03-01T00:00:00Z"))]
    )
    assert collect_sorted_rows(models.team_goal_model(spark, source)) == [
        (1, 9, 0, 1.0, 1.0)
    ]
    assert collect_sorted_rows(models.match_outcome_model(spark, source)) == [
        (1, "HOME_WIN", 1 / 3, 1 / 3, 1 / 3, "HOME_WIN")
    ]


def test_title_chances_approximate_exhaustive_enumeration(spark, tables):
    def build_snapshot(home, away, prices):
        quotes = {
            name: {"3": price(home + name, value)}
            for name, value in zip((home, away, "Draw"), prices)
        }
        return row(event(home, home, away, markets=[market(1, quotes)]))

    prices_by_match = {
        ("Ash", "Birch"): (-200, 500, 300),
        ("Birch", "Cedar"): (150, 150, 200),
        ("Cedar", "Ash"): (100, 300, 250),
    }
    events = [
        build_snapshot(*sides, prices) for sides, prices in prices_by_match.items()
    ]
    # Elm vs Ash has no odds, so it keeps its actual result (a draw) in every simulation.
    matches = [
        *(match(match_id, *sides) for match_id, sides in enumerate(prices_by_match)),
        match(9, "Elm", "Ash", (2, 2)),
    ]
    expected = defaultdict(lambda: np.zeros(3))
    for outcomes in product(range(3), repeat=3):
        points, probability = Counter(Ash=1, Elm=1), 1.0
        for (sides, prices), outcome in zip(prices_by_match.items(), outcomes):
            implied_probs = [
                -p / (100 - p) if p < 0 else 100 / (100 + p) for p in prices
            ]
            probability *= implied_probs[outcome] / sum(implied_probs)
            points.update(dict(zip(sides, [(3, 0), (0, 3), (1, 1)][outcome])))
        for club, club_points in points.items():
            position = 1 + sum(
                other_points > club_points for other_points in points.values()
            )
            expected[club_id(club)] += probability * np.array(
                [position == 1, club_points == min(points.values()), position]
            )

    actual = collect_sorted_rows(
        models.season_title_chances(
            spark, tables(matches_raw=[*map(row, matches)], odds_raw=events)
        )
    )
    observed_points = {"Ash": 4, "Birch": 3, "Cedar": 3, "Elm": 1}
    assert {record[:4] for record in actual} == {
        ("PL", 2024, club_id(club), points) for club, points in observed_points.items()
    }
    for _, _, club, _, *estimates in actual:
        assert estimates == pytest.approx(expected[club], abs=0.05)
