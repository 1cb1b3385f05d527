"""Tests for market queries, using one synthetic match day with hand-computed expected results."""

from datetime import datetime
from math import log

import pytest
from pytest import approx

from matchlake.plans.market import queries
from matchlake.plans.quality.queries import odds_coverage_gaps
from matchlake.plans.relations import Relations
from matchlake.plans.warehouse.queries import closing_moneyline
from matchlake.sources.feeds import INPUTS
from tests.builders import (
    club_id,
    event,
    market,
    match,
    moneyline,
    price,
    row,
    write_tables,
)
from tests.comparison import collect_sorted_rows


def approx_rows(*rows):
    return [approx(expected) for expected in rows]


@pytest.fixture(scope="module")
def match_day(spark, tmp_path_factory):
    """Build two priced matches (fair probabilities 50:25:25 and 60:20:20) and one match per coverage gap reason."""
    sportsbook_markets = [
        moneyline("a", "1", Ash=-150, Birch=300, Draw=300),
        moneyline("a", "2", Ash=150, Birch=300, Draw=300),
        moneyline("a", "3", Ash=900, Birch=900, Draw=0),
    ]
    events = [
        event("a", markets=sportsbook_markets),
        event(
            "b",
            "Cedar",
            "Elm",
            markets=[moneyline("b", "1", Cedar=-300, Elm=300, Draw=300)],
        ),
        event("c", "Fir", "Hazel"),
        event(
            "d",
            "Larch",
            "Maple",
            markets=[moneyline("d", "1", closed=None, Larch=100, Maple=300, Draw=300)],
        ),
        event("e", "Oak", "Pine", markets=[moneyline("e", "1", Oak=100, Pine=110)]),
    ]
    league_matches = [
        match(1, "Ash", "Birch", (0, 1)),
        match(2, "Cedar", "Elm", (2, 0)),
        match(3, "Fir", "Hazel"),
        match(4, "Larch", "Maple"),
        match(5, "Oak", "Pine"),
        match(6, "Birch", "Ash"),
    ]
    cup_matches = [match(7, "Ash", "Yew"), {**match(8), "awayTeam": {"id": 1}}]
    folder = write_tables(
        tmp_path_factory.mktemp("match_day"),
        matches_raw=[
            *map(row, league_matches),
            *(row(payload, competition="CL") for payload in cup_matches),
        ],
        odds_raw=[*map(row, events)],
    )
    shared_names = (
        "stg_matches",
        "stg_odds_market_lines",
        "odds_events_latest",
        "closing_quotes",
        "evaluated_matches",
    )
    relations = Relations(spark, folder).sharing(*shared_names)
    return {name: relations[name] for name in (*INPUTS, *shared_names)}


def test_closing_quotes_exclude_sportsbook_with_zero_price(spark, match_day):
    assert collect_sorted_rows(
        queries.sportsbook_closing_quotes(spark, match_day)
    ) == approx_rows(
        ("a", 1, -150, 300, 300, 0.6, 0.25, 0.25, 1.1),
        ("a", 2, 150, 300, 300, 0.4, 0.25, 0.25, 0.9),
        ("b", 1, -300, 300, 300, 0.75, 0.25, 0.25, 1.25),
    )


def test_closing_moneyline_averages_signed_prices_including_zeros(spark, match_day):
    expected = [("a", 300, 500, 200), ("b", -300, 300, 300), ("e", 100, 110, None)]
    assert collect_sorted_rows(closing_moneyline(spark, match_day)) == expected


def test_accuracy_is_measured_on_priced_matches_only(spark, match_day):
    assert collect_sorted_rows(
        queries.market_accuracy(spark, match_day)
    ) == approx_rows(
        ("CL", 2, 0, 0, None, None, None),
        ("PL", 6, 2, 1, 0.5, (0.875 + 0.24) / 2, -(log(0.25) + log(0.6)) / 2),
    )


def test_calibration_assigns_boundary_probability_to_upper_bin(spark, match_day):
    assert collect_sorted_rows(
        queries.odds_calibration(spark, match_day)
    ) == approx_rows(
        ("AWAY_WIN", 2, 2, 1, 0.225, 0.5),
        ("DRAW", 2, 2, 0, 0.225, 0),
        ("HOME_WIN", 5, 1, 0, 0.5, 0),
        ("HOME_WIN", 6, 1, 1, 0.6, 1),
    )


def test_upsets_exclude_wins_by_favourite(spark, match_day):
    assert collect_sorted_rows(queries.biggest_upsets(spark, match_day)) == approx_rows(
        ("PL", 1, 1, "Ash", "Birch", 0, 1, 0.25)
    )


def test_expected_points_exclude_overround(spark, match_day):
    stats_by_team = {
        "Elm": (0, 0.8, 0),
        "Ash": (0, 1.75, 1),
        "Cedar": (3, 2.0, 1),
        "Birch": (3, 1.0, 0),
    }
    expected = sorted(
        ("PL", club_id(name), 1, *stats) for name, stats in stats_by_team.items()
    )
    assert collect_sorted_rows(
        queries.expected_points(spark, match_day)
    ) == approx_rows(*expected)


def test_tied_best_prices_count_for_each_sportsbook(spark, match_day):
    expected = approx_rows((1, 2, 1.175, 1.175, 1, 2), (2, 1, 0.9, 0.9, 1, 3))
    assert (
        collect_sorted_rows(queries.sportsbook_comparison(spark, match_day)) == expected
    )


def test_arbitrage_breaks_ties_by_lowest_sportsbook_id(spark, match_day):
    assert collect_sorted_rows(
        queries.best_price_arbitrage(spark, match_day)
    ) == approx_rows(
        ("a", 2, 150, 2, 300, 1, 300, 1, 0.9, True),
        ("b", 1, -300, 1, 300, 1, 300, 1, 1.25, False),
    )


def test_reports_reason_for_each_odds_coverage_gap(spark, match_day):
    assert collect_sorted_rows(odds_coverage_gaps(spark, match_day)) == [
        (3, "PL", "c", "NO_MONEYLINE"),
        (4, "PL", "d", "NOT_CLOSED"),
        (5, "PL", "e", "SIDE_MISSING"),
        (6, "PL", None, "NO_EVENT"),
        (7, "CL", None, "UNKNOWN_NAME"),
        (8, "CL", None, "NO_TEAM_NAME"),
    ]


def test_form_gap_requires_five_prior_matches(spark, tables):
    scores = [(1, 0), (1, 0), (0, 1), (1, 1), (1, 0), (2, 2)]
    kickoffs = [f"2025-{month:02d}-10T18:00:00Z" for month in range(1, 7)]
    events = [
        event(
            kickoff,
            at=kickoff,
            markets=[moneyline(kickoff, "1", Ash=-300, Birch=300, Draw=300)],
        )
        for kickoff in kickoffs[-2:]
    ]
    matches = [
        match(match_id, score=score, at=kickoff)
        for match_id, (score, kickoff) in enumerate(zip(scores, kickoffs))
    ]
    source = tables(matches_raw=[*map(row, matches)], odds_raw=[*map(row, events)])
    assert collect_sorted_rows(queries.form_vs_market(spark, source)) == approx_rows(
        (10 - 4, 1, 0, 1, 0, 0.6, 0)
    )


def test_price_history_is_ordered_by_update_time_not_load_time(spark, tables):
    def make_ts(hour, minute=0, day=10):
        return datetime(2025, 1, day, hour, minute)

    updates = [
        (make_ts(19), 150),
        (make_ts(17, 30), 100),
        (make_ts(14), 0),
        (make_ts(13), 120),
        (make_ts(12), 120),
        (make_ts(12), 110),
    ]
    snapshots = [
        event(
            "a",
            markets=[
                market(
                    1, {"Ash": {"1": price("p", odds, f"{updated_at.isoformat()}Z")}}
                )
            ],
        )
        for updated_at, odds in [*updates, (make_ts(12, day=9), 100)]
    ]
    source = tables(
        odds_raw=[row(snapshot, poll) for poll, snapshot in enumerate(snapshots)]
    )
    assert collect_sorted_rows(queries.price_history(spark, source)) == [
        ("p", make_ts(12, day=9), make_ts(12), 100, None),
        ("p", make_ts(12), make_ts(17, 30), 120, 100),
        ("p", make_ts(17, 30), make_ts(19), 100, 120),
        ("p", make_ts(19), None, 150, 100),
    ]
    assert collect_sorted_rows(queries.prices_before_kickoff(spark, source)) == [
        ("p", "a", make_ts(18), 1, "Ash", 100, 120, 120, 100)
    ]
