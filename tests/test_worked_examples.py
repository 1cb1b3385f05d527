"""Tests for analytics queries, using synthetic matches and prices with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest
from pytest import approx

from matchlake.plans.market import queries as market_queries
from matchlake.plans.models.queries import odds_recalibration
from matchlake.plans.quality import queries as quality
from matchlake.plans.quality.suite import SUITE
from matchlake.plans.results import queries as results
from tests.builders import (
    batch_id,
    club_id,
    event,
    market,
    match,
    moneyline,
    poll_time,
    price,
    row,
)
from tests.comparison import collect_sorted_rows

ASH, BIRCH, CEDAR, ELM = map(club_id, ("Ash", "Birch", "Cedar", "Elm"))


@pytest.fixture
def league(tables):
    matches = [
        match(1, "Ash", "Birch", (2, 0), "2025-01-01T15:00:00Z"),
        match(2, "Cedar", "Elm", (1, 1), "2025-01-01T23:30:00Z"),
        match(3, "Ash", "Cedar", (None, None), "2025-01-05T15:00:00Z", "POSTPONED"),
        match(4, "Birch", "Ash", (0, 1), "2025-01-08T15:00:00Z"),
        match(5, "Ash", "Birch", (3, 3), "2025-07-01T00:00:00Z"),
    ]
    return tables(matches_raw=[row(payload) for payload in matches])


def test_league_standings(spark, league):
    assert set(collect_sorted_rows(results.league_standings(spark, league))) == {
        ("PL", 2024, ASH, 2, 2, 0, 0, 3, 0, 6, 3, 1),
        ("PL", 2024, CEDAR, 1, 0, 1, 0, 1, 1, 1, 1, 2),
        ("PL", 2024, ELM, 1, 0, 1, 0, 1, 1, 1, 0, 2),
        ("PL", 2024, BIRCH, 2, 0, 0, 2, 0, 3, 0, 0, 4),
        ("PL", 2025, ASH, 1, 0, 1, 0, 3, 3, 1, 1, 1),
        ("PL", 2025, BIRCH, 1, 0, 1, 0, 3, 3, 1, 0, 1),
    }


def test_standings_by_local_date_forward_fill_teams_without_a_match(spark, league):
    standings_df = results.standings_by_date(spark, league).where("season = 2024")
    expected_by_day = {
        1: [(ASH, 3, 1), (BIRCH, 0, 2)],
        2: [(ASH, 3, 1), (CEDAR, 1, 2), (ELM, 1, 2), (BIRCH, 0, 4)],
        8: [(ASH, 6, 1), (CEDAR, 1, 2), (ELM, 1, 2), (BIRCH, 0, 4)],
    }
    expected = sorted(
        (date(2025, 1, day), *entry)
        for day, standings in expected_by_day.items()
        for entry in standings
    )
    assert (
        collect_sorted_rows(
            standings_df, "match_date_pl", "team_id", "points", "position"
        )
        == expected
    )


def test_streaks_span_seasons_and_unplayed_matches(spark, league):
    assert set(collect_sorted_rows(results.team_streaks(spark, league))) == {
        (ASH, 3, 2, 3, 0, "DRAW", 1),
        (BIRCH, 3, 0, 1, 2, "DRAW", 1),
        (CEDAR, 1, 0, 1, 0, "DRAW", 1),
        (ELM, 1, 0, 1, 0, "DRAW", 1),
    }


def test_pre_match_form_uses_only_prior_results(spark, league):
    assert collect_sorted_rows(
        results.pre_match_form(spark, league)
        .where(f"team_id = {ASH}")
        .drop("team_id", "competition")
    ) == [
        (1, "HOME", 0, 0, None, None, None),
        (3, "HOME", 1, 3, 2.0, 0.0, datetime(2025, 1, 1, 15)),
        (4, "AWAY", 1, 3, 2.0, 0.0, datetime(2025, 1, 1, 15)),
        (5, "HOME", 2, 6, 1.5, 0.0, datetime(2025, 1, 8, 15)),
    ]


def test_monthly_rollup_averages_matches_not_months(spark, league):
    january = (3, 1, 1, 1, 4, 1.0, approx(2 / 3))
    july = (1, 0, 1, 0, 2, 3.0, 3.0)
    overall = (4, 1, 2, 1, 4, 1.5, 1.25)
    assert collect_sorted_rows(results.competition_month_rollup(spark, league)) == [
        ("competition", "PL", None, *overall),
        ("competition_month", "PL", date(2025, 1, 1), *january),
        ("competition_month", "PL", date(2025, 7, 1), *july),
        ("month", None, date(2025, 1, 1), *january),
        ("month", None, date(2025, 7, 1), *july),
        ("total", None, None, *overall),
    ]


def test_teams_in_equal_form_share_a_rank(spark, league):
    assert set(collect_sorted_rows(results.current_form_ranking(spark, league))) == {
        ("PL", ASH, "WWD", 7, 2.0, datetime(2025, 7, 1), 1),
        ("PL", BIRCH, "LLD", 1, 1.0, datetime(2025, 7, 1), 2),
        ("PL", CEDAR, "D", 1, 1.0, datetime(2025, 1, 1, 23, 30), 2),
        ("PL", ELM, "D", 1, 1.0, datetime(2025, 1, 1, 23, 30), 2),
    }


def test_reverted_state_creates_new_version_regardless_of_load_order(spark, tables):
    polled_scores = [(0, (1, 0)), (1, (1, 0)), (2, (0, 5)), (2, (2, 0)), (3, (1, 0))]
    versions = [
        row(match(1, score=score), poll, loaded_at=poll_time(9 - poll))
        for poll, score in polled_scores
    ]
    history_df = results.match_state_history(
        spark, tables(matches_raw=[*versions, row(match(None))])
    )
    assert collect_sorted_rows(
        history_df,
        "version_no",
        "home_score",
        "from_batch_id",
        "to_batch_id",
        "batches",
    ) == [
        (1, 1, batch_id(0), batch_id(2), 2),
        (2, 2, batch_id(2), batch_id(3), 1),
        (3, 1, batch_id(3), None, 1),
    ]


def test_lines_are_settled_against_final_score(spark, tables):
    lines = [
        (2, "Ash", "-1"),
        (2, "Birch", "+1.5"),
        (2, "Ash", "-0.25"),
        (3, "Over", "2.5"),
        (3, "Under", "2.5"),
    ]
    markets = [
        market(market_id, {name: {"3": price(name + line, 100)}}, line)
        for market_id, name, line in lines
    ]
    settled_df = market_queries.line_settlement(
        spark, tables(odds_raw=[row(event("e", score=(2, 1), markets=markets))])
    )
    assert collect_sorted_rows(
        settled_df, "participant_name", "line", "margin", "settlement"
    ) == [
        ("Ash", -1.0, 0.0, "PUSH"),
        ("Birch", 1.5, 0.5, "WON"),
        ("Over", 2.5, 0.5, "WON"),
        ("Under", 2.5, -0.5, "LOST"),
    ]


def test_flat_stake_returns_default_to_draw_without_favourite(spark, tables):
    source = tables(
        matches_raw=[row(match(1)), row(match(2, "Cedar", "Elm", (0, 0)))],
        odds_raw=[
            row(
                event("a", markets=[moneyline("a", "3", Ash=-200, Birch=500, Draw=300)])
            ),
            row(
                event(
                    "b",
                    "Cedar",
                    "Elm",
                    markets=[moneyline("b", "3", Cedar=150, Elm=150, Draw=250)],
                )
            ),
        ],
    )
    assert collect_sorted_rows(market_queries.flat_stake_returns(spark, source)) == [
        (3, "AWAY", 2, 0, 0.0, 0.0),
        (3, "DRAW", 2, 1, 3.5, 1.75),
        (3, "FAVOURITE", 2, 2, 5.0, 2.5),
        (3, "HOME", 2, 1, 1.5, 0.75),
    ]


def test_line_movement_ignores_updates_after_close(spark, tables):
    def make_snapshot(hour, *values):
        prices = {
            book: price(book, odds, f"2025-01-10T{hour}:00:00Z")
            for book, odds in zip(("3", "19"), values)
        }
        return row(event("e", markets=[market(1, {"Ash": prices})]), poll=hour)

    snapshots = [
        make_snapshot(10, 300, 100),
        make_snapshot(12, 150, 100),
        make_snapshot(18, 100, 150),
        make_snapshot(19, -900, 900),
    ]
    movement_df = market_queries.line_movement(spark, tables(odds_raw=snapshots))
    assert collect_sorted_rows(movement_df) == [
        ("e", "Ash", 2, 3, approx(0.375), approx(0.45), 1, 1)
    ]


def test_recalibration_pools_non_monotonic_bins(spark, tables):
    source = tables(
        matches_raw=[row(match(1, score=(0, 0))), row(match(2, "Cedar", "Elm"))],
        odds_raw=[
            row(
                event("a", markets=[moneyline("a", "3", Ash=100, Birch=300, Draw=300)])
            ),
            row(
                event(
                    "b",
                    "Cedar",
                    "Elm",
                    markets=[moneyline("b", "3", Cedar=400, Elm=-150, Draw=400)],
                )
            ),
        ],
    )
    assert collect_sorted_rows(odds_recalibration(spark, source)) == [
        ("AWAY_WIN", 25, 1, 0, 0.0),
        ("AWAY_WIN", 60, 1, 0, 0.0),
        ("DRAW", 20, 1, 0, 0.0),
        ("DRAW", 25, 1, 1, 1.0),
        ("HOME_WIN", 20, 1, 1, 0.5),
        ("HOME_WIN", 50, 1, 0, 0.5),
    ]


def test_detects_field_drift_at_any_nesting_depth(spark, tables):
    payloads = [
        {
            "id": 1,
            "prices": {"3": {"on": True}, "prices": {"on": None}},
            "tags": [1.5, "x", []],
        },
        {"id": "1", "deep": json.loads("[" * 12 + "7" + "]" * 12)},
        {"id": 2},
        '{"id": 3} and deliberately more',
        "[1]",
    ]
    drift_df = quality.payload_field_drift(
        spark, tables(teams_raw=[row(p, poll) for poll, p in enumerate(payloads)])
    )
    expected = [
        ("id", "number", 2, 0, 2),
        ("id", "string", 1, 1, 1),
        ("prices", "object", 1, 0, 0),
        ("prices.*", "object", 2, 0, 0),
        *(("prices.*.on", json_type, 1, 0, 0) for json_type in ("boolean", "null")),
        ("tags", "array", 1, 0, 0),
        *(
            ("tags[]", json_type, 1, 0, 0)
            for json_type in ("number", "string", "array")
        ),
        *(
            ("deep" + "[]" * depth, "array" if depth < 12 else "number", 1, 1, 1)
            for depth in range(13)
        ),
    ]
    assert collect_sorted_rows(drift_df) == sorted(
        ("teams_raw", *stats, batch_id(first), batch_id(last))
        for *stats, first, last in expected
    )


def test_fractional_id_is_quarantined_only_when_quoted(spark, tables):
    source = tables(
        teams_raw=[row({"id": raw_id}) for raw_id in (12.5, "12", "12.5", "12.0", 1e30)]
    )
    quarantined_rows = collect_sorted_rows(
        quality.null_key_quarantine(spark, source), "data", "reason"
    )
    assert quarantined_rows == [
        (json.dumps({"id": raw_id}), "NO_ID") for raw_id in ("12.0", "12.5", 1e30)
    ]


def test_overdue_results_are_relative_to_latest_poll(spark, tables):
    matches = [
        match(1, at="2025-01-03", status="TIMED"),
        match(2, at="2025-01-08", score=(None, 0)),
        match(3, at="2025-01-03"),
        match(4, at="2025-01-03", status="POSTPONED"),
    ]
    source = tables(
        matches_raw=[
            *map(row, matches),
            row(match(5, at="2025-01-09", status="IN_PLAY"), poll=9),
        ]
    )
    overdue_rows = collect_sorted_rows(
        quality.overdue_results(spark, source),
        "match_id",
        "last_polled_at",
        "days_since_kickoff",
    )
    assert overdue_rows == [(1, poll_time(0), 7), (2, poll_time(0), 2)]


def test_only_unlinked_matches_are_reported_as_swapped(spark, tables):
    events = [
        event("turned", "Birch", "Ash"),
        event("right", "Cedar", "Elm"),
        event("both ways", "Elm", "Cedar"),
    ]
    source = tables(
        matches_raw=[
            row(match(1)),
            row(match(2, "Cedar", "Elm")),
            row(match(3, at="2025-03-01")),
        ],
        odds_raw=[row(snapshot) for snapshot in events],
    )
    assert collect_sorted_rows(
        quality.swapped_fixtures(spark, source), "match_id", "odds_event_id"
    ) == [(1, "turned")]


def test_each_team_form_check_detects_violations(spark):
    rows = [
        (None, "PL", 1, "WIN", 3),
        ("Ash", None, None, "LOST", None),
        ("Ash", "PL", None, None, 0),
    ]
    form_df = spark.createDataFrame(
        rows, ["team", "competition", "match_at_utc", "match_result", "points"]
    )
    [expectations] = [entry for entry in SUITE if entry.relation == "fct_team_form"]
    assert collect_sorted_rows(
        expectations.evaluate(form_df), "column_name", "check_name", "failures"
    ) == [
        ("competition", "not_null", 1),
        ("match_at_utc", "not_null", 2),
        ("match_result", "accepted_values", 1),
        ("match_result", "not_null", 1),
        ("points", "not_null", 1),
        ("team", "not_null", 1),
    ]
