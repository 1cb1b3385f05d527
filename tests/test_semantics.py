"""Tests for error-prone query semantics, using small inputs and explicit expected results."""

import hashlib

import pytest

from matchlake.plans.market import queries as market_queries
from matchlake.plans.warehouse import queries
from tests.builders import event, market, match, poll_time, price, row, team
from tests.comparison import collect_sorted_rows


def moneyline(event_id, home, away, draw, book="3", home_name="Ash"):
    odds_by_name = {home_name: home, "Birch": away, "Draw": draw}
    return market(
        1,
        {
            name: {book: price(f"{event_id}-{book}-{name}", odds)}
            for name, odds in odds_by_name.items()
        },
    )


def test_deduplication_keeps_latest_load_and_treats_null_timestamp_as_latest(
    spark, tables
):
    versions = [
        row(match(1, score=(1, 0)), poll=1),
        row(match(1, score=(0, 0)), poll=0, loaded_at=poll_time(5)),
        row(match(2, score=(3, 3)), poll=0, loaded_at=None),
        row(match(2, score=(4, 4)), poll=9),
    ]
    staged_df = queries.stg_matches(spark, tables(matches_raw=versions))
    assert collect_sorted_rows(staged_df, "match_id", "home_score") == [(1, 0), (2, 3)]


def test_staged_events_keep_max_values_and_latest_events_apply_corrections(
    spark, tables
):
    snapshots = [
        event("e", score=(0, 0), status="SCHEDULED"),
        event("e", score=(3, 0)),
        event("e", score=(2, 0)),
    ]
    source = tables(
        odds_raw=[row(snapshot, poll) for poll, snapshot in enumerate(snapshots)]
    )
    assert collect_sorted_rows(
        queries.stg_odds_events(spark, source), "match_status", "home_goals"
    ) == [("SCHEDULED", 3)]
    assert collect_sorted_rows(
        queries.odds_events_latest(spark, source), "match_status", "home_goals"
    ) == [("FINAL", 2)]


def test_recurring_fixture_fans_out_unless_joined_by_time(spark, tables):
    source = tables(
        matches_raw=[row(match(1, home="Ash FC"))],
        odds_raw=[
            row(event("now")),
            row(event("last year", at="2024-01-10T18:00:00Z")),
        ],
        map_teams={"Ash FC": "Ash Town", "Ash Town": "Ash", "Ash": "Never Reached"},
    )
    assert queries.fct_matches(spark, source).count() == 2
    assert queries.fct_match_vs_odds(spark, source).count() == 4
    assert collect_sorted_rows(
        queries.matches_with_odds_nearest(spark, source), "odds_event_id", "candidates"
    ) == [("now", 1)]


def test_finished_match_with_null_score_is_draw_in_matches_and_loss_in_team_stats(
    spark, tables
):
    source = tables(matches_raw=[row(match(1, away=None, score=(None, None)))])
    assert collect_sorted_rows(queries.fct_matches(spark, source), "result") == [
        ("DRAW",)
    ]
    keys = [
        hashlib.md5(text.encode()).hexdigest()
        for text in ("1-Ash", "1-_dbt_utils_surrogate_key_null_")
    ]
    stats_df = queries.fct_team_match_stats(spark, source)
    assert collect_sorted_rows(stats_df, "team_match_pk", "points", "match_result") == [
        (key, 0, "LOSS") for key in sorted(keys)
    ]


def test_fact_table_averages_prices_and_strict_evaluation_averages_probabilities(
    spark, tables
):
    markets = [moneyline("e", -150, 300, 300), moneyline("e", 150, 300, 300, book="19")]
    source = tables(
        matches_raw=[row(match(1))], odds_raw=[row(event("e", markets=markets))]
    )
    assert collect_sorted_rows(
        queries.fct_match_vs_odds(spark, source), "home_odds", "home_implied_prob"
    ) == [(0.0, None)]
    strict_df = market_queries.match_vs_odds_strict(spark, source)
    assert collect_sorted_rows(strict_df, "home_implied_prob", "market_correct") == [
        (pytest.approx(0.5), True)
    ]


def test_form_covers_last_five_matches(spark, tables):
    scores = [(1, 0), (2, 0), (0, 0), (0, 1), (3, 0), (0, 2)]
    matches = [
        row(match(n, away=f"Club {n}", score=s, at=f"2025-01-0{n + 1}"))
        for n, s in enumerate(scores)
    ]
    form_df = queries.fct_team_form(spark, tables(matches_raw=matches)).where(
        "team = 'Ash'"
    )
    assert collect_sorted_rows(form_df, "match_number_desc", "points_last_5") == [
        (1, 7),
        (2, 10),
        (3, 7),
        (4, 7),
        (5, 6),
        (6, 3),
    ]


def test_conflicting_team_attributes_produce_duplicates_unless_latest_is_selected(
    spark, tables
):
    source = tables(
        teams_raw=[
            row(team("Ash", tla="ASH"), 0, "PL"),
            row(team("Ash", tla="AFC"), 1, "CL"),
        ]
    )
    assert collect_sorted_rows(queries.dim_team(spark, source), "tla") == [
        ("AFC",),
        ("ASH",),
    ]
    assert collect_sorted_rows(
        queries.dim_team_latest(spark, source), "tla", "competitions"
    ) == [("AFC", 2)]
