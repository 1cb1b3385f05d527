"""Tests for silver and gold tables, audits and name resolution, using synthetic rows with hand-computed results."""

from datetime import date

import pytest

from matchlake.plans.names import queries as names
from matchlake.plans.quality import queries as quality
from matchlake.plans.warehouse import queries as warehouse
from tests.builders import batch_id, club_id, event, match, poll_time, row, team
from tests.comparison import collect_sorted_rows


@pytest.fixture
def fixtures(tables):
    """Build three matches. The first joins to two events via two hops of a three-hop name mapping chain."""
    return tables(
        matches_raw=[
            row(match(1, "Ash FC", "Birch", (0, 0)), competition="SA"),
            row(match(1, "Ash FC", "Birch", (2, 1)), poll=1),
            row(match(2, "Cedar", None, (0, 0), "2025-01-09T23:30:00Z")),
            row(
                match(3, "Birch", "Ash FC", (None, 1), "2025-01-12T12:00:00Z", "TIMED"),
                competition="pl",
            ),
        ],
        odds_raw=[row(event("a")), row(event("b", at="2024-01-10T18:00:00Z"))],
        map_teams={"Ash FC": "Ash Town", "Ash Town": "Ash", "Ash": "Ashes"},
    )


def test_names_are_mapped_once_for_display_and_twice_for_join_keys(spark, fixtures):
    joined_df = warehouse.int_matches_with_odds(spark, fixtures)
    assert collect_sorted_rows(joined_df, "match_id", "odds_event_id") == [
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, None),
    ]
    normalized_rows = collect_sorted_rows(
        warehouse.int_matches_normalized(spark, fixtures),
        "match_id",
        "home_team_norm",
        "away_team_norm",
    )
    assert normalized_rows == [
        (1, "Ash Town", "Birch"),
        (2, "Cedar", None),
        (3, "Birch", "Ash Town"),
    ]


def test_match_with_two_events_is_counted_twice_on_local_date(spark, fixtures):
    expected = [(date(2025, 1, 10), "PL", 3, 2.0), (date(2025, 1, 12), "pl", 1, None)]
    assert (
        collect_sorted_rows(warehouse.fct_daily_competition(spark, fixtures))
        == expected
    )
    assert collect_sorted_rows(quality.duplicate_matches_check(spark, fixtures)) == [
        (1, 2)
    ]


def test_dimensions_use_latest_record_versions(spark, fixtures):
    assert collect_sorted_rows(warehouse.dim_competition(spark, fixtures)) == [
        ("PL", "Premier League"),
        ("pl", "pl"),
    ]
    assert collect_sorted_rows(warehouse.dim_date(spark, fixtures)) == [
        (date(2025, 1, day),) for day in (10, 11, 12)
    ]


def test_null_score_is_draw_with_zero_points(spark, fixtures):
    expected = [
        (None, 1, 1, "DRAW", 0, 0),
        (0, 0, 1, "DRAW", 1, 1),
        (2, 1, 1, "HOME_WIN", 3, 0),
    ]
    assert (
        collect_sorted_rows(warehouse.scoreline_outcomes(spark, fixtures)) == expected
    )


def test_teams_are_deduplicated_per_competition_with_null_timestamp_as_latest(
    spark, tables
):
    versions = [
        row(team("Ash", tla="OLD"), 0, loaded_at=None),
        row(team("Ash", tla="NEW"), 1),
        row(team("Ash", tla="AAA"), 0, "CL"),
        row(team("Ash", tla="ZZZ"), 0, "CL"),
        row("{}"),
        row(None),
    ]
    staged_rows = collect_sorted_rows(
        warehouse.stg_teams(spark, tables(teams_raw=versions)),
        "competition",
        "team_id",
        "tla",
    )
    assert staged_rows == [
        ("CL", club_id("Ash"), "ZZZ"),
        ("PL", None, None),
        ("PL", club_id("Ash"), "OLD"),
    ]


def test_batch_audit_counts_rows_distinct_records_and_new_records(spark, tables):
    first_batch = [row(match(1)), row(match(1)), row(match(None), loaded_at=None)]
    second_batch = [row(match("1"), 1), row(match(2), 1, loaded_at=poll_time(2))]
    assert collect_sorted_rows(
        quality.bronze_batch_audit(
            spark, tables(matches_raw=first_batch + second_batch)
        )
    ) == [
        ("matches_raw", batch_id(0), 3, 1, 1, 1, 1, 0),
        ("matches_raw", batch_id(1), 2, 0, 2, 1, 2, 1),
    ]


def test_mapping_closure_does_not_resolve_names_that_reach_a_cycle(spark, tables):
    team_map = {"A": "B", "B": "C", "C": "C", "V": "v", "W": "X", "X": "Y", "Y": "X"}
    assert collect_sorted_rows(
        names.team_mapping_closure(spark, tables(map_teams=team_map))
    ) == [
        ("A", "C", 2, False),
        ("B", "C", 1, False),
        ("C", "C", 0, False),
        ("V", "v", 1, False),
        *((name, None, None, True) for name in "WXY"),
    ]


def test_aliases_are_grouped_by_id_within_but_not_across_feeds(spark, tables):
    teams = [
        team("Ash FC"),
        {**team("Ash FC"), "name": "Ash United"},
        {**team("Birch"), "name": "Cedar"},
    ]
    source = tables(
        teams_raw=[*map(row, teams)],
        odds_raw=[row(event("a"))],
        map_teams={"Ash FC": "Ash"},
        map_participants={"ASH": "Ash"},
    )
    ash_aliases = [(name, "ASH", 4) for name in ("ASH", "Ash", "Ash FC", "Ash United")]
    assert collect_sorted_rows(names.team_alias_groups(spark, source)) == [
        *ash_aliases,
        ("Birch", "Birch", 1),
        ("Cedar", "Cedar", 1),
    ]


def test_infers_most_frequent_name_from_fixtures_with_known_opponent(spark, tables):
    home_by_kickoff = {
        f"2025-01-{day}T18:00:00Z": home
        for day, home in ((10, "Yew"), (17, "Ash"), (24, "Yew"))
    }
    source = tables(
        matches_raw=[
            row(match(match_id, home, "Birch FC", at=kickoff))
            for match_id, (kickoff, home) in enumerate(home_by_kickoff.items())
        ],
        odds_raw=[
            row(event(kickoff, "The Archers", "Birch", at=kickoff))
            for kickoff in home_by_kickoff
        ],
        map_teams={"Birch FC": "Birch"},
    )
    assert collect_sorted_rows(names.team_mappings_by_fixture(spark, source)) == [
        ("The Archers", "Yew", 2, 3)
    ]
