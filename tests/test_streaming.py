"""Check that live tables match their batch results despite out-of-order rows and interrupted micro-batches."""

import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from matchlake.functions.clock import hour_start
from matchlake.plans.market.queries import match_vs_odds_strict
from matchlake.plans.relations import Relations
from matchlake.plans.warehouse import facts
from matchlake.sources.feeds import MATCHES, ODDS, TEAMS, read_input
from matchlake.sources.tables import Table
from matchlake.streaming.evaluation import LiveEvaluation, union_feeds
from matchlake.streaming.ingest import LiveIngest
from matchlake.streaming.jobs import LIVE_TABLES
from matchlake.streaming.live import read_bronze_stream
from matchlake.streaming.odds import LivePriceAlerts
from tests import awkward
from tests.builders import (
    batch_id,
    envelope,
    event,
    land_file,
    market,
    match,
    price,
    row,
    team,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


def compute_batch_result(spark, folder, table_name):
    relations = Relations(spark, folder)
    matches_df = relations["stg_matches"].dropna(subset=["match_id"])
    updated_at = F.col("odds_updated_at")
    updates_df = (
        relations["quotes"]
        .select("price_id", "sportsbook_id", updated_at)
        .dropna()
        .distinct()
    )
    return {
        "fct_matches": lambda: facts.match_facts(matches_df),
        "team_form": lambda: facts.team_form(facts.unpivot_finished_sides(matches_df)),
        "daily_competition": lambda: facts.daily_competition(
            facts.match_facts(matches_df)
        ),
        "odds_events": lambda: relations["stg_odds_events"].dropna(
            subset=["odds_event_id"]
        ),
        "market_lines": lambda: relations["stg_odds_market_lines"].dropna(
            subset=["price_id"]
        ),
        "match_vs_odds": lambda: match_vs_odds_strict(spark, folder),
        "price_activity": lambda: updates_df.groupBy(
            "sportsbook_id", hour_start(updated_at).alias("hour_start")
        ).agg(
            F.count("*").alias("updates"),
            F.min(updated_at).alias("first_update_at"),
            F.max(updated_at).alias("last_update_at"),
        ),
    }[table_name]()


@pytest.fixture
def arrive(spark, tables, tmp_path):
    """Provide a function that appends bronze rows to the feeds' source directories and returns their stream."""

    def append_rows(feeds, **rows_by_table):
        source = tables(**rows_by_table)
        for feed in feeds:
            read_input(spark, source, feed.table).write.mode("append").parquet(
                str(tmp_path / feed.table)
            )
        streams = [
            read_bronze_stream(spark, feed, str(tmp_path / feed.table))
            for feed in feeds
        ]
        return union_feeds(*streams) if len(streams) > 1 else streams[0]

    return append_rows


def interrupt_after_first_write(job, stream, monkeypatch):
    """Run the job and inject a failure immediately after its first write."""
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        job.catch_up(stream)


@pytest.mark.parametrize(
    "name", [name for name in LIVE_TABLES if name != "price_move_alerts"]
)
def test_live_table_matches_batch_result(spark, arrive, tmp_path, monkeypatch, name):
    monkeypatch.setattr("matchlake.sources.tables.COMPACT_AFTER", 1)
    inputs = awkward.tables(seed=2)
    folder = write_tables(tmp_path, **inputs)
    job_class, feeds, seeds = LIVE_TABLES[name]
    shuffled = {
        feed.table: Random(4).sample(inputs[feed.table], len(inputs[feed.table]))
        for feed in feeds
    }
    for batch_slice in (slice(0, 130), slice(110, -10), slice(-10, None)):
        job = job_class(
            spark,
            str(tmp_path / "live"),
            *(read_input(spark, folder, seed.table) for seed in seeds),
        )
        stream = arrive(
            feeds, **{table: rows[batch_slice] for table, rows in shuffled.items()}
        )
        if batch_slice.stop is None:
            interrupt_after_first_write(job, stream, monkeypatch)
        job.catch_up(stream)
    assert_same_rows(job.read(), compute_batch_result(spark, folder, name))


def test_alerts_use_last_accepted_quote_and_are_emitted_exactly_once(
    spark, arrive, tmp_path, monkeypatch
):
    def make_quote(poll, hour, odds):
        prices = {"Ash": {"3": price("p", odds, f"2025-01-10T{hour:02d}:00:00Z")}}
        return row(event("e", markets=[market(1, prices)]), poll)

    initial_quotes = [
        make_quote(0, 1, 100),
        make_quote(0, 1, -200),
        make_quote(0, 2, 105),
    ]
    out_of_order_quotes = [
        make_quote(1, 0, 900),
        make_quote(1, 2, 900),
        make_quote(2, 5, 300),
        make_quote(3, 4, -500),
    ]
    five_point_move_quotes = [make_quote(4, 6, 0), make_quote(4, 7, 400)]
    job = LivePriceAlerts(spark, str(tmp_path / "live"))
    for batch in (initial_quotes, out_of_order_quotes, five_point_move_quotes):
        stream = arrive([ODDS], odds_raw=batch)
        interrupt_after_first_write(job, stream, monkeypatch)
        job.catch_up(stream)
    alerts = collect_sorted_rows(job.read(), "batch_id", "previous_price", "odds_price")
    assert alerts == [(batch_id(2), 105, 300), (batch_id(4), 300, 400)]


def test_alert_and_state_writes_do_not_recompute_window(
    spark, arrive, tmp_path, monkeypatch, any_group_size
):
    def make_quote(hour, odds):
        prices = {"Ash": {"3": price("p", odds, f"2025-01-10T{hour:02d}:00:00Z")}}
        return row(event("e", markets=[market(1, prices)]), hour)

    def spy_append(table, df, tag=""):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_append(table, df, tag)

    job = LivePriceAlerts(spark, str(tmp_path / "live"))
    plans = []
    original_append = type(job.alerts).append
    monkeypatch.setattr(type(job.alerts), "append", spy_append)
    job.catch_up(
        arrive(
            [ODDS],
            odds_raw=[
                make_quote(hour, hour + (100 if hour < 9 else 300))
                for hour in range(20)
            ],
        )
    )
    assert collect_sorted_rows(job.read(), "previous_price", "odds_price") == [
        (108, 309)
    ]
    assert collect_sorted_rows(
        job.last_accepted.versions(), "price_id", "odds_price"
    ) == [("p", 319)]
    assert len(plans) == 2 and not any("Window" in plan for plan in plans)


def test_match_odds_are_retracted_when_price_id_moves_to_another_event(
    spark, arrive, tables, tmp_path
):
    moneyline = market(
        1, {name: {"3": price(name, 150)} for name in ("Ash", "Birch", "Draw")}
    )
    other_event = event(
        "other", "Elm", "Fir", markets=[market(2, {"Elm": {"3": price("Draw", 150)}})]
    )
    mapping_dfs = [
        read_input(spark, tables(), name) for name in ("map_teams", "map_participants")
    ]
    job = LiveEvaluation(spark, str(tmp_path / "live"), *mapping_dfs)
    job.catch_up(
        arrive(
            [MATCHES, ODDS],
            matches_raw=[row(match(1))],
            odds_raw=[row(event("e", markets=[moneyline]))],
        )
    )
    assert collect_sorted_rows(job.read(), "odds_event_id", "sportsbooks") == [("e", 1)]
    job.catch_up(arrive([MATCHES, ODDS], odds_raw=[row(other_event, poll=1)]))
    assert collect_sorted_rows(job.read(), "odds_event_id", "sportsbooks") == [("e", 0)]


def test_evaluation_merges_full_price_rows_only_on_timestamp_ties(
    spark, arrive, tables, tmp_path, monkeypatch
):
    def make_snapshot(poll, **odds_by_name):
        prices = {name: {"3": price(name, odds)} for name, odds in odds_by_name.items()}
        return row(event("e", markets=[market(1, prices)]), poll)

    def spy_read_matching(keys):
        df = original_read_matching(keys)
        merged_ids.extend(collect_sorted_rows(df, "price_id"))
        return df

    mapping_dfs = [
        read_input(spark, tables(), name) for name in ("map_teams", "map_participants")
    ]
    job = LiveEvaluation(spark, str(tmp_path / "live"), *mapping_dfs)
    merged_ids = []
    original_read_matching = job.prices.read_matching
    monkeypatch.setattr(job.prices, "read_matching", spy_read_matching)
    initial_row = make_snapshot(1, Ash=100, Birch=300, Draw=300)
    late_rows = [make_snapshot(1, Ash=150, Birch=100), make_snapshot(0, Draw=900)]
    job.catch_up(
        arrive([MATCHES, ODDS], matches_raw=[row(match(1))], odds_raw=[initial_row])
    )
    job.catch_up(arrive([MATCHES, ODDS], odds_raw=late_rows))
    assert collect_sorted_rows(
        job.read(), "home_implied_prob", "away_implied_prob", "draw_implied_prob"
    ) == [(0.4, 0.25, 0.25)]
    assert merged_ids == [("Ash",), ("Birch",)]


def test_ingest_loads_files_once_and_continues_after_malformed_file(lake, tmp_path):
    landing_dir = tmp_path / "inbox"
    job = LiveIngest(lake.bronze)
    land_file(landing_dir, MATCHES, ["deliberately not JSON"])
    land_file(landing_dir, TEAMS, [envelope(TEAMS, team("Ash")), envelope(TEAMS, None)])
    job.catch_up(job.watch(str(landing_dir)))
    assert collect_sorted_rows(job.read(), "target_table", "row_count", "payloads") == [
        ("teams_raw", 2, 1)
    ]

    land_file(landing_dir, MATCHES, [envelope(MATCHES, match(1))], delivery=1)
    land_file(landing_dir, TEAMS, [envelope(TEAMS, team("Ash"))], delivery=1)
    job.catch_up(job.watch(str(landing_dir)))
    assert collect_sorted_rows(job.read(), "target_table", "row_count", "payloads") == [
        ("matches_raw", 1, 1),
        ("teams_raw", 2, 1),
    ]
    assert collect_sorted_rows(lake.bronze.unloaded.read(), "faulty_text") == [
        ("deliberately not JSON",)
    ]


def test_corrected_file_redelivered_with_same_name_loads_once(lake, tmp_path):
    file = tmp_path / "inbox" / "matches_batch_1.json"
    job = LiveIngest(lake.bronze)
    file.parent.mkdir()
    for minute, line in enumerate(
        [
            "deliberately not JSON",
            envelope(MATCHES, match(1)),
            envelope(MATCHES, match(2)),
        ]
    ):
        file.write_text(line)
        os.utime(file, (0, 1_700_000_000 + 60 * minute))
        job.catch_up(job.watch(str(file.parent)))
    assert collect_sorted_rows(lake.bronze.records(MATCHES), "record_id") == [("1",)]
