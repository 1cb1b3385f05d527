import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from matchlake.sources.feeds import FEEDS, MATCHES, ODDS, TEAMS
from matchlake.sources.polls import ingest_poll
from tests.builders import batch_id, envelope, event, land_file, match, team
from tests.comparison import collect_sorted_rows

# Synthetic JSON line, deliberately truncated.
TRUNCATED_JSON = '{"competition": "PL", "match": {"id": 1'


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box+1"


def land_run(inbox, poll, corrupt_feed=None):
    payloads = {MATCHES: match(poll), TEAMS: team("Ash"), ODDS: event(f"e{poll}")}
    for feed, payload in payloads.items():
        land_file(
            inbox,
            feed,
            [envelope(feed, payload, poll), *[TRUNCATED_JSON] * (feed is corrupt_feed)],
            poll,
        )


def count_bronze_rows(bronze):
    return [bronze.table(feed).read().count() for feed in FEEDS]


def get_file_statuses(report, poll):
    status_by_path = dict(collect_sorted_rows(report.rows, "file_path", "status"))
    return [
        status_by_path[f"collector/{feed.prefix}{batch_id(poll)}.json"]
        for feed in FEEDS
    ]


def test_ingest_poll_is_idempotent_per_batch_id(spark, lake):
    event_date = date(2025, 1, 10)
    poll = {
        MATCHES: spark.createDataFrame(
            [(json.dumps(match(1)), "PL")], ["data", "competition"]
        ),
        TEAMS: spark.createDataFrame([], "data string, competition string"),
        ODDS: spark.createDataFrame(
            [(json.dumps(event("e")), "PL", event_date)],
            ["data", "sport", "event_date"],
        ),
    }
    for batch in (batch_id(0), batch_id(0), None):
        assert ingest_poll(poll, lake.bronze, batch).passed
    assert count_bronze_rows(lake.bronze) == [2, 0, 2]
    assert set(
        collect_sorted_rows(
            lake.bronze.records(ODDS), "record_id", "sport", "event_date"
        )
    ) == {("e", "PL", event_date)}
