"""Test builders for payloads, bronze rows and landing files in the feed formats. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.sources.feeds import INPUTS, ODDS, Feed

KICKOFF = "2025-01-10T18:00:00Z"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def club_id(name: str | None) -> int | None:
    return None if name is None else 5_000_000_000 + sum(map(ord, name))


def match(
    match_id, home="Ash", away="Birch", score=(1, 0), at=KICKOFF, status="FINISHED"
) -> dict:
    return {
        "id": match_id,
        "utcDate": at,
        "status": status,
        "homeTeam": {"id": club_id(home), "name": home},
        "awayTeam": {"id": club_id(away), "name": away},
        "score": {"fullTime": {"home": score[0], "away": score[1]}},
    }


def team(name, country="Woodland", tla="ABC") -> dict:
    return {
        "id": club_id(name),
        "name": name,
        "shortName": name,
        "tla": tla,
        "area": {"name": country},
    }


def event(
    event_id,
    home="Ash",
    away="Birch",
    score=(1, 0),
    at=KICKOFF,
    status="FINAL",
    markets=(),
) -> dict:
    return {
        "event_id": event_id,
        "event_date": at,
        "sport_id": 11,
        "schedule": {"season_type": "Regular Season"},
        "score": {
            "event_status": f"STATUS_{status}",
            "score_home": score[0],
            "score_away": score[1],
        },
        "teams": [
            {"team_id": club_id(away), "name": away, "is_home": False, "is_away": True},
            {"team_id": club_id(home), "name": home, "is_home": True, "is_away": False},
        ],
        "markets": list(markets),
    }


def market(market_id, prices: Mapping[str, Mapping], line="") -> dict:
    """Build a market with one line per participant. `prices` maps participant names to prices by sportsbook."""
    participants = [
        {
            "id": club_id(name),
            "name": name,
            "type": "TYPE_RESULT" if name in ("Draw", "Over", "Under") else "TYPE_TEAM",
            "lines": [
                {
                    "id": f"{market_id}-{name}",
                    "value": line,
                    "prices": dict(prices_by_book),
                }
            ],
        }
        for name, prices_by_book in prices.items()
    ]
    return {
        "market_id": market_id,
        "name": f"market {market_id}",
        "participants": participants,
    }


def price(
    price_id, value, updated="2025-01-10T17:00:00Z", closed=KICKOFF, is_main_line=True
) -> dict:
    return {
        "id": price_id,
        "price": value,
        "is_main_line": is_main_line,
        "updated_at": updated,
        "closed_at": closed,
    }


def moneyline(event_id, book, closed=KICKOFF, **prices) -> dict:
    """Build a moneyline market for one sportsbook, with a price for each named participant."""
    quotes = {
        name: {book: price(f"{event_id}-{book}-{name}", value, closed=closed)}
        for name, value in prices.items()
    }
    return market(1, quotes)


def poll_time(poll: int) -> datetime:
    return datetime(2025, 1, 1, 6) + timedelta(days=poll)


def batch_id(poll: int) -> str:
    return f"{poll_time(poll):%Y%m%d_%H%M%S}"


def row(
    payload: dict | str | None, poll: int = 0, competition: str = "PL", **overrides
) -> dict:
    """Build a row for any bronze table. `loaded_at` defaults to one minute after the given poll."""
    return {
        "data": (
            json.dumps(payload, ensure_ascii=False)
            if isinstance(payload, dict)
            else payload
        ),
        "competition": competition,
        "sport": competition,
        "event_date": poll_time(poll).date(),
        "batch_id": batch_id(poll),
        "loaded_at": poll_time(poll) + timedelta(minutes=1),
        **overrides,
    }


def write_tables(folder: Path, **tables: Sequence[dict] | Mapping[str, str]) -> str:
    """Write the inputs as Parquet: bronze tables from `row` records and mapping tables from dictionaries."""
    for name, definition in INPUTS.items():
        fields = [column.split() for column in definition.schema.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = tables.get(name, [])
        if isinstance(rows, Mapping):
            rows = [dict(zip(schema.names, entry)) for entry in rows.items()]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def envelope(feed: Feed, payload: object, poll: int = 0, **overrides) -> str:
    routing = (
        {"sport": "PL", "event_date": str(date(2025, 1, 10))}
        if feed is ODDS
        else {"competition": "PL"}
    )
    fields = {
        **routing,
        "batch_id": batch_id(poll),
        "source": "test",
        feed.payload: payload,
        **overrides,
    }
    return json.dumps(fields, ensure_ascii=False)


def land_file(
    inbox: Path, feed: Feed, lines: Sequence[str], poll: int = 0, delivery: int = 0
) -> str:
    """Write the file for the given poll and delivery number to the inbox and return its `file_path`."""
    stem = f"collector/{feed.prefix}{batch_id(poll)}"
    file = (
        inbox
        / f"{stem}@{poll_time(poll) + timedelta(hours=delivery):%Y%m%d_%H%M%S_%f}.json"
    )
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return f"{stem}.json"
