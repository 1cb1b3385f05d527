"""Synthetic test data for a small league, with frequent edge cases and data quality problems.

Ids, names and timestamps have low cardinality, so ties, duplicates and join fan-outs are common. One club,
one match id and one price id are hot keys, each with about a third of the rows. Payloads are corrupted on purpose.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.builders import event, market, match, poll_time, price, row, team

# Maps each club's name in the match feed to its name in the odds feed.
CLUBS = {
    "Ash FC": "Ash",
    "FC Birch": "Birch Town",
    "Cédar 1899": "Cedar",
    'Club "Elm", 1920': "Elm",
    "Fir United": "Draw",
    "Hazel Rovers": "Hazle Rovers",
    "Larch": " LARCH ",
}
TEAM_MAP = {
    "Ash FC": "Ash",
    "FC Birch": "Birch",
    "Birch": "Birch Town",
    "Birch Town": "Birch Athletic",
    "Cédar 1899": "Cedar",
    'Club "Elm", 1920': "Elm",
    "Elm": "Elm",
    "Fir United": "Draw",
    "Oak": "Pine",
    "Pine": "Oak",
    "Yew": "Oak",
    "": "Willow",
}
PARTICIPANT_MAP = {"Ash Ash": "Ash", "ELM": "Elm"}

# Timestamps near a season boundary and the DST transitions in Warsaw and New York.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 6, 30, 23, 30),
    datetime(2024, 10, 27, 0, 30),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 30, 0, 30),
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "7",
    '{"id": 1',
    '{"id": 1} and more',
    '[{"id": 1}]',
]


def tables(seed: int) -> dict:
    rng = Random(seed)
    fixtures = [_random_fixture(rng) for _ in range(70)]
    matches = [
        _random_match(rng, rng.choice([0, n, n]), fixtures[n])
        for n in range(70)
        for _ in range(3)
    ]
    events = [_random_event(rng, n, fixtures[n]) for n in range(60) for _ in range(3)]
    teams = [
        team(name, tla=rng.choice(["ABC", "XYZ"])) for name in CLUBS for _ in range(6)
    ]
    bronze = {"matches_raw": matches, "teams_raw": teams, "odds_raw": events}
    rows = {
        table: _build_bronze_rows(rng, payloads) for table, payloads in bronze.items()
    }
    rows["matches_raw"].append(row(match(99, "Ash FC", "Cédar 1899")))
    rows["odds_raw"].append(row(event("sides swapped", "Cedar", "Ash")))
    return {**rows, "map_teams": TEAM_MAP, "map_participants": PARTICIPANT_MAP}


def _random_fixture(rng: Random) -> tuple:
    home, away = rng.choices(list(CLUBS), [3, 1, 1, 1, 1, 1, 1], k=2)
    kickoff = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
        hours=rng.choice([0, 0, 1, 24, 48, 100])
    )
    return home, away, (rng.randrange(3), rng.randrange(3)), kickoff


def _format_timestamp(rng: Random, timestamp: datetime) -> str:
    return timestamp.isoformat() + rng.choices(["Z", "+02:00", ".250Z"], [12, 1, 1])[0]


def _random_match(rng: Random, match_index: int, fixture: tuple) -> dict:
    home, away, score, kickoff = fixture
    status = rng.choices(["FINISHED", "IN_PLAY", "TIMED"], [8, 1, 1])[0]
    return match(
        3_000_000_000 + match_index,
        home,
        away,
        score,
        _format_timestamp(rng, kickoff),
        status,
    )


def _random_event(rng: Random, event_index: int, fixture: tuple) -> dict:
    home, away, score, kickoff = CLUBS[fixture[0]], CLUBS[fixture[1]], *fixture[2:]
    kickoff += timedelta(hours=rng.choices([0, -24, 24, 25], [8, 1, 1, 1])[0])

    def build_quotes(market_id: int, names: list[str]) -> dict:
        return {
            rng.choices([name, name.upper(), f"{name} {name}", ""], [20, 1, 1, 1])[0]: {
                book: price(
                    (
                        "hot"
                        if book == "consensus"
                        else f"{event_index % 55}-{market_id}-{position}-{book}"
                    ),
                    rng.choice([-250, -110, -110.5, 100, 150, 150, 320, 0]),
                    _format_timestamp(
                        rng, kickoff - timedelta(hours=rng.choice([-1, 0, 1, 6, 30]))
                    ),
                    rng.choices([_format_timestamp(rng, kickoff), None], [12, 1])[0],
                    rng.random() < 0.95,
                )
                for book in ("3", "19", "consensus")
            }
            for position, name in enumerate(names)
        }

    markets = [
        market(1, build_quotes(1, [home, "Draw", away])),
        market(
            2,
            build_quotes(2, [home, away]),
            rng.choice(["-0.5", "+1.0", "0", "-0.25", "pk"]),
        ),
        market(3, build_quotes(3, ["Over", "Under"]), rng.choice(["2", "2.5", "1e1"])),
    ]
    status = rng.choices(["FINAL", "SCHEDULED"], [4, 1])[0]
    return event(
        f"e{event_index}",
        home,
        away,
        score,
        _format_timestamp(rng, kickoff),
        status,
        markets[: rng.randint(1, 3)],
    )


def _corrupt(rng: Random, value: object) -> object:
    """Return `value` with a few nested values randomly dropped, nulled, stringified or given the wrong type."""
    if rng.random() < 0.015:
        return rng.choice([None, "n/a", str(value) if type(value) is int else 5])
    if isinstance(value, dict):
        return {
            key: _corrupt(rng, child)
            for key, child in value.items()
            if rng.random() > 0.005
        }
    if isinstance(value, list):
        return [_corrupt(rng, child) for child in value]
    return value


def _build_bronze_rows(rng: Random, payloads: list[dict]) -> list[dict]:
    rows = []
    for payload in [
        *({k: _corrupt(rng, v) for k, v in p.items()} for p in payloads),
        *INVALID_PAYLOADS,
    ]:
        poll = rng.randrange(40)
        loaded_at = rng.choices([poll_time(poll), poll_time(45), None], [8, 3, 1])[0]
        rows += [
            row(payload, poll, rng.choice(["PL", "CL", "pl "]), loaded_at=loaded_at)
        ] * rng.choice([1, 1, 1, 2])
    return rows
