"""Test flattening against a pure-Python traversal, using synthetic payloads with deliberately malformed structure."""

import json
from random import Random

from matchlake.operators.joins import union_all
from matchlake.plans.market.movement import delivered_updates
from matchlake.plans.quality.queries import null_key_quarantine, payload_type_check
from matchlake.plans.warehouse import payloads
from matchlake.sources.feeds import read_input
from tests.builders import event, market, price, row
from tests.comparison import assert_same_rows, collect_sorted_rows

NAMES = ("Ash", "Draw", "Birch")


def corrupt_containers(rng, value):
    """Return `value` with some dicts and lists randomly replaced by values of a different type or shape."""
    if not isinstance(value, dict | list):
        return value
    if rng.random() < 0.06:
        return rng.choice(
            [
                None,
                "",
                "text",
                7,
                True,
                {},
                [],
                [value],
                {"wrapped": value},
                [[1], {"id": 2}],
            ]
        )
    if isinstance(value, list):
        return [corrupt_containers(rng, child) for child in value]
    return {key: corrupt_containers(rng, child) for key, child in value.items()}


def get_typed_child(parent, key, expected_type):
    value = parent.get(key) if isinstance(parent, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def reference_prices(payload):
    return [
        get_typed_child(quote, "price", int)
        for market_data in get_typed_child(payload, "markets", list)
        for participant in get_typed_child(market_data, "participants", list)
        for line in get_typed_child(participant, "lines", list)
        for quote in get_typed_child(line, "prices", dict).values()
    ]


def test_malformed_container_drops_only_its_nested_quotes(spark, tables):
    rng = Random(13)

    def build_snapshot():
        prices = {
            name: {book: price(name + book, rng.randint(100, 900)) for book in "12"}
            for name in NAMES
        }
        return {
            key: corrupt_containers(rng, child)
            for key, child in event("e", markets=[market(1, prices)] * 2).items()
        }

    snapshots = [build_snapshot() for _ in range(3000)]
    source = tables(
        odds_raw=[
            row(payload, batch_id=str(index)) for index, payload in enumerate(snapshots)
        ]
    )
    odds_raw_df = read_input(spark, source, "odds_raw")

    expected = sorted(
        (str(n), value)
        for n, payload in enumerate(snapshots)
        for value in reference_prices(payload)
    )
    assert (
        collect_sorted_rows(
            payloads.quotes(odds_raw_df).fillna(0), "batch_id", "odds_price"
        )
        == expected
    )
    assert ("prices.price", len(expected)) in collect_sorted_rows(
        payload_type_check(spark, source), "field", "checked"
    )

    num_with_teams = sum(
        bool(get_typed_child(payload, "teams", list)) for payload in snapshots
    )
    assert payloads.event_snapshots(odds_raw_df).count() == num_with_teams
    assert (
        null_key_quarantine(spark, source).where("reason = 'NO_TEAMS'").count()
        == len(snapshots) - num_with_teams
    )


def test_shared_parse_returns_same_rows_as_per_reader_parse(spark, tables):
    rng = Random(5)
    edge_case_values = [
        "150",
        "+150",
        "007",
        " 7",
        "2.5",
        2.5,
        1e2,
        2**31,
        2**63,
        "",
        "true",
        True,
        "[]",
        [],
        {},
        None,
    ]

    def corrupt_leaves(value):
        if isinstance(value, dict):
            return {key: corrupt_leaves(child) for key, child in value.items()}
        if isinstance(value, list):
            return [corrupt_leaves(child) for child in value]
        return rng.choice(edge_case_values) if rng.random() < 0.02 else value

    valid_event = event(
        "e", markets=[market(1, {"Ash": {book: price(book, 150) for book in "12"}})]
    )
    event_json = json.dumps(valid_event)
    duplicate_key_json = json.dumps(valid_event | {"teams": 7}).replace(
        '"2": {', '"1": {'
    )
    snapshots = [
        None,
        "",
        "null",
        "[]",
        event_json[:-1],
        event_json + event_json,
        f"{event_json},{event_json}",
        duplicate_key_json,
    ]
    snapshots += [corrupt_leaves(valid_event) for _ in range(2000)]
    snapshots += [
        {key: corrupt_containers(rng, child) for key, child in valid_event.items()}
        for _ in range(500)
    ]
    rows = [
        row(payload, batch_id=str(index)) for index, payload in enumerate(snapshots)
    ]
    rows += [
        row(event_json, batch_id="plain"),
        row(event_json.replace(": 150", ': "150"'), batch_id="quoted"),
    ]
    odds_raw_df = read_input(spark, tables(odds_raw=rows), "odds_raw")

    with payloads.parse_odds(odds_raw_df) as (parsed_df, unparsed_df):
        assert {("plain",), ("quoted",)} <= set(
            collect_sorted_rows(parsed_df.select("batch_id"))
        )
        for reader in (payloads.event_snapshots, payloads.quotes, delivered_updates):
            assert_same_rows(
                union_all([reader(parsed_df), reader(unparsed_df)]), reader(odds_raw_df)
            )
