from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from matchlake.functions import clock, football, leaves, odds
from matchlake.functions.registry import register_sql_functions
from matchlake.operators.parsing import Field, read_fields, with_payload
from tests.comparison import assert_same_rows, collect_sorted_rows


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_sorted_rows(df.select("value", column_fn(F.col("value")))))


def with_timestamp_cast(column_fn):
    return lambda column: column_fn(column.cast("timestamp_ntz"))


def test_as_int_rounds_decimals_and_returns_null_for_non_numeric_or_overflow(spark):
    expected = {
        "12": 12,
        "+7": 7,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "1.0E2": 100,
        "OFF": None,
        "5000000000": None,
    }
    assert apply_to_values(spark, leaves.as_int, expected) == expected


@pytest.mark.parametrize(
    "read, expected",
    [
        (
            leaves.as_int,
            {
                "2.5": 3,
                '"12"': 12,
                '"2.5"': None,
                '"1e1"': None,
                '" 3"': None,
                r'"2\u002e5"': None,
            },
        ),
        (leaves.as_flag, {"true": True, "false": False, '"true"': None, "1": None}),
        (
            leaves.as_text,
            {
                '{"a":1}': None,
                "[]": None,
                "true": None,
                "2.0": "2.0",
                '"2.5"': "2.5",
                '"true"': "true",
            },
        ),
        (
            leaves.as_text,
            {
                r'"{\"a\":\"[\"}"': '{"a":"["}',
                '"a:"': "a:",
                '"\ufdd0e"': "\ufdd0e",
                r'"\u005b"': "[",
            },
        ),
    ],
)
def test_leaf_is_parsed_according_to_its_json_type(spark, read, expected):
    # The second row of each pair has an array where an object is expected, forcing the slower fallback parser.
    rows = [
        (leaf, f'{{"leaf": {leaf},"other":{other}}}')
        for leaf in expected
        for other in ("{}", "[1]")
    ]
    fields = [Field("value", "leaf", read), Field("unread", "other.id")]
    parsed_df = read_fields(
        spark.createDataFrame(rows, ["written", "data"]), fields, ["written"]
    )
    assert set(collect_sorted_rows(parsed_df, "written", "value")) == set(
        expected.items()
    )


def test_as_long_preserves_precision_of_large_ids(spark):
    expected = {
        "9007199254740993": 9007199254740993,
        "9007199254740993.0": 9007199254740993,
    }
    assert apply_to_values(spark, leaves.as_long, expected) == expected


def test_as_time_preserves_wall_clock_time(spark):
    expected = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.250+02:00": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
        "2025-02-30T10:00:00Z": None,
        "2025": None,
        "TBD": None,
    }
    assert apply_to_values(spark, leaves.as_time, expected) == expected


def test_as_time_fast_path_skips_regex_and_agrees_with_it_on_corrupted_input(
    spark, monkeypatch
):
    # Synthetic inputs: a timestamp with each pair of adjacent characters corrupted in turn.
    timestamp = "2025-03-09T02:30:15Z"
    chars = ["", *"09 -+:.TZé\n"]
    rows = [
        (timestamp[:i] + a + b + timestamp[i + 2 :],)
        for i in range(len(timestamp))
        for a in chars
        for b in chars
    ]
    regex_parsed = F.regexp_extract("text", leaves.ISO_TIME, 1).try_cast(
        "timestamp_ntz"
    )
    assert (
        spark.createDataFrame(rows, ["text"])
        .where(~regex_parsed.eqNullSafe(leaves.as_time(F.col("text"))))
        .isEmpty()
    )

    monkeypatch.setattr(leaves, "ISO_TIME", "(never)")
    assert apply_to_values(spark, leaves.as_time, [timestamp]) == {
        timestamp: datetime(2025, 3, 9, 2, 30, 15)
    }


def test_local_time_handles_daylight_saving_time(spark):
    expected = {
        "2024-08-16 23:30": "01:30",
        "2024-10-27 00:30": "02:30",
        "2024-10-27 01:30": "02:30",
        "2025-03-09 01:30": "02:30",
        "2025-03-30 01:00": "03:00",
        None: None,
    }
    assert (
        apply_to_values(
            spark,
            with_timestamp_cast(
                lambda utc: clock.format_hour_minute(clock.to_local_time(utc))
            ),
            expected,
        )
        == expected
    )


def test_late_kickoff_falls_on_the_next_local_day(spark):
    expected = {"2024-08-16 23:30": date(2024, 8, 17)}
    assert (
        apply_to_values(spark, with_timestamp_cast(clock.local_date), expected)
        == expected
    )


def test_batch_ids_are_parsed_as_timestamps(spark):
    expected = {
        "20250309_023000": datetime(2025, 3, 9, 2, 30),
        "20251309_023000": None,
        "manual": None,
    }
    assert apply_to_values(spark, clock.compact_time, expected) == expected


def test_season_starts_on_the_first_of_july(spark):
    expected = {"2025-06-30 23:59": 2024, "2025-07-01 00:00": 2025}
    assert (
        apply_to_values(spark, with_timestamp_cast(football.season), expected)
        == expected
    )


def test_implied_probability(spark):
    expected = {150: 0.4, -300: 0.75, 100: 0.5, -100: 0.5, 0: None, None: None}
    assert apply_to_values(spark, odds.implied_probability, expected, "int") == expected


def test_price_round_trips_through_implied_probability(spark):
    prices = [*range(-900, -100, 7), *range(100, 900, 7)]
    actual = apply_to_values(
        spark,
        lambda price: odds.probability_to_price(odds.implied_probability(price)),
        prices,
        "int",
    )
    assert actual == dict(zip(prices, prices))


@pytest.mark.parametrize("schema", [None, "default"])
def test_sql_functions_match_column_functions(spark, schema):
    register_sql_functions(spark, schema)
    register_sql_functions(spark, schema)
    df = spark.createDataFrame(
        list(product([None, -110, 0, 2, 150], repeat=3)), "a int, b int, c int"
    )
    df = df.withColumn("t", F.lit("2024-10-27 00:30").cast("timestamp_ntz"))
    a, b, c, t = map(F.col, "abct")
    calls = {
        "get_match_result(a, b)": football.match_result(a, b),
        "get_points(a, b)": football.points(a, b),
        "implied_probability(a)": odds.implied_probability(a),
        "market_predicted_result(a, b, c)": odds.favourite(a, b, c),
        "utc_to_pl(t)": clock.to_local_time(t),
    }
    sql_df = df.selectExpr(
        "*", *(f"{schema}.{call}" if schema else call for call in calls)
    )
    assert_same_rows(sql_df, df.select("*", *calls.values()).toDF(*sql_df.columns))


def test_payload_must_be_a_single_well_formed_json_object(spark):
    # Synthetic payloads that are intentionally invalid.
    invalid = [
        "",
        "null",
        "7",
        '[{"id":1}]',
        '{"id":1',
        '{"id":1} x',
        '{"id":1},{"id":2}',
        '{"id":1}]}',
        "{'id':1}",
    ]
    invalid += [
        '{"id":1}],"closed":true} garbage',
        '{"id":1}],"more":[1',
        '{"id":1},{"closed":true}]} garbage',
    ]
    expected = {
        **dict.fromkeys([None, *invalid], False),
        "{}": True,
        ' {"id":1} ': True,
        '{"id":1,"id":2}': True,
    }
    df = with_payload(
        spark.createDataFrame([(text,) for text in expected], "data string"),
        "struct<id: string>",
    )
    assert (
        dict(collect_sorted_rows(df.select("data", F.col("payload").isNotNull())))
        == expected
    )


def test_type_mismatch_does_not_affect_sibling_values(spark):
    df = spark.createDataFrame(
        [('{"one": "x", "many": [5, {"id": 2}], "id": 1}',)], "data string"
    )
    schema = (
        "struct<id: string, one: struct<id: string>, many: array<struct<id: string>>>"
    )
    payload = with_payload(df, schema).first().payload.asDict(recursive=True)
    assert payload == {"id": "1", "one": None, "many": [None, {"id": "2"}]}
