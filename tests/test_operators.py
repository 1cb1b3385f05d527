"""Test the skew-safe operators against native window functions, native joins and brute force."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlake.functions.clock import hours
from matchlake.operators.graph import connected_components, resolve_chains
from matchlake.operators.joins import fan_out_join
from matchlake.operators.keyset import KeySet
from matchlake.operators.ranking import exact_median, with_rank
from matchlake.operators.sequences import OrderedGroups
from matchlake.operators.skew import MAX_GROUP_ROWS_CONF, get_shuffle_task_count
from matchlake.operators.timeline import with_nearest
from matchlake.operators.voting import weighted_vote
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one of them null), duplicate rows and many small groups."""
    rng = Random(3)
    keys = ["hot"] * 60 + [None] * 31 + [f"cold {n // 2}" for n in range(41)]
    rows = [
        (key, index, rng.choice([None, *range(9)])) for index, key in enumerate(keys)
    ] + [("hot", 200, 4)] * 25
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value int"
    ).cache()


@pytest.mark.parametrize("limit", [2, 20, 1000])
def test_ordered_groups_equal_native_window(skewed, configure, limit):
    def build_window_columns(window):
        return {
            "before": F.lag("value", 2).over(window),
            "ahead": F.sum("value").over(window.rowsBetween(0, 3)),
        }

    configure(MAX_GROUP_ROWS_CONF, limit)
    groups = (
        OrderedGroups.of(skewed, ["key"], [F.desc("place")])
        .numbered("number")
        .running_sum({"total": F.col("value")})
        .running_max({"peak": F.col("value")})
        .where(F.col("value") > 3)
        .nearby(3, build_window_columns)
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = {
        "number": F.count("*"),
        "total": F.sum("value"),
        "peak": F.max("value"),
    }
    expected_df = (
        skewed.withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in running_aggs.items()
            }
        )
        .where(F.col("value") > 3)
        .withColumns(build_window_columns(Window.partitionBy("key").orderBy("number")))
    )
    assert groups.sliced == (limit < 1000)
    assert_same_rows(groups.rows, expected_df)


def test_group_of_duplicate_rows_is_split_into_small_slices(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, 100)
    duplicates_df = spark.range(2000).select(
        F.lit("hot").alias("key"), F.lit(1).alias("place")
    )
    slice_sizes_df = (
        OrderedGroups.of(duplicates_df, ["key"], ["place"])
        .frame.groupBy("_slice")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(slice_sizes_df)) <= 200


def test_rank_equals_native_window(skewed, any_group_size):
    rank = (
        F.rank().over(Window.partitionBy("key").orderBy(F.desc("value"))).cast("bigint")
    )
    assert_same_rows(
        with_rank(skewed, ["key"], ["value"], "rank"), skewed.withColumn("rank", rank)
    )


@pytest.mark.parametrize("column", ["place", "value"])
def test_median_is_exact(skewed, any_group_size, column):
    expected_df = (
        skewed.groupBy("key")
        .agg(F.median(column).alias("median"))
        .dropna(subset=["median"])
    )
    assert_same_rows(exact_median(skewed, ["key"], column, "median"), expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_equals_native_join(spark, skewed, any_group_size, how):
    left_df = spark.createDataFrame(
        list(enumerate(["hot", "hot", "cold 1", "absent", None])), "id int, key string"
    )
    assert_same_rows(
        fan_out_join(left_df, skewed, ["key"], how), left_df.join(skewed, "key", how)
    )


def test_high_fan_out_key_with_small_inputs_is_spread_across_partitions(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    left_df, right_df = (
        spark.range(3000).select(F.lit("derby").alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    by_partition = fan_out_join(left_df, right_df, ["key"], "left").groupBy(
        F.spark_partition_id()
    )
    _, sizes, sums = zip(
        *collect_sorted_rows(
            by_partition.agg(F.count("*"), F.sum(F.col("a") * F.col("b")))
        )
    )
    assert (sum(sizes), sum(sums)) == (3000**2, sum(range(3000)) ** 2)
    assert len(sizes) == get_shuffle_task_count(spark) and max(sizes) < 2 * sum(
        sizes
    ) / len(sizes)


@pytest.mark.parametrize(
    "wanted", [[], [None], ["cold 3", "cold 5", "it's ${odd}\\"], ["hot", None]]
)
def test_key_set_filters_to_matching_rows(spark, skewed, wanted):
    key_set = KeySet.of(spark.createDataFrame([(key,) for key in wanted], "key string"))
    assert collect_sorted_rows(key_set.pick(skewed)) == [
        row for row in collect_sorted_rows(skewed) if row[0] in wanted
    ]


def test_nearest_equals_brute_force(spark):
    def build_df(records, id_column, time_column):
        timestamp = F.lit("1969-12-25").cast("timestamp_ntz") + hours(F.col("hour"))
        df = spark.createDataFrame(records, f"{id_column} int, key string, hour int")
        return df.select(id_column, "key", timestamp.alias(time_column))

    rng = Random(5)
    rows, targets = (
        [
            (
                n,
                rng.choice(["a", "b", "c", None]),
                rng.choice([None, *range(0, 400, 6)]),
            )
            for n in range(size)
        ]
        for size in (200, 60)
    )
    expected = []
    for row_id, key, hour in rows:
        gaps = [
            (abs(hour - h), n)
            for n, k, h in targets
            if key and k == key and None not in (hour, h)
        ]
        candidates = sorted(gap for gap in gaps if gap[0] <= 24)
        expected.append(
            (row_id, candidates[0][1] if candidates else None, len(candidates))
        )
    actual_df = with_nearest(
        build_df(rows, "row", "at"),
        build_df(targets, "target", "on"),
        ["key"],
        "at",
        "on",
        "target",
        timedelta(hours=24),
    )
    assert collect_sorted_rows(actual_df, "row", "target", "candidates") == expected


def test_weighted_vote_equals_brute_force(spark, any_group_size):
    rng = Random(7)
    subjects = {(rng.randrange(40), rng.choice([0, 0, *range(9)])) for _ in range(100)}
    vote_counts = {
        (rng.choice([0, 0, *range(8)]), rng.randrange(15)): rng.randint(1, 3)
        for _ in range(90)
    }
    tallies = {subject: Counter() for subject, _ in subjects}
    for subject, join_key in subjects:
        tallies[subject].update(
            {
                choice: votes
                for (k, choice), votes in vote_counts.items()
                if k == join_key
            }
        )
    expected = [
        (
            subject,
            *min(tally.items(), key=lambda entry: (-entry[1], entry[0])),
            tally.total(),
        )
        for subject, tally in sorted(tallies.items())
        if tally
    ]
    winners_df = weighted_vote(
        spark.createDataFrame(sorted(subjects), "subject int, box int"),
        spark.createDataFrame(
            [(*key, votes) for key, votes in vote_counts.items()],
            "box int, choice int, votes long",
        ),
        ["box"],
    )
    assert collect_sorted_rows(winners_df) == expected


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = {n: n + 1 for n in range(70)}
    cycle_with_tail = {**{n: n + 1 for n in range(100, 120)}, 120: 113}
    edges = [*chain.items(), *cycle_with_tail.items(), (200, 200), (201, 200)]
    assert collect_sorted_rows(
        resolve_chains(spark.createDataFrame(edges, ["node", "successor"]))
    ) == [
        *((n, 70, 70 - n) for n in chain),
        *((n, None, None) for n in cycle_with_tail),
        (200, 200, 0),
        (201, 200, 1),
    ]


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = [(n, n + 1) for n in range(150)]
    star = [(n, 200) for n in range(201, 260)]
    edges = [
        *path,
        *star,
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (400, 400),
        (500, None),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 150, 151),
        (200, 259, 60),
        (300, 302, 3),
    ]
