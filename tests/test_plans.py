"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql import functions as F
from matchlake.operators.joins import lookup_join
from matchlake.operators.prefix_filter import able_to_reach_bar
from matchlake.plans.market.queries import flat_stake_returns, match_vs_odds_strict
from matchlake.plans.quality import drift
from matchlake.plans.quality.queries import odds_coverage_gaps
from matchlake.plans.relations import Relations
from matchlake.plans.results.queries import head_to_head
from matchlake.plans.warehouse import payloads
from matchlake.plans.warehouse.queries import stg_matches
from matchlake.sources.bronze import loaded_since
from matchlake.sources.feeds import ODDS, read_input
from tests.builders import poll_time


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["stg_matches", "stg_teams", "stg_odds_market_lines", "odds_events_latest"]
)
def test_staging_parses_once_and_applies_group_limit_before_shuffle(
    spark, awkward_folder, plan, name
):
    plan_text = plan(Relations(spark, awkward_folder)[name])
    assert plan_text.count("from_json(") == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_text
    )
    assert "Python" not in plan_text


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "query", [match_vs_odds_strict, flat_stake_returns, odds_coverage_gaps]
)
def test_each_staged_relation_is_parsed_once_per_query(
    spark, awkward_folder, plan, configure, query, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = query(spark, awkward_folder)
    df.collect()
    final_plan = plan(df).partition("== Initial Plan ==")[0]
    assert final_plan.count("from_json(") == len(["matches", "events", "prices"])


@pytest.mark.parametrize(
    "name, most",
    [("closing_moneyline", 6), ("closing_quotes", 6), ("evaluated_matches", 20)],
)
def test_joins_reuse_input_partitioning(
    spark, awkward_folder, plan, configure, name, most
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = Relations(spark, awkward_folder)[name]
    df.collect()
    assert plan(df).partition("== Initial Plan ==")[0].count("+- Exchange ") <= most


def test_schema_drift_detection_uses_no_python_udfs(spark, awkward_folder, monkeypatch):
    plans = []
    original_materialize = drift.materialize_measured

    def materialize_spy(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **metrics)

    monkeypatch.setattr(drift, "materialize_measured", materialize_spy)
    drift.detect_schema_drift({ODDS: read_input(spark, awkward_folder, ODDS.table)})
    assert len(plans) == 1 and not re.search("Python|Arrow", plans[0])


def test_only_requested_quote_fields_are_parsed(spark, awkward_folder, plan):
    plan_text = plan(
        payloads.quotes(read_input(spark, awkward_folder, ODDS.table), ["price_id"])
    )
    assert "ReadSchema: struct<data:string>" in plan_text
    assert "updated_at" not in plan_text


def test_joins_respect_broadcast_threshold(spark, awkward_folder, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    plan_text = plan(Relations(spark, awkward_folder)["fct_match_vs_odds"])
    assert "Broadcast" not in plan_text and "Cartesian" not in plan_text


@pytest.mark.parametrize("pairs", [able_to_reach_bar])
def test_names_are_paired_by_equi_joins_only(spark, plan, pairs):
    names_df = spark.createDataFrame([("ash", 0.9)], ["left", "bar"])
    candidates_df = spark.createDataFrame([("elm",)], ["right"])
    assert not re.search("Cartesian|NestedLoop", plan(pairs(names_df, candidates_df)))


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum(F.col("id") * F.col("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_high_water_mark_prunes_bronze_partitions(spark, lake, awkward_folder, plan):
    lake.bronze.import_history(ODDS, read_input(spark, awkward_folder, ODDS.table))
    bronze_df = lake.read_input(ODDS.table)
    plan_text = plan(
        bronze_df.where(loaded_since(bronze_df, poll_time(35), inclusive=False))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*load_month#\d+ >= 2025-02-01", plan_text
    )
    assert "GreaterThanOrEqual(load_date,2025-02-05)" in plan_text


def test_lake_queries_read_silver_instead_of_parsing_bronze(
    spark, lake, awkward_folder, plan
):
    stg_matches(spark, awkward_folder, lake)
    plan_text = plan(head_to_head(spark, lake))
    assert (
        "from_json" not in plan_text and "EqualTo(match_status,FINISHED)" in plan_text
    )
