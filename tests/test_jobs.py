"""Test the jobs that write to the lake: transform, data tests, quarantine, compaction and incremental tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from matchlake.operators.checks import DataQualityError, Expectations, run_expectations
from matchlake.plans.quality import quarantine, suite, types
from matchlake.plans.relations import Relations
from matchlake.plans.warehouse import queries
from matchlake.sources.feeds import FEEDS, MATCHES, ODDS, read_input
from matchlake.sources.tables import Table
from matchlake.statements import statement
from tests.builders import match, poll_time, row, team
from tests.comparison import assert_same_rows, collect_sorted_rows, run_duckdb


def query_rows_with_id(statement_name, id_column, folder):
    return run_duckdb(
        f"SELECT * FROM ({statement(statement_name)}) WHERE {id_column} IS NOT NULL",
        folder,
    )


def filter_loaded_before(bronze_df, poll):
    cutoff = F.lit(poll_time(poll).isoformat()).cast("timestamp_ntz")
    return bronze_df.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < cutoff))


def test_temporary_lake_creates_no_persistent_catalog_objects(spark, tables):
    queries.dim_team(spark, tables(teams_raw=[row(team("Ash"))]))
    assert spark.catalog.getTable("adhoc_gold_dim_team").isTemporary
    assert not spark.catalog.databaseExists("adhoc_gold")


def test_failures_are_counted_per_check_type(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "x"), (1, "x"), (2, None), (None, "y"), (None, "a")],
        ["id", "kind"],
    )
    report = run_expectations(
        [
            (
                Expectations(
                    "things", "id", ["kind"], {"kind": ["a"]}, no_duplicates=True
                ),
                df,
            )
        ]
    )
    assert collect_sorted_rows(
        report.rows, "column_name", "check_name", "failures"
    ) == [
        ("id", "no_duplicates", 2),
        ("id", "not_null", 2),
        ("id", "unique", 1),
        ("kind", "accepted_values", 2),
        ("kind", "not_null", 1),
    ]
    with pytest.raises(DataQualityError):
        report.raise_if_failed()


def test_missing_relation_fails_its_checks_without_aborting_suite(spark, lake):
    report = suite.run_suite(Relations(spark, lake))
    results = collect_sorted_rows(report.rows, "relation", "failures", "passed")
    assert len(results) == 39 and not report.passed
    assert {("map_teams", None, False), ("stg_matches", 0, True)} <= set(results)


@pytest.mark.parametrize(
    "score, passed", [("2", True), (2.5, True), ("2.5", False), ("n/a", False)]
)
def test_type_check_reports_whether_strict_read_would_pass(
    spark, tables, score, passed
):
    bronze_df = read_input(
        spark, tables(matches_raw=[row(match(1, score=(score, 0)))]), MATCHES.table
    )
    assert types.check_types({MATCHES: bronze_df}).passed == passed


def test_quarantine_splits_bronze_and_staging_reads_valid_rows(
    spark, lake, awkward_folder
):
    bronze_by_feed = {
        feed: read_input(spark, awkward_folder, feed.table) for feed in FEEDS
    }
    invalid_df, valid_source = quarantine.quarantine_invalid_rows(bronze_by_feed, lake)
    for feed, df in bronze_by_feed.items():
        feed_invalid_df = invalid_df.where(F.col("source_table") == feed.table).select(
            "data", "batch_id"
        )
        assert_same_rows(
            feed_invalid_df.union(
                spark.table(f"{feed.table}_sound").select(feed_invalid_df.columns)
            ),
            df.select(feed_invalid_df.columns),
        )
    assert queries.stg_matches(spark, valid_source).where("match_id IS NULL").isEmpty()


def test_bronze_compaction_preserves_prices(spark, lake, awkward_folder):
    queries.odds_bronze_compaction(spark, awkward_folder, lake)
    compacted_df = Table(spark, f"{lake.bronze.root}/odds_compacted").read()
    source = {
        "odds_raw": compacted_df,
        "map_participants": read_input(spark, awkward_folder, "map_participants"),
    }
    assert compacted_df.count() < read_input(spark, awkward_folder, ODDS.table).count()
    expected = run_duckdb(statement("stg_odds_market_lines"), awkward_folder)
    assert_same_rows(queries.stg_odds_market_lines(spark, source), expected)
