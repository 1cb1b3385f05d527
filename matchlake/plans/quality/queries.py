"""Entry points for data quality tests and audits.

Failed tests are logged as warnings. Callers that need to handle failures should use the underlying
functions, which return a `Report` with both the pass/fail status and the result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.quality import (
    batches,
    drift,
    quarantine,
    reconciliation,
    suite,
    types,
)
from matchlake.plans.relations import Relations
from matchlake.sources.feeds import FEEDS, Feed
from matchlake.sources.lake import Lake, Source, output_lake


def quality_suite(spark: SparkSession, source: Source) -> DataFrame:
    """Run the 39 data tests on the mapping, silver and gold tables and report failures per test."""
    return suite.run_suite(Relations(spark, source)).rows


def duplicate_matches_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate match ids in the match fact table."""
    return suite.check_duplicate_matches(Relations(spark, source)["fct_matches"]).rows


def null_key_quarantine(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Quarantine bronze rows with missing keys and return them with the reason."""
    return quarantine.quarantine_invalid_rows(
        _read_bronze_tables(spark, source), output_lake(spark, source, lake)
    ).quarantine


def payload_type_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-UTC timestamps and payload values that would fail a strict typed read."""
    return types.check_types(_read_bronze_tables(spark, source)).rows


def payload_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return every payload field path with its JSON types and its first and last batch."""
    return drift.detect_schema_drift(_read_bronze_tables(spark, source))


def bronze_batch_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and records in each batch, including how many were new or arrived late."""
    return batches.audit_batches(_read_bronze_tables(spark, source))


def overdue_results(
    spark: SparkSession, source: Source, lookback_days: int = 1
) -> DataFrame:
    """Return matches whose results were missed by polling and must be refetched."""
    return batches.find_overdue_matches(
        Relations(spark, source).sharing("stg_matches")["stg_matches"], lookback_days
    )


def feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return fixtures that are missing from one feed or have a score or kick-off mismatch."""
    relations = Relations(spark, source).sharing("odds_events_latest", "nearest_links")
    return reconciliation.find_feed_discrepancies(
        *relations.get("nearest_links", "odds_events_latest")
    )


def swapped_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Return unlinked matches that the odds feed lists with the home and away teams swapped."""
    relations = Relations(spark, source).sharing("odds_events_latest", "nearest_links")
    return reconciliation.find_swapped_fixtures(
        *relations.get("nearest_links", "odds_events_latest")
    )


def odds_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return played matches without complete odds, with the reason for each gap."""
    inputs = Relations(spark, source).get(
        "evaluated_matches", "odds_events_latest", "stg_odds_market_lines"
    )
    return reconciliation.diagnose_coverage_gaps(*inputs)


def _read_bronze_tables(spark: SparkSession, source: Source) -> dict[Feed, DataFrame]:
    relations = Relations(spark, source)
    return {feed: relations[feed.table] for feed in FEEDS}
