"""Data tests for key integrity in the mapping, silver and gold tables."""

from __future__ import annotations

import logging
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import DRAW, LOSS, WIN
from matchlake.operators.checks import (
    Expectations,
    Report,
    build_report,
    combine_check_results,
)
from matchlake.plans.relations import Relations
from matchlake.plans.warehouse.staging import detailed_on_moneyline
from matchlake.sources.feeds import SEEDS
from matchlake.sources.seeds import seed_expectations

logger = logging.getLogger(__name__)

SUITE = (
    *map(seed_expectations, SEEDS),
    Expectations(
        "stg_matches", "match_id", ["match_at_utc", "home_team_name", "away_team_name"]
    ),
    Expectations(
        "stg_odds_events",
        "odds_event_id",
        ["event_at_utc", "home_team_name", "away_team_name"],
    ),
    Expectations("stg_odds_market_lines", "price_id", ["odds_event_id", "market_id"]),
    Expectations("int_matches_with_odds", "match_id"),
    Expectations("fct_matches", "match_id", no_duplicates=True),
    Expectations("fct_match_vs_odds", "match_id"),
    Expectations("fct_team_match_stats", "team_match_pk"),
    Expectations(
        "fct_team_form",
        not_null=["team", "competition", "match_at_utc", "match_result", "points"],
        accepted={"match_result": [WIN, DRAW, LOSS]},
    ),
    Expectations("dim_team", "team_id"),
    Expectations("dim_date", "calendar_date"),
)

_SHARED_RELATIONS = (
    "stg_matches",
    "stg_odds_events",
    "stg_odds_market_lines",
    "int_matches_with_odds",
)
# Columns needed for the price tests and closing odds. The last three are only read for moneyline rows.
_PRICE_COLUMNS = (
    "price_id",
    "odds_event_id",
    "market_id",
    "participant_name",
    "odds_price",
    "odds_closed_at",
)
_READ_ERRORS = (PySparkException, Py4JJavaError, FileNotFoundError)


def run_suite(relations: Relations) -> Report:
    """Run all data tests. An unreadable relation fails its own tests without blocking the others."""
    relations = relations.keeping("stg_odds_market_lines", _PRICE_COLUMNS).trimming(
        "quotes", detailed_on_moneyline
    )

    def evaluate_expectations(expectations: Expectations) -> DataFrame:
        try:
            if expectations.relation in _SHARED_RELATIONS:
                relations.sharing(expectations.relation)
            return expectations.evaluate(relations[expectations.relation])
        except _READ_ERRORS as error:
            logger.error("Cannot test %s: %s", expectations.relation, error)
            return expectations.not_evaluated(relations.spark)

    # Safe to suppress: a relation that fails here fails again during evaluation and is reported there.
    with suppress(*_READ_ERRORS):
        relations.sharing(*_SHARED_RELATIONS)
    return combine_check_results(map(evaluate_expectations, SUITE))


def check_duplicate_matches(match_facts: DataFrame) -> Report:
    """Report duplicate match ids in the match fact table. Any duplicate fails the check."""
    counts = match_facts.groupBy("match_id").agg(F.count("*").alias("row_count"))
    return build_report(
        "match ids that repeat in fct_matches",
        counts.where(F.col("row_count") > 1),
        F.lit(True),
    )
