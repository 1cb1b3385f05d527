"""Entry points for maintaining the name maps. They run on demand, never as part of the regular pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.names import aliases, fixtures
from matchlake.plans.relations import Relations
from matchlake.sources import scratch
from matchlake.sources.feeds import PARTICIPANT_MAP
from matchlake.sources.lake import Source
from matchlake.sources.seeds import read_seed, write_seed

logger = logging.getLogger(__name__)

_TEAM_INPUTS = ("stg_odds_events", "stg_teams", "map_teams")
_PARTICIPANT_INPUTS = ("stg_odds_market_lines", "stg_odds_events", "map_participants")
_BACKFILL_PRICE_COLUMNS = (
    "odds_event_id",
    "market_id",
    "participant_name_raw",
    "participant_type",
    "odds_price",
    "odds_closed_at",
)


def team_mappings_by_fixture(spark: SparkSession, source: Source) -> DataFrame:
    """Propose official names for unmapped teams from fixtures with the same kick-off time and opponent."""
    return fixtures.infer_mappings_from_fixtures(
        *Relations(spark, source).get(
            "named_matches", "odds_events_latest", "map_teams"
        )
    )


def team_mapping_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the team map transitively to expose long chains and cycles."""
    return aliases.compute_transitive_closure(Relations(spark, source)["map_teams"])


def team_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each club's transitively linked aliases across both feeds and both maps."""
    inputs = Relations(spark, source).get(
        "team_versions", "odds_raw", "map_teams", "map_participants"
    )
    return aliases.find_alias_groups(*inputs)
