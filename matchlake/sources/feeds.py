"""Feed and seed definitions, including the schemas of the pipeline's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """A type of landed file and its target bronze table."""

    table: str
    prefix: str
    payload: str
    record_id: str
    routing: tuple[tuple[str, str], ...]

    @property
    def competition(self) -> str:
        """The column that holds the competition code."""
        return self.routing[0][0]

    @property
    def envelope(self) -> list[str]:
        """The envelope metadata fields loaded alongside the payload."""
        return [*(name for name, _ in self.routing), "batch_id"]

    @property
    def columns(self) -> list[str]:
        """The columns common to every bronze table of this feed."""
        return ["data", *self.envelope, "loaded_at"]

    @property
    def schema(self) -> str:
        routing_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.routing
        )
        return f"data string, {routing_ddl}, batch_id string, loaded_at timestamp_ntz"


@dataclass(frozen=True)
class Seed:
    """A manually maintained lookup table that maps one spelling of a name to another."""

    table: str
    source: str
    target: str

    @property
    def schema(self) -> str:
        return f"{self.source} string, {self.target} string"


# Each feed's bronze table, file prefix, payload field, ID field and routing columns.
MATCHES = Feed(
    "matches_raw", "matches_batch_", "match", "id", (("competition", "string"),)
)
TEAMS = Feed("teams_raw", "teams_weekly_", "team", "id", (("competition", "string"),))
ODDS = Feed(
    "odds_raw",
    "odds_batch_",
    "event",
    "event_id",
    (("sport", "string"), ("event_date", "date")),
)

# Listed in load order within a polling run.
FEEDS = (MATCHES, TEAMS, ODDS)

TEAM_MAP = Seed("map_teams", "football_api_name", "odds_api_name")
PARTICIPANT_MAP = Seed(
    "map_participants", "participant_name_raw", "participant_name_clean"
)
SEEDS = (TEAM_MAP, PARTICIPANT_MAP)

INPUTS: dict[str, Feed | Seed] = {entry.table: entry for entry in (*FEEDS, *SEEDS)}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a bronze or seed table from `<folder>/<table>.parquet`."""
    return spark.read.schema(INPUTS[table].schema).parquet(f"{folder}/{table}.parquet")
