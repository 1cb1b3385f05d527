"""Registry of relations shared across jobs, with their dependencies and target layers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from copy import copy
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.market import closing, movement
from matchlake.plans.results import played
from matchlake.plans.warehouse import dimensions, facts, linking, payloads, staging
from matchlake.session import apply_defaults, configure_scan_parallelism
from matchlake.sources.feeds import INPUTS, read_input
from matchlake.sources.lake import GOLD, SILVER, PendingPublication, Lake, Source
from matchlake.sources.scratch import materialize


@dataclass(frozen=True)
class Relation:
    """A dataset defined by applying `build` to the relations named in `inputs`.

    A relation with a `layer` can be published. Its files are sorted by `sort_by` to enable data
    skipping based on file statistics. `shares` lists dependencies common to several inputs, which
    are materialized once and reused.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    layer: str | None = None
    sort_by: Sequence[str] = ()
    shares: Sequence[str] = ()

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Sort `df` within partitions by `sort_by`, if set."""
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df


# Listed in topological order: every relation comes after its inputs.
RELATIONS = {
    "match_versions": Relation(payloads.match_versions, ["matches_raw"]),
    "team_versions": Relation(payloads.team_versions, ["teams_raw"]),
    "event_snapshots": Relation(payloads.event_snapshots, ["odds_raw"]),
    "quotes": Relation(payloads.quotes, ["odds_raw"]),
    "stg_matches": Relation(staging.current_matches, ["match_versions"], SILVER),
    "stg_teams": Relation(staging.current_teams, ["team_versions"], SILVER),
    "stg_odds_events": Relation(
        staging.greatest_event_values, ["event_snapshots"], SILVER
    ),
    "stg_odds_market_lines": Relation(
        staging.market_lines, ["quotes", "map_participants"], SILVER, ["market_id"]
    ),
    "int_team_mapping": Relation(lambda team_map: team_map, ["map_teams"], SILVER),
    "int_matches_normalized": Relation(
        linking.normalized_matches, ["stg_matches", "int_team_mapping"], SILVER
    ),
    "int_matches_with_odds": Relation(
        linking.matches_with_events,
        ["int_matches_normalized", "int_team_mapping", "stg_odds_events"],
        SILVER,
    ),
    "closing_moneyline": Relation(
        facts.average_closing_odds, ["stg_odds_market_lines", "stg_odds_events"]
    ),
    "fct_matches": Relation(
        facts.match_facts,
        ["int_matches_with_odds"],
        GOLD,
        ["competition", "match_at_pl"],
    ),
    "fct_match_vs_odds": Relation(
        facts.matches_against_odds,
        ["int_matches_with_odds", "closing_moneyline"],
        GOLD,
        shares=["stg_odds_events", "int_matches_with_odds"],
    ),
    "fct_team_match_stats": Relation(
        facts.team_match_stats,
        ["int_matches_with_odds"],
        GOLD,
        ["competition", "match_id"],
    ),
    "fct_team_form": Relation(facts.team_form, ["fct_team_match_stats"], GOLD),
    "fct_daily_competition": Relation(
        facts.daily_competition, ["fct_matches"], GOLD, facts.DAILY_GROUP_KEY
    ),
    "dim_team": Relation(dimensions.distinct_teams, ["stg_teams"], GOLD, ["team_name"]),
    "dim_competition": Relation(
        dimensions.competitions, ["stg_matches"], GOLD, ["competition_code"]
    ),
    "dim_date": Relation(dimensions.calendar, ["stg_matches"], GOLD),
    "played_matches": Relation(played.played_matches, ["stg_matches"]),
    "odds_events_latest": Relation(staging.current_events, ["event_snapshots"], SILVER),
    "named_matches": Relation(
        linking.with_link_names, ["stg_matches", "int_team_mapping"]
    ),
    "nearest_links": Relation(
        linking.with_nearest_event, ["named_matches", "odds_events_latest"]
    ),
    "closing_quotes": Relation(
        closing.closing_quotes, ["stg_odds_market_lines", "odds_events_latest"]
    ),
    "evaluated_matches": Relation(
        closing.evaluated_matches, ["nearest_links", "closing_quotes"]
    ),
    "priced_matches": Relation(closing.priced_matches, ["evaluated_matches"]),
    "delivered_updates": Relation(movement.delivered_updates, ["odds_raw"]),
    "price_updates": Relation(movement.merge_updates, ["delivered_updates"], SILVER),
    "price_periods": Relation(movement.price_periods, ["price_updates"]),
}


def run_concurrently(
    spark: SparkSession,
    names: Sequence[str],
    task: Callable[[str, Sequence[Future]], DataFrame | None],
) -> dict[str, Future]:
    """Run `task` concurrently for each named relation, passing the futures of its upstream relations.

    Tasks inherit the caller's job group and scratch workspace. Blocks until all of them have finished.
    """
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(RELATIONS)) as pool:
        for name in filter(names.__contains__, RELATIONS):
            upstream = [
                futures[ancestor]
                for ancestor in _iter_ancestors(name)
                if ancestor in futures
            ]
            futures[name] = pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(task),
                name,
                upstream,
            )
    return futures


def _iter_ancestors(name: str) -> Iterator[str]:
    for parent in RELATIONS[name].inputs:
        if parent in RELATIONS:
            yield parent
            yield from _iter_ancestors(parent)


class Relations:
    """Resolves a source's inputs and relations by name.

    Relations already published in the source lake are read from it. All others are derived from their
    inputs as part of the caller's query plan.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = configure_scan_parallelism(apply_defaults(spark))
        self._source = source
        self._frames: dict[str, DataFrame] = {}
        self._columns: dict[str, Sequence[str]] = {}
        self._trims: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._get(name, shared=False)

    def get(self, *names: str) -> list[DataFrame]:
        """Return the named relations in the order given."""
        return [self[name] for name in names]

    def keeping(self, name: str, columns: Sequence[str]) -> Relations:
        """Return a copy that prunes relation `name` to `columns` when `sharing` materializes it."""
        clone = copy(self)
        clone._frames, clone._columns = dict(self._frames), {
            **self._columns,
            name: columns,
        }
        return clone

    def trimming(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Relations:
        """Return a copy that applies `transform` to drop unneeded data from `name`, if it has to be derived."""
        clone = copy(self)
        clone._frames, clone._trims = dict(self._frames), {
            **self._trims,
            name: transform,
        }
        return clone

    def sharing(self, *names: str) -> Relations:
        """Materialize the named relations to avoid recomputing them on repeated reads.

        Independent relations are submitted concurrently and share the cluster.
        """

        def materialize_relation(name: str, upstream: Sequence[Future]) -> DataFrame:
            for dependency in upstream:
                dependency.result()
            return self._get(name, shared=True)

        for future in run_concurrently(
            self.spark,
            [name for name in names if name not in self._frames],
            materialize_relation,
        ).values():
            future.result()
        return self

    def derive(self, name: str) -> DataFrame:
        """Build a relation's query plan from its inputs, even if it is already published."""
        relation = RELATIONS[name]
        return relation.build(*self.sharing(*relation.shares).get(*relation.inputs))

    def publish(self, name: str, lake: Lake | PendingPublication) -> DataFrame:
        """Build a relation and write it to `lake`. Subsequent reads use the written table."""
        relation = RELATIONS[name]
        self._frames[name] = lake.publish(
            relation.layer, name, relation.laid_out(self.derive(name))
        )
        return self._frames[name]

    def _get(self, name: str, shared: bool) -> DataFrame:
        if name not in self._frames:
            df = self._stored(name)
            if df is None:
                df = (
                    self._trims[name](self.derive(name))
                    if name in self._trims
                    else self.derive(name)
                )
                if shared:
                    df = materialize(df.select(*self._columns.get(name, df.columns)))
            self._frames[name] = df
        return self._frames[name]

    def _stored(self, name: str) -> DataFrame | None:
        source = self._source
        if isinstance(source, Mapping):
            return source[name] if name in INPUTS else source.get(name)
        if not isinstance(source, Lake):
            return read_input(self.spark, source, name) if name in INPUTS else None
        if name in INPUTS:
            return source.read_input(name)
        layer = RELATIONS[name].layer
        if layer and (table := source.table(layer, name)).exists():
            return table.read()
        return None
