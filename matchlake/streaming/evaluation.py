"""Streaming evaluation of closing odds against results, using the match and odds feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.joins import union_all
from matchlake.operators.keyset import KeySet
from matchlake.plans.market import closing
from matchlake.plans.results.played import played_matches
from matchlake.plans.warehouse import linking, payloads, staging
from matchlake.sources.feeds import MATCHES, ODDS
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import GroupedTable
from matchlake.streaming.live import LiveJob
from matchlake.streaming.matches import parse_matches_with_id
from matchlake.streaming.odds import parse_quotes_with_id


def union_feeds(matches_raw: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Union the two bronze streams so that a single query writes all evaluation tables."""
    streams = {MATCHES: matches_raw, ODDS: odds_raw}
    return union_all(
        df.withColumn("source_table", F.lit(feed.table)) for feed, df in streams.items()
    )


class LiveEvaluation(LiveJob):
    """Evaluates each played match against its nearest event's closing odds, regardless of arrival order.

    A stream-stream join cannot retract a row when a score is corrected or a nearer event arrives.
    Instead, the job keeps matches, events and prices in state tables and re-evaluates the matches
    that each micro-batch may have affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        map_teams: DataFrame,
        map_participants: DataFrame,
    ):
        super().__init__(spark, folder)
        self.map_teams = map_teams
        self.map_participants = map_participants
        self.matches = self.state(
            "matches",
            ["match_id"],
            staging.current_matches,
            "match_at_utc",
            linking.LINK_KEY,
        )
        self.events = self.state(
            "events",
            ["odds_event_id"],
            staging.current_events,
            "event_at_utc",
            linking.EVENT_LINK_KEY_MAP,
        )
        self.prices = self.state(
            "prices",
            ["price_id"],
            staging.current_prices,
            "event_at_utc",
            ["odds_event_id"],
        )
        self.evaluation = GroupedTable(spark, f"{self.folder}/evaluation", ["match_id"])

    def update(self, batch: DataFrame, batch_number: int) -> None:
        matches_raw, odds_raw = (
            batch.where(F.col("source_table") == feed.table) for feed in (MATCHES, ODDS)
        )
        matches = linking.with_link_names(
            staging.current_matches(parse_matches_with_id(matches_raw)), self.map_teams
        )
        affected_ids = self._affected_matches(
            self.matches.upsert(matches),
            self.events.upsert(
                staging.current_events(payloads.event_snapshots(odds_raw))
            ),
            self.prices.upsert(
                staging.market_lines(
                    parse_quotes_with_id(odds_raw), self.map_participants
                )
            ),
        )
        self.evaluation.replace_groups(affected_ids.keys, self._evaluate(affected_ids))
        for table in (self.matches, self.events, self.prices, self.evaluation):
            table.compact_if_due()

    def read(self) -> DataFrame:
        return self.evaluation.read()

    def _affected_matches(
        self, matches: DataFrame, events: DataFrame, prices: DataFrame
    ) -> KeySet:
        """Find affected match IDs by tracing changes from prices to events to team names, in old and new versions."""
        repriced = KeySet.of(prices.select("price_id")).pick(
            self.prices.versions().where(closing.is_closing_price())
        )
        event_ids = KeySet.of(
            events.select("odds_event_id").union(repriced.select("odds_event_id"))
        )
        join_keys = (
            event_ids.pick(self.events.versions())
            .select(*linking.EVENT_LINK_KEY_MAP)
            .toDF(*linking.LINK_KEY)
        )
        related_matches = KeySet.of(join_keys.dropna()).pick(self.matches.versions())
        return KeySet.of(
            matches.select("match_id").union(related_matches.select("match_id"))
        )

    def _evaluate(self, match_ids: KeySet) -> DataFrame:
        matches = materialize(played_matches(self.matches.read_matching(match_ids)))
        join_keys = KeySet.of(
            matches.select(*linking.LINK_KEY).toDF(*linking.EVENT_LINK_KEY_MAP).dropna()
        )
        events = materialize(self.events.read_matching(join_keys))
        quotes = closing.closing_quotes(
            self._closing_prices(KeySet.of(events.select("odds_event_id"))), events
        )
        evaluated = closing.evaluated_matches(
            linking.with_nearest_event(matches, events), quotes
        )
        return evaluated.select(*closing.EVALUATION_COLUMNS)

    def _closing_prices(self, event_ids: KeySet) -> DataFrame:
        """Return the current offer columns for prices that were closing prices of these events in any version.

        Versions are ranked by timestamps and batch ID, carrying offer columns only for closing prices.
        Full rows are merged only for prices whose two latest versions tie on those ordering columns.
        """
        versions = self.prices.versions()
        is_closing = closing.is_closing_price()
        price_ids = KeySet.of(
            event_ids.pick(versions.where(is_closing)).select("price_id")
        )
        order_cols = ["loaded_at", "batch_id", "odds_updated_at"]
        window = Window.partitionBy("price_id").orderBy(
            F.desc_nulls_first(order_cols[0]), *map(F.desc, order_cols[1:])
        )
        is_tied = F.struct(*order_cols).eqNullSafe(
            F.lead(F.struct(*order_cols)).over(window)
        )
        offer = F.when(is_closing, F.struct(*closing.OFFER_COLUMNS)).alias("offer")
        latest = materialize(
            price_ids.pick(versions.select("price_id", *order_cols, offer))
            .select(
                "price_id",
                "offer",
                is_tied.alias("tied"),
                F.row_number().over(window).alias("place"),
            )
            .where(F.col("place") == 1)
        )
        merged = self.prices.read_matching(
            KeySet.of(latest.where("tied").select("price_id"))
        )
        return (
            latest.where("not tied")
            .select("price_id", "offer.*")
            .union(merged.select("price_id", *closing.OFFER_COLUMNS))
        )
