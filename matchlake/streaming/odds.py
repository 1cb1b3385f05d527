"""Streaming tables built from the stream of odds snapshots."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.clock import hour_start
from matchlake.functions.numbers import round_for_comparison
from matchlake.functions.odds import implied_probability
from matchlake.operators.joins import union_all
from matchlake.operators.keyset import KeySet
from matchlake.operators.latest import top_per_key
from matchlake.operators.sequences import OrderedGroups
from matchlake.operators.skew import get_group_row_limit
from matchlake.plans.market.movement import filter_main_moneyline
from matchlake.plans.warehouse import payloads, staging
from matchlake.session import apply_defaults
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import MergedTable, Table
from matchlake.streaming.live import LiveJob

# Use RocksDB because the state never expires and can outgrow the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of trailing characters stripped from a price id to get its prefix (the `stem` column).
ID_SUFFIX_LENGTH = 4

# Fraction of a micro-batch sampled to estimate skew. Affects only the shuffle strategy, not the result.
SKEW_PROBE = 0.01

# Target quotes per sort task. Spark would size partitions by compressed bytes and exceed the task's memory.
SORTED_ROWS = 250_000


def parse_quotes_with_id(odds_raw: DataFrame) -> DataFrame:
    """Parse quotes and drop rows with a null `price_id`, the upsert key."""
    return payloads.quotes(odds_raw).dropna(subset=["price_id"])


class LiveOddsEvents(LiveJob):
    """One row per odds event, aggregated in Spark's state store to avoid rescanning history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(apply_defaults(spark, ROCKSDB_STATE_CONFIG), folder)
        self.events = MergedTable(
            spark,
            f"{self.folder}/events",
            ["odds_event_id"],
            staging.greatest_event_values,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return staging.greatest_event_values(
            payloads.event_snapshots(stream_df).dropna(subset=["odds_event_id"])
        )

    def update(self, batch_df: DataFrame, batch_number: int) -> None:
        self.events.upsert(batch_df)
        self.events.compact_if_due()

    def read(self) -> DataFrame:
        return self.events.read()


class LiveMarketLines(LiveJob):
    """The current version of every price, upserted by price id.

    Prices are partitioned by id prefix, so their repeated event, market and participant values
    compress well in both shuffle data and output files.
    """

    def __init__(self, spark: SparkSession, folder: str, map_participants: DataFrame):
        super().__init__(spark, folder)
        self.map_participants = map_participants
        self.prices = MergedTable(
            spark,
            f"{self.folder}/prices",
            ["price_id"],
            self._merged,
            compression="zstd",
        )

    def update(self, batch_df: DataFrame, batch_number: int) -> None:
        max_prefix_rows, total_rows = self._stem_sizes(batch_df)
        if max_prefix_rows > get_group_row_limit(self.spark, total_rows):
            # Skewed prefix: accept a larger shuffle in exchange for map-side deduplication.
            current_df = staging.current_prices(parse_quotes_with_id(batch_df))
        else:
            partitioned_df = self._with_stem(batch_df).repartition(
                self._sort_tasks(total_rows), "stem"
            )
            current_df = staging.current_prices(partitioned_df, within=["stem"]).drop(
                "stem"
            )
        self.prices.upsert(
            staging.with_clean_participants(current_df, self.map_participants)
        )
        self.prices.compact_if_due()

    def read(self) -> DataFrame:
        return self.prices.read()

    @staticmethod
    def _with_stem(odds_raw: DataFrame) -> DataFrame:
        return parse_quotes_with_id(odds_raw).withColumn(
            "stem", F.left("price_id", F.length("price_id") - ID_SUFFIX_LENGTH)
        )

    def _stem_sizes(self, odds_raw: DataFrame) -> list[int]:
        """Estimate the largest quote count per id prefix and the total quote count from a sample."""
        prefix_counts_df = (
            self._with_stem(odds_raw.sample(SKEW_PROBE, seed=0)).groupBy("stem").count()
        )
        return [
            int((count or 0) / SKEW_PROBE)
            for count in prefix_counts_df.agg(F.max("count"), F.sum("count")).first()
        ]

    def _sort_tasks(self, rows: int) -> int:
        return max(self.spark.sparkContext.defaultParallelism, rows // SORTED_ROWS + 1)

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        """Return the current prices. There are no hot keys, since each commit holds one version per price."""
        return staging.current_prices(
            versions_df.repartitionByRange(
                self._sort_tasks(versions_df.count()), "price_id"
            )
        )


class LivePriceActivity(LiveJob):
    """Distinct price update counts per sportsbook and hour. Each micro-batch recomputes the affected hours.

    Previously seen updates are stored in a table. A streaming `dropDuplicates` would shuffle every
    duplicate and keep every update in the state store indefinitely.
    """

    HOUR = ("sportsbook_id", "hour_start")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Store `day` because file skipping works on dates but not on timestamp_ntz columns.
        update_keys = [*self.HOUR, "day", "price_id", "odds_updated_at"]
        self.seen = MergedTable(
            spark,
            f"{self.folder}/updates",
            update_keys,
            lambda df: df.distinct(),
            time="day",
        )
        # Hourly counts only increase, so the row with the highest count is the latest.
        get_latest_counts = partial(
            top_per_key, keys=self.HOUR, order=[F.desc("updates")]
        )
        self.hours = MergedTable(
            spark, f"{self.folder}/hours", self.HOUR, get_latest_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updated_at = F.col("odds_updated_at")
        updates_df = payloads.quotes(
            stream_df, ["price_id", "sportsbook_id", "odds_updated_at"]
        ).dropna()
        return updates_df.withColumns(
            {"hour_start": hour_start(updated_at), "day": updated_at.cast("date")}
        )

    def update(self, batch_df: DataFrame, batch_number: int) -> None:
        affected_hours = KeySet.of(
            self.seen.upsert(batch_df.distinct()).select(*self.HOUR, "day")
        )
        self.hours.upsert(
            self.seen.read_matching(affected_hours)
            .groupBy(*self.HOUR)
            .agg(
                F.count("*").alias("updates"),
                F.min("odds_updated_at").alias("first_update_at"),
                F.max("odds_updated_at").alias("last_update_at"),
            )
        )
        self.seen.compact_if_due()
        self.hours.compact_if_due()

    def read(self) -> DataFrame:
        return self.hours.read()


class LivePriceAlerts(LiveJob):
    """Emit an alert when the implied probability of a main moneyline price changes by at least `min_move`.

    Polls must arrive complete and in order. A quote is accepted if its update time is later than that of
    all previous quotes for its price. It is compared with the last accepted quote, kept in a state table.
    """

    QUOTE = ("price_id", "odds_updated_at", "batch_id", "odds_price")

    def __init__(self, spark: SparkSession, folder: str, min_move: float = 0.05):
        super().__init__(spark, folder)
        self.min_move = min_move
        self.alerts = Table(spark, f"{self.folder}/alerts")
        self._newest = partial(
            top_per_key, keys=["price_id"], order=[F.desc("odds_updated_at")]
        )
        schema = "price_id string, odds_updated_at timestamp_ntz, odds_price int"
        self.last_accepted = self.state(
            "last_accepted",
            ["price_id"],
            self._newest,
            "odds_updated_at",
            schema=schema,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quotes = filter_main_moneyline(
            payloads.quotes(stream_df, [*self.QUOTE, "market_id", "is_main_line"])
        )
        # The inline generator blocks predicate pushdown, which would re-parse each field for every filter on it.
        return (
            quotes.select(F.inline(F.array(F.struct(*self.QUOTE))))
            .dropna()
            .where(F.col("odds_price") != 0)
        )

    def update(self, batch_df: DataFrame, batch_number: int) -> None:
        prob_change = implied_probability(F.col("odds_price")) - implied_probability(
            F.col("previous_price")
        )
        meets_threshold = round_for_comparison(F.abs("prob_change")) >= self.min_move
        changes_df = (
            self._accepted(batch_df)
            .withColumn("prob_change", prob_change)
            .withColumn("moved", meets_threshold)
        )
        # Materialize so the quotes are sorted once, keeping only rows needed by the alerts or state table.
        output_df = materialize(changes_df.where(F.col("is_last") | F.col("moved")))
        alerts_df = output_df.where("moved").select(
            *self.QUOTE[:-1], "previous_price", "odds_price", "prob_change"
        )
        # Write alerts first, idempotently. Until the state is updated, a replay produces the same alerts.
        tag = f"batch{batch_number}"
        if tag not in self.alerts.tags():
            self.alerts.append(alerts_df, tag)
        self.last_accepted.upsert(
            output_df.where("is_last").select(
                "price_id", "odds_updated_at", "odds_price"
            )
        )
        self.last_accepted.compact_if_due()
        self.alerts.compact_if_due()

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _accepted(self, quotes: DataFrame) -> DataFrame:
        """Return accepted quotes with `previous_price` and an `is_last` flag for the latest quote per price.

        Quotes from the state table have a null `batch_id` and sort first.
        """

        def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
            previous_price, next_price = (
                offset_fn("odds_price").over(window) for offset_fn in (F.lag, F.lead)
            )
            return {"previous_price": previous_price, "is_last": next_price.isNull()}

        updated_at = F.col("odds_updated_at")
        order = [F.asc_nulls_first("batch_id"), F.desc("odds_price")]
        deduplicate_updates = partial(
            top_per_key, keys=["price_id", "odds_updated_at"], order=order
        )
        candidates_df = deduplicate_updates(quotes)
        if self.last_accepted.exists():
            incoming_df = materialize(candidates_df, self.spark)
            candidates_df = union_all(
                [
                    incoming_df,
                    self.last_accepted.read_matching(
                        KeySet.of(incoming_df.select("price_id"))
                    ),
                ]
            )
        # Add one microsecond to stored quotes so incoming duplicates with the same update time are rejected too.
        effective_at = F.when(
            F.col("batch_id").isNull(), updated_at + F.lit(timedelta(microseconds=1))
        ).otherwise(updated_at)
        return (
            OrderedGroups.of(candidates_df, ["price_id"], ["batch_id", updated_at])
            .running_max({"latest_update": effective_at})
            .where(effective_at == F.col("latest_update"))
            .nearby(1, build_lag_lead_columns)
            .rows.dropna(subset=["batch_id"])
        )
