"""Streaming ingestion from the inbox into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import union_all
from matchlake.sources import landing
from matchlake.sources.bronze import Bronze
from matchlake.sources.ingest import LoadPolicy, load_lines, load_unseen
from matchlake.streaming.live import LiveJob


class LiveIngest(LiveJob):
    """Loads landed files using the same rules and ledger as batch ingestion.

    The checkpoint tracks which files were read, and the ledger tracks which were loaded. Invalid
    files are rejected without stopping the stream.

    Spark's file source never reads a path twice, so it misses files redelivered under the same name.
    These are detected by modification time after every micro-batch and every scheduled run.
    """

    def __init__(self, bronze: Bronze, policy: LoadPolicy = LoadPolicy()):
        super().__init__(bronze.spark, bronze.root)
        self.bronze = bronze
        self.policy = policy
        self._inboxes: set[str] = set()

    def watch(self, inbox: str) -> DataFrame:
        """Return a stream of lines from the files that land under `inbox`."""
        self._inboxes.add(inbox)
        return landing.stream_lines(
            self.spark, inbox, self.policy.feeds, self.policy.max_files
        )

    def update(self, batch: DataFrame, batch_number: int) -> None:
        load_lines(batch, self.bronze, self.policy)
        self._load_sent_again()

    def catch_up(self, stream: DataFrame) -> None:
        query = self.start(stream, availableNow=True)
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            self._load_sent_again()

    def read(self) -> DataFrame:
        """Return bronze load statistics per table, polling run and competition."""
        return union_all(
            self.bronze.table(feed)
            .read()
            .groupBy(
                F.lit(feed.table).alias("target_table"),
                "batch_id",
                F.col(feed.competition).alias("competition"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count("data").alias("payloads"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            for feed in self.policy.feeds
        )

    def _load_sent_again(self) -> None:
        for inbox in self._inboxes:
            load_unseen(inbox, self.bronze, self.policy)
