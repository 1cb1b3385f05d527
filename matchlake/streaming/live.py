"""Bronze stream readers and the base class for checkpointed streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.joins import union_all
from matchlake.session import apply_defaults
from matchlake.sources import scratch
from matchlake.sources.bronze import NOTIFICATION_SCHEMA, Bronze
from matchlake.sources.feeds import Feed
from matchlake.sources.tables import MergedTable


def read_bronze_stream(
    spark: SparkSession, feed: Feed, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files from a plain folder. `max_files` may split a poll across micro-batches."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(feed.schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(path)
    )


@dataclass(frozen=True)
class BronzeLoads:
    """A stream of committed bronze loads for the given `feeds`.

    It tracks the notifications that bronze writes after each commit rather than the data files, so it
    never reads an incomplete or failed load and never splits a load across micro-batches.
    """

    bronze: Bronze
    feeds: Sequence[Feed]

    def notices(self) -> DataFrame:
        """Return the stream of commit notifications."""
        for feed in self.feeds:
            self.bronze.announce(feed)
        reader = self.bronze.spark.readStream.schema(NOTIFICATION_SCHEMA)
        return union_all(reader.csv(self.bronze.notices(feed)) for feed in self.feeds)

    def rows(self, notifications: DataFrame) -> DataFrame:
        """Read the bronze rows referenced by a micro-batch of notifications, adding their `source_table`."""
        version_ranges = notifications.groupBy("source_table").agg(
            F.struct(F.min("after"), F.max("through"))
        )
        bounds = dict(version_ranges.collect())
        return union_all(
            self.bronze.loads(feed, *bounds.get(feed.table, (0, 0))).withColumn(
                "source_table", F.lit(feed.table)
            )
            for feed in self.feeds
        )


class LiveJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one `folder` on shared storage.

    Spark replays the last micro-batch after a failure, so `update` must be idempotent, even if the
    previous attempt only partially completed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder.rstrip("/")

    def state(
        self,
        name: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        time_col: str,
        lookup_cols: Iterable[str] = (),
        schema: str | None = None,
    ) -> MergedTable:
        """Return a state table indexed for micro-batch lookups by `keys` and any additional `lookup_cols`."""
        return MergedTable(
            self.spark,
            f"{self.folder}/{name}",
            keys,
            merge,
            schema,
            time_col,
            [*keys, *lookup_cols],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that can run inside the streaming query."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_number: int) -> None:
        """Apply one prepared micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def catch_up(self, stream: DataFrame | BronzeLoads) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def start(
        self, stream: DataFrame | BronzeLoads, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query with the given trigger, such as `processingTime="5 minutes"`."""
        uses_notifications = isinstance(stream, BronzeLoads)

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            with scratch.workspace(self.spark, "micro-batch"):
                self.update(
                    self.prepare(stream.rows(batch)) if uses_notifications else batch,
                    batch_number,
                )

        source = stream.notices() if uses_notifications else self.prepare(stream)
        writer = source.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()
