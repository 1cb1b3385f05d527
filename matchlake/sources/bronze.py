"""Append-only bronze tables and their ingestion metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.clock import truncate_to_month
from matchlake.sources import files
from matchlake.sources.feeds import Feed
from matchlake.sources.tables import MergedTable, Table

DELIVERY_KEY = ["file_path", "landed_at"]

# A notification marks a table's loads as committed for load numbers in the range (`after`, `through`].
NOTIFICATION_SCHEMA = "source_table string, after bigint, through bigint"

_DELIVERY_SCHEMA = "file_path string, landed_at timestamp_ntz"
_LEDGER_SCHEMA = f"{_DELIVERY_SCHEMA}, target_table string, lines bigint, bad_lines bigint, loaded boolean, poll string"
_UNLOADED_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, target_table string, fault string, faulty_text string, "
    "data string, competition string, sport string, event_date date, batch_id string"
)


class Bronze:
    """The bronze layer under a root directory. Each table is created on its first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, feed: Feed) -> Table:
        """Return the feed's table, in which each row records its source delivery and load number."""
        return Table(
            self.spark,
            f"{self.root}/{feed.table}",
            _build_row_schema(feed),
            ["load_month"],
        )

    def withdrawn(self, feed: Feed) -> Table:
        """Return the table of rows that rollbacks removed from the feed's table."""
        return Table(
            self.spark, f"{self.root}/withdrawn/{feed.table}", _build_row_schema(feed)
        )

    def notices(self, feed: Feed) -> str:
        """Return the feed's notification directory, which streaming jobs monitor for committed loads."""
        return files.make_folder(self.spark, f"{self.root}/notices/{feed.table}")

    def announce(self, feed: Feed) -> None:
        """Write a notification for any loads committed since the previous notification."""
        directory = self.notices(feed)
        current_version = self.table(feed).version()
        notification_paths = files.glob_paths(self.spark, f"{directory}/[0-9]*")
        last_notified = max(
            (int(path.rpartition("/")[2]) for path in notification_paths), default=0
        )
        if current_version > last_notified:
            files.write_text(
                self.spark,
                f"{directory}/{current_version}",
                f"{feed.table},{last_notified},{current_version}\n",
            )

    def loads(self, feed: Feed, after: int, through: int) -> DataFrame:
        """Read the rows in a notification's load range, even if their commits have since been compacted."""
        load_number = F.col("load_number")
        in_range = load_number.between(after + 1, through) | (
            load_number.isNull() & F.lit(after == 0 < through)
        )
        return self.table(feed).read_after(after).where(in_range).select(*feed.columns)

    @property
    def ledger(self) -> MergedTable:
        """The ingestion ledger: one row per delivery with its line count, invalid line count and load status."""
        return MergedTable(
            self.spark,
            f"{self.root}/deliveries",
            DELIVERY_KEY,
            merge_deliveries,
            _LEDGER_SCHEMA,
        )

    @property
    def unloaded(self) -> Table:
        """Quarantined lines from deliveries that were rejected or blocked by a failure in the same run."""
        return Table(self.spark, f"{self.root}/unloaded_lines", _UNLOADED_SCHEMA)

    def records(self, feed: Feed) -> DataFrame:
        """Read the feed's rows with `record_id` extracted from each payload, for lookups by id."""
        record_id = F.try_variant_get(
            F.try_parse_json("data"), f"$.{feed.record_id}", "string"
        )
        return (
            self.table(feed)
            .read()
            .select("data", record_id.alias("record_id"), *feed.envelope, "loaded_at")
        )

    def append(self, feed: Feed, df: DataFrame, tag: str) -> None:
        """Atomically append `df`, which must contain the feed's columns and the delivery key."""
        loaded_at = F.col("loaded_at")
        date_columns = [
            loaded_at.cast("date").alias("load_date"),
            truncate_to_month(loaded_at).alias("load_month"),
        ]
        table = self.table(feed)
        load_number = F.lit(table.version() + 1).cast("bigint").alias("load_number")
        table.append(
            df.select(*feed.columns, *DELIVERY_KEY, load_number, *date_columns), tag
        )
        self.announce(feed)

    def import_history(self, feed: Feed, df: DataFrame) -> None:
        """Backfill rows loaded by a legacy system. Subsequent calls are no-ops."""
        if self.table(feed).read().where(F.col("file_path").isNull()).isEmpty():
            null_delivery_key = {
                "file_path": F.lit(None).cast("string"),
                "landed_at": F.lit(None).cast("timestamp_ntz"),
            }
            self.append(feed, df.withColumns(null_delivery_key), "history")


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Merge records into one row per delivery, taking the maximum of each non-key column."""
    value_columns = [name for name in deliveries.columns if name not in DELIVERY_KEY]
    return deliveries.groupBy(*DELIVERY_KEY).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def loaded_since(df: DataFrame, watermark: datetime, inclusive: bool) -> Column:
    """Return a predicate for bronze rows loaded after `watermark`, or at or after it if `inclusive`.

    Spark does not push `timestamp_ntz` filters down to Parquet, so the predicate is repeated on
    `load_month` (partition pruning) and `load_date` (file skipping) when `df` has those columns.
    """
    cutoff = F.lit(watermark.isoformat()).cast("timestamp_ntz")
    condition = (
        F.col("loaded_at") >= cutoff if inclusive else F.col("loaded_at") > cutoff
    )
    lower_bounds = {
        "load_date": cutoff.cast("date"),
        "load_month": truncate_to_month(cutoff),
    }
    for name in lower_bounds.keys() & set(df.columns):
        condition &= F.col(name) >= lower_bounds[name]
    return condition


def is_missing_load_time(df: DataFrame) -> Column:
    """Return a predicate for bronze rows with a null load time, using partition pruning where possible."""
    return F.col("load_month" if "load_month" in df.columns else "loaded_at").isNull()


def _build_row_schema(feed: Feed) -> str:
    return f"{feed.schema}, {_DELIVERY_SCHEMA}, load_number bigint, load_date date, load_month date"
