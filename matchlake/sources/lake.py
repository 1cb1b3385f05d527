"""Storage layout and SQL catalog names for a deployment's tables."""

from __future__ import annotations

import re
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.session import apply_defaults
from matchlake.sources import files, scratch
from matchlake.sources.bronze import Bronze
from matchlake.sources.feeds import FEEDS, INPUTS, Feed
from matchlake.sources.tables import Table

SILVER, GOLD, UTIL = "silver", "gold", "util"
PRODUCTION = "prod"

# Spark replaces a view in two steps, so concurrent replacements of the same view need a lock.
_view_locks: defaultdict[tuple[str, str], threading.Lock] = defaultdict(threading.Lock)


class Lake:
    """The bronze tables under `root` and the layers derived from them for one target environment.

    The `prod` target uses the unprefixed schemas `silver`, `gold` and `util`. Other targets get their
    own folders and schemas, such as `dev_silver`, to isolate experiments from production.
    """

    def __init__(self, spark: SparkSession, root: str, target: str = "dev"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", target):
            raise ValueError(
                f"A target is named with lower-case letters, digits and _, not {target!r}"
            )
        self.spark = apply_defaults(spark)
        self.root = files.qualify_path(spark, root)
        self.target = target
        self.bronze = Bronze(spark, f"{self.root}/bronze")

    @staticmethod
    def temporary(spark: SparkSession) -> Lake:
        """Create an empty lake in scratch space, for results needed only while the application runs."""
        return _TemporaryLake(spark, scratch.new_path(spark, "lake"), "adhoc")

    def schema(self, layer: str) -> str:
        """Return this target's schema name for a layer, which is also its folder name."""
        return layer if self.target == PRODUCTION else f"{self.target}_{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.schema(layer)}/{name}"

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))

    def read_input(self, name: str) -> DataFrame:
        """Read a bronze table or a loaded seed table."""
        entry = INPUTS[name]
        if isinstance(entry, Feed):
            return self.bronze.table(entry).read()
        return self.table(UTIL, name).read()

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, point the view `<schema>.<name>` at it, and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        self._point_view(layer, name, table)
        return table.read()

    @contextmanager
    def edition(self) -> Iterator[PendingPublication]:
        """Stage writes to several tables and publish them only if the whole `with` block succeeds."""
        publication = PendingPublication(self)
        yield publication
        for layer, name, commit in publication.drafts:
            self.table(layer, name).confirm(commit)
        for layer, name, _ in publication.drafts:
            self._point_view(layer, name, self.table(layer, name))

    def attach(self) -> None:
        """Register the lake's tables in the session catalog so they can be queried with SQL.

        Bronze tables become temporary views with `data` as VARIANT, so that `data:homeTeam.name` works.
        """
        for feed in FEEDS:
            self.read_input(feed.table).withColumn(
                "data", F.try_parse_json("data")
            ).createOrReplaceTempView(feed.table)
        for layer in (SILVER, GOLD, UTIL):
            for path in files.glob_paths(self.spark, self.path(layer, "*")):
                if (table := Table(self.spark, path)).exists():
                    self._point_view(layer, path.rpartition("/")[2], table)

    def _point_view(self, layer: str, name: str, table: Table) -> None:
        schema = self.schema(layer)
        folder = table.folder(table.commits()[-1])
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :home",
            {"home": f"{self.root}/{schema}"},
        )
        with _view_locks[schema, name]:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{folder}`"
            )


class PendingPublication:
    """Staged table writes that are not yet visible to readers."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.drafts: list[tuple[str, str, str]] = []
        self._lake = lake

    def publish(self, layer: str, name: str, df: DataFrame, tag: str = "") -> DataFrame:
        """Stage an overwrite of a table and return the staged rows."""
        commit, staged_df = self._lake.table(layer, name).draft(df, tag)
        self.drafts.append((layer, name, commit))
        return staged_df


class _TemporaryLake(Lake):
    """A lake that registers temporary views named `<schema>_<name>`, since its files are deleted on exit."""

    def _point_view(self, layer: str, name: str, table: Table) -> None:
        table.read().createOrReplaceTempView(f"{self.schema(layer)}_{name}")


# A job's input: a lake, a folder with a `<table>.parquet` per input, or DataFrames keyed by table name.
Source = Lake | str | Mapping[str, DataFrame]


def output_lake(spark: SparkSession, source: Source, lake: Lake | None = None) -> Lake:
    """Return the lake to write to: `lake` if given, else `source` if it is a lake, else a temporary one."""
    return lake or (source if isinstance(source, Lake) else Lake.temporary(spark))
