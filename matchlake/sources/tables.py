"""Parquet tables with atomic commits.

Each write creates a commit, a new numbered folder that becomes visible only once its `_SUCCESS` marker
exists, so an interrupted write leaves the previous contents intact. A commit appends rows, replaces all
earlier commits, or replaces those from a given number onward. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.operators.joins import lookup_join
from matchlake.operators.keyset import KeySet
from matchlake.sources import files

COMMIT_COLUMN = "commit"
FULL, APPEND, FROM = "full", "append", "from"
TOMBSTONE_COLUMN = "withdrawn"

# Compact the most recent commits once the number of active commits exceeds this threshold.
COMPACT_AFTER = 32

# Rows per Parquet row group, the unit of data skipping for `MergedTable` lookups.
ROW_GROUP_ROWS = 8192


class Table:
    """A table supporting atomic overwrite and append. Given a `schema`, it reads as empty until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        if files.escape_glob(path) != path:
            raise ValueError(
                f"Spark would read the table path {path!r} as a glob pattern"
            )
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)

    def commits(self) -> list[str]:
        """Return the names of the active commits, oldest first."""
        success_markers = files.glob_paths(
            self.spark, f"{self.path}/{COMMIT_COLUMN}=*/_SUCCESS"
        )
        active: list[str] = []
        for name in (
            _parse_commit_name(path.removesuffix("/_SUCCESS"))
            for path in reversed(success_markers)
        ):
            if not active or _parse_commit_number(name) < _parse_first_commit_number(
                active[-1]
            ):
                active.append(name)
        return active[::-1]

    def folder(self, commit: str) -> str:
        """Return the path of a commit's folder."""
        return f"{self.path}/{COMMIT_COLUMN}={commit}"

    def superseded(self) -> list[str]:
        """Return the folders made obsolete by later commits, for a retention policy to expire."""
        active = self.commits()
        older_paths = (
            path
            for path in self._folders()
            if active and _parse_commit_name(path) < active[-1]
        )
        return [path for path in older_paths if _parse_commit_name(path) not in active]

    def exists(self) -> bool:
        return bool(self.commits())

    def version(self) -> int:
        """Return the monotonically increasing table version, or 0 before the first commit."""
        return max(map(_parse_commit_number, self.commits()), default=0)

    def tags(self) -> list[str]:
        """Return the tag of each active commit, oldest first."""
        return [_parse_commit_tag(name) for name in self.commits()]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.commits()).drop(COMMIT_COLUMN)

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows from commits tagged with `tag`."""
        return self._scan(
            [name for name in self.commits() if _parse_commit_tag(name) == tag]
        ).drop(COMMIT_COLUMN)

    def read_after(self, version: int) -> DataFrame:
        """Read the rows from commits newer than `version`."""
        return self._scan(
            [name for name in self.commits() if _parse_commit_number(name) > version]
        ).drop(COMMIT_COLUMN)

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Atomically overwrite the table with `rows`."""
        self._write(rows, FULL, tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Atomically append `rows`."""
        self._write(rows, APPEND, tag)

    def draft(self, rows: DataFrame, tag: str = "") -> tuple[str, DataFrame]:
        """Stage an overwrite that stays invisible until `confirm` is called. Return its commit name and rows."""
        commit = self._write(rows, FULL, tag, marked=False)
        return commit, self._scan([commit]).drop(COMMIT_COLUMN)

    def confirm(self, commit: str) -> None:
        """Publish a staged commit by writing its `_SUCCESS` marker."""
        files.write_text(self.spark, f"{self.folder(commit)}/_SUCCESS", "")

    def delete(self, condition: Column) -> None:
        """Delete the rows matching `condition`, rewriting only from the first affected commit onward."""
        commits = self.commits()
        if (
            first_affected := self._scan(commits)
            .where(condition)
            .agg(F.min(COMMIT_COLUMN))
            .first()[0]
        ):
            affected = commits[commits.index(first_affected) :]
            self._rewrite(
                affected,
                self._scan(affected)
                .drop(COMMIT_COLUMN)
                .where(~condition.eqNullSafe(True)),
            )

    def compact_if_due(self) -> None:
        """Compact the most recent commits into one if there are more than `COMPACT_AFTER`.

        An older commit is included only once the combined size of all later commits reaches its own.
        This keeps write amplification logarithmic as the history grows.
        """
        commits = self.commits()
        if len(commits) > COMPACT_AFTER:
            sizes = [files.size(self.spark, self.folder(name)) for name in commits]
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                -2,
            )
            self._rewrite(commits[start:], self._folded(commits[start:]))

    def _folded(self, commits: Sequence[str]) -> DataFrame:
        """Return the rows of a single compacted commit equivalent to `commits`."""
        return self._scan(commits).drop(COMMIT_COLUMN)

    def _rewrite(self, commits: Sequence[str], rows: DataFrame) -> None:
        self._write(
            rows,
            f"{FROM}{_parse_first_commit_number(commits[0])}",
            _parse_commit_tag(commits[-1]),
        )

    def _folders(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.path}/{COMMIT_COLUMN}=*")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _write(self, rows: DataFrame, mode: str, tag: str, marked: bool = True) -> str:
        version = 1 + max(
            (
                _parse_commit_number(_parse_commit_name(path))
                for path in self._folders()
            ),
            default=0,
        )
        name = f"{version:08d}-{mode}-{tag}" if tag else f"{version:08d}-{mode}"
        writer = self._writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", marked
        )
        writer.parquet(self.folder(name), partitionBy=self._partition_by or None)
        self._schema = rows.schema
        return name

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return (
                self.spark.createDataFrame([], self._schema)
                .limit(0)
                .withColumn(COMMIT_COLUMN, F.lit(""))
            )
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        rows = reader.parquet(*map(self.folder, commits))
        # Partition discovery cannot infer the commit column when the commits contain no data files.
        return (
            rows
            if COMMIT_COLUMN in rows.columns
            else rows.withColumn(COMMIT_COLUMN, F.lit(""))
        )


class MergedTable(Table):
    """A merge-on-read table that supports upserts by key.

    An upsert only appends new row versions, so its cost scales with the change rather than the table.
    Readers apply `merge`, which reduces any set of versions to the current rows. If `merge` is insensitive
    to order and duplicates, upserts are order-independent and idempotent.

    Records that change together are close in time regardless of their IDs, so files are sorted by the
    `time` column. Bloom filters on the `indexed` columns let `KeySet` lookups skip unrelated row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        time: str | None = None,
        indexed: Sequence[str] = (),
        compression: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._merge = merge
        self._time = time
        self._indexed = indexed
        self._options = {"compression": compression} if compression else {}

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Upsert `rows`, which must already be deduplicated with `merge`, and return them as stored."""
        self.append(rows, tag)
        return self._scan(self.commits()[-1:]).drop(COMMIT_COLUMN)

    def read(self) -> DataFrame:
        commits = self.commits()
        versions = self._scan(commits).drop(COMMIT_COLUMN)
        return self._merge(versions) if len(commits) > 1 else versions

    def versions(self) -> DataFrame:
        """Read all row versions not yet removed by compaction, including superseded ones."""
        return super().read()

    def read_matching(self, key_set: KeySet) -> DataFrame:
        """Read the current rows matching `key_set`, which may use any columns. Only their versions are merged."""
        versions = self.versions()
        if set(key_set.keys.columns) <= set(self.keys):
            return self._merge(key_set.pick(versions))
        candidate_keys = KeySet.of(key_set.pick(versions).select(*self.keys))
        return key_set.pick(self._merge(candidate_keys.pick(versions)))

    def _folded(self, commits: Sequence[str]) -> DataFrame:
        return self._merge(super()._folded(commits))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self._time:
            return rows.write.options(**self._options)
        writer = rows.sortWithinPartitions(self._time).write.option(
            "parquet.block.row.count.limit", ROW_GROUP_ROWS
        )
        for column in self._indexed:
            # Keep fpp low: a lookup probes thousands of keys, and one false positive reads the whole row group.
            for setting, value in {
                "enabled": True,
                "expected.ndv": ROW_GROUP_ROWS,
                "fpp": "1e-7",
            }.items():
                writer = writer.option(
                    f"parquet.bloom.filter.{setting}#{column}", value
                )
        return writer.options(**self._options)


class GroupedTable(Table):
    """A derived table whose rows are replaced or deleted in groups that share the same `keys`."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def replace_groups(self, groups: DataFrame, rows: DataFrame) -> None:
        """Replace the contents of `groups` with `rows`, deleting any group that has no new rows."""
        tombstones = groups.select(*self.keys, F.lit(True).alias(TOMBSTONE_COLUMN))
        self.append(
            rows.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    def read(self) -> DataFrame:
        return self._current(self.commits())

    def _current(self, commits: Sequence[str]) -> DataFrame:
        stored = self._scan(commits)
        tombstones = stored.where(
            F.col(TOMBSTONE_COLUMN) & (F.col(COMMIT_COLUMN) > commits[0])
        )
        latest_commits = tombstones.groupBy(*self.keys).agg(
            F.max(COMMIT_COLUMN).alias("newest_commit")
        )
        return (
            lookup_join(
                stored.where(~F.col(TOMBSTONE_COLUMN)), latest_commits, self.keys
            )
            .where(F.col(COMMIT_COLUMN) == F.coalesce("newest_commit", COMMIT_COLUMN))
            .drop(COMMIT_COLUMN, TOMBSTONE_COLUMN, "newest_commit")
        )

    def _folded(self, commits: Sequence[str]) -> DataFrame:
        # Retain tombstones, because they also mask rows in commits older than those being compacted.
        tombstones = super()._folded(commits).where(TOMBSTONE_COLUMN).distinct()
        return (
            self._current(commits)
            .withColumn(TOMBSTONE_COLUMN, F.lit(False))
            .unionByName(tombstones)
        )


def _parse_commit_name(folder: str) -> str:
    return folder.rpartition(f"/{COMMIT_COLUMN}=")[2]


def _parse_commit_number(commit: str) -> int:
    return int(commit.split("-")[0])


def _parse_first_commit_number(commit: str) -> int:
    """Return the earliest commit number that `commit` covers (its own number for an append)."""
    mode = commit.split("-")[1]
    return (
        _parse_commit_number(commit)
        if mode == APPEND
        else 0 if mode == FULL else int(mode.removeprefix(FROM))
    )


def _parse_commit_tag(commit: str) -> str:
    return "-".join(commit.split("-")[2:])
