from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchlake.operators.keyset import KeySet
from matchlake.operators.latest import top_per_key
from matchlake.operators.linear import conjugate_gradient
from matchlake.sources import scratch
from matchlake.sources.tables import ROW_GROUP_ROWS, GroupedTable, MergedTable, Table
from tests.comparison import collect_sorted_rows


def count_scanned_rows(df) -> int:
    """Return the Parquet scan's output row count for a plan that only scans and filters."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_read_returns_last_overwrite_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(0, 2))
    table.replace(spark.range(2, 4))
    table.append(spark.range(4, 5), "late-load")
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(2,), (3,), (4,)]
    assert collect_sorted_rows(table.read_tagged("late-load")) == [(4,)]
    assert [Path(folder).name for folder in table.superseded()] == [
        "commit=00000001-append"
    ]


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        Table(spark, str(tmp_path / "lake [old]"))


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_read_ignores_files_without_success_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(table.folder("00000002-full"))
    table.append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_upserts_are_order_independent_idempotent_and_preserved_by_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchlake.sources.tables.COMPACT_AFTER", 2)
    table = MergedTable(
        spark,
        str(tmp_path),
        ["id"],
        partial(top_per_key, keys=["id"], order=[F.desc("version")]),
    )
    for rows in (
        [(1, 2, "new"), (2, 1, "old")],
        [(1, 1, "old")],
        [(2, 1, "old"), (3, 1, "new")],
    ):
        table.upsert(spark.createDataFrame(rows, ["id", "version", "shelf"]))
    assert collect_sorted_rows(
        table.read_matching(KeySet.of(spark.createDataFrame([("old",)], ["shelf"])))
    ) == [(2, 1, "old")]
    expected = [(1, 2, "new"), (2, 1, "old"), (3, 1, "new")]
    assert collect_sorted_rows(table.read()) == expected
    table.compact_if_due()
    assert len(table.commits()) == 1
    assert collect_sorted_rows(table.read()) == expected


@pytest.mark.parametrize("compact_after", [1, 100])
def test_replace_groups_overwrites_and_deletes_groups(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr("matchlake.sources.tables.COMPACT_AFTER", compact_after)
    table = GroupedTable(spark, str(tmp_path), ["key"])
    for values_by_key in (
        {"a": [1, 2], "b": [3], None: [4], "c": [5]},
        {"a": [6], "b": []},
        {None: [7, 8]},
    ):
        keys_df = spark.createDataFrame([(key,) for key in values_by_key], "key string")
        rows = [
            (key, value) for key, values in values_by_key.items() for value in values
        ]
        table.replace_groups(
            keys_df, spark.createDataFrame(rows, "key string, value int")
        )
        table.compact_if_due()
    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        (None, 8),
        ("a", 6),
        ("c", 5),
    ]


def test_compaction_skips_large_base_commit_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchlake.sources.tables.COMPACT_AFTER", 3)
    table = GroupedTable(spark, str(tmp_path), ["id"])
    table.replace_groups(spark.range(50_000), spark.range(50_000))
    [base_commit] = table.commits()
    for num_groups, num_rows in ((5, 0), (2, 2), (1, 0)):
        table.replace_groups(spark.range(num_groups), spark.range(num_rows))
        table.compact_if_due()
    assert (table.commits()[0], len(table.commits()), len(table.superseded())) == (
        base_commit,
        2,
        3,
    )
    assert collect_sorted_rows(table.read().where("id < 7")) == [(1,), (5,), (6,)]


def test_recent_key_lookup_scan_stays_bounded_as_table_grows(spark, tmp_path):
    def measure_lookup_scan(num_rows: int) -> int:
        prices_df = spark.range(num_rows, numPartitions=2).selectExpr(
            "md5(string(id)) AS price_id", "id AS time"
        )
        table = MergedTable(
            spark,
            f"{tmp_path}/{num_rows}",
            ["price_id"],
            lambda df: df,
            None,
            "time",
            ["price_id"],
        )
        table.upsert(prices_df)
        matched_df = table.read_matching(
            KeySet.of(
                prices_df.where(F.col("time") >= num_rows - 500).select("price_id")
            )
        )
        assert len(matched_df.collect()) == 500
        return count_scanned_rows(
            table.versions().where(KeySet.of(matched_df.select("price_id")).bounds)
        )

    assert (
        max(measure_lookup_scan(40_000), measure_lookup_scan(400_000))
        <= 2 * ROW_GROUP_ROWS
    )


def test_iterative_solver_keeps_only_latest_checkpoint(spark):
    equations_df = spark.createDataFrame(
        [(n, 3.0, float(n)) for n in range(4)], ["row", "diagonal", "constant"]
    )
    off_diagonal_entries = [(n + a, n + 1 - a, -1.0) for n in range(3) for a in (0, 1)]
    off_diagonal_df = spark.createDataFrame(
        off_diagonal_entries, ["row", "column", "value"]
    )
    with scratch.workspace(spark, "solver") as folder:
        assert conjugate_gradient(equations_df, off_diagonal_df, 1e-9).count() == 4
        assert len(list(Path(folder.removeprefix("file:")).iterdir())) == 1


def test_workspace_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outside_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark, "job") as folder:
        scratch.materialize(spark.range(3))
        workspace_path = Path(folder.removeprefix("file:"))
        assert workspace_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        ) and any(workspace_path.iterdir())
    assert not workspace_path.exists()
    assert outside_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
