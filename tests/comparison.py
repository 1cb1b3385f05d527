"""Comparing results as multisets of rows, with each other and with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, folder: str) -> pa.Table:
    """The result of `sql` over the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as tuples in a fixed order, nulls first; only the given columns if any are named."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        column.to_pylist()
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Both have the same column names, types and rows. Floats may differ in their last digits."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    for ours, theirs in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert ours == theirs or all(
            map(_close, ours, theirs)
        ), f"{ours} is not {theirs}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
