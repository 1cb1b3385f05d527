"""Test the distributed linear solver against a dense NumPy solver."""

import numpy as np
import pytest

from matchlake.operators import linear
from tests.comparison import collect_sorted_rows


def test_solves_multi_block_system_with_one_materialized_row_per_block(
    spark, monkeypatch
):
    rng, size = np.random.default_rng(3), 60
    off_diagonal = np.triu(rng.random((size, size)) < 0.05, 1) * -0.2
    off_diagonal += off_diagonal.T
    diagonal = 9 - off_diagonal.sum(axis=1)
    constants = rng.normal(size=size)
    equations = zip(range(size), diagonal.tolist(), constants.tolist())
    entries = [
        (row, column, float(off_diagonal[row, column]))
        for row, column in np.argwhere(off_diagonal).tolist()
    ]
    row_counts = []
    original_materialize = linear.materialize_measured

    def materialize_spy(df, **metrics):
        df, metric_values = original_materialize(df, **metrics)
        row_counts.append(df.count())
        return df, metric_values

    monkeypatch.setattr(linear, "materialize_measured", materialize_spy)
    monkeypatch.setattr(linear, "BLOCK_ENTRIES", (size + len(entries)) // 3 + 1)
    solution_df = linear.conjugate_gradient(
        spark.createDataFrame(equations, ["row", "diagonal", "constant"]),
        spark.createDataFrame(entries, ["row", "column", "value"]),
        1e-9,
    )
    expected = np.linalg.solve(off_diagonal + np.diag(diagonal), constants)
    assert dict(collect_sorted_rows(solution_df)) == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )
    assert set(row_counts[1:]) == {3}
