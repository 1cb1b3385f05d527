"""Tests for field discovery in schema drift detection, using synthetic payloads."""

from matchlake.plans.quality import drift
from matchlake.sources.feeds import TEAMS, read_input
from tests.builders import row
from tests.comparison import collect_sorted_rows


def test_counts_each_container_once_and_aggregates_leaves_without_sorting(
    spark, tables, monkeypatch
):
    plans = []
    original_materialize = drift.materialize_measured

    def materialize_spy(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **metrics)

    monkeypatch.setattr(drift, "materialize_measured", materialize_spy)
    payloads = [
        {"a": [{}, {"b": [[], [1, 2]], "c": {}}, {"b": []}]},
        {},
        {"": {"prices": [{"on": True}]}},
    ]
    drift_df = drift.detect_schema_drift(
        {
            TEAMS: read_input(
                spark, tables(teams_raw=[*map(row, payloads)] * 2), TEAMS.table
            )
        }
    )
    assert collect_sorted_rows(drift_df, "field_path", "json_kind", "occurrences") == [
        ("", "object", 2),
        (".prices", "array", 2),
        (".prices[]", "object", 2),
        (".prices[].on", "boolean", 2),
        ("a", "array", 2),
        ("a[]", "object", 6),
        ("a[].b", "array", 4),
        ("a[].b[]", "array", 4),
        ("a[].b[][]", "number", 4),
        ("a[].c", "object", 2),
    ]
    assert "Sort" not in plans[0]
