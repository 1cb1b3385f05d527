"""Test relations shared by multiple readers, and queries on relations that lag behind bronze."""

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from matchlake.plans.quality.queries import overdue_results
from matchlake.plans.relations import Relations, run_concurrently
from matchlake.sources.scratch import workspace
from tests.builders import match, row


def test_independent_relations_run_concurrently_and_dependents_get_upstream_results(
    spark,
):
    both_started = Barrier(2, timeout=60)

    def run_step(name, upstream_futures):
        if not upstream_futures:
            both_started.wait()
        return {name}.union(*(future.result() for future in upstream_futures))

    names = ["fct_matches", "stg_odds_events", "stg_matches"]
    assert run_concurrently(spark, names, run_step)["fct_matches"].result() == set(
        names
    )


def test_shared_relations_are_materialized_in_caller_workspace(spark, tables):
    source = tables(matches_raw=[row(match(1))])
    with workspace(spark, "sharing") as workspace_uri:
        relations = Relations(spark, source).sharing("played_matches", "stg_matches")
        assert relations["played_matches"].count() == 1
        assert len(list(Path(urlparse(workspace_uri).path).iterdir())) == 2


def test_shared_relation_failure_propagates_to_caller(spark, tmp_path):
    with pytest.raises(AnalysisException, match="matches_raw"):
        Relations(spark, str(tmp_path)).sharing("stg_matches", "played_matches")


def test_loaded_but_unstaged_result_is_not_overdue(spark, tables):
    scheduled = row(match(1, at="2025-01-03", status="TIMED"))
    finished = row(match(1, at="2025-01-03"), poll=9)
    source = {
        "stg_matches": Relations(spark, tables(matches_raw=[scheduled]))["stg_matches"],
        "matches_raw": Relations(spark, tables(matches_raw=[scheduled, finished]))[
            "matches_raw"
        ],
    }
    assert overdue_results(spark, source).collect() == []
