"""Match state history (SCD Type 2), built from polls of the match feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchlake.operators.sequences import OrderedGroups

STATE_COLUMNS = ["match_at_utc", "match_status", "home_score", "away_score"]


def build_state_history(versions: DataFrame) -> DataFrame:
    """Collapse consecutive polls of a match with the same kick-off, status and score into one row.

    Polls are ordered by batch id rather than load time, so late-arriving polls are sequenced correctly.
    """
    state = F.col("state")

    def detect_changes(window: WindowSpec) -> dict[str, Column]:
        unchanged = state.eqNullSafe(F.lag(state).over(window))
        return {"changed": ~unchanged, "next_batch_id": F.lead("batch_id").over(window)}

    valid_versions = versions.dropna(subset=["match_id"])
    polls = valid_versions.groupBy("match_id", "batch_id").agg(
        F.max(F.struct(*STATE_COLUMNS)).alias("state")
    )
    return (
        OrderedGroups.of(polls, ["match_id"], ["batch_id"])
        .nearby(1, detect_changes)
        .running_sum({"version_no": F.col("changed").cast("int")})
        .rows.groupBy(
            "match_id", "version_no", *(f"state.{name}" for name in STATE_COLUMNS)
        )
        .agg(
            F.min("batch_id").alias("from_batch_id"),
            F.max_by("next_batch_id", "batch_id").alias("to_batch_id"),
            F.count("*").alias("batches"),
        )
    )
