"""Exact plurality voting that avoids joining every subject in a large group to all of its choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import anti_join, fan_out_join, lookup_join, union_all
from matchlake.operators.latest import top_per_key
from matchlake.sources.scratch import materialize


def weighted_vote(
    subjects_df: DataFrame, votes_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return, per `subject`, the `choice` with the most `votes` across its groups and the `total` vote count.

    `subjects_df` lists each subject's distinct groups, and `votes_df` has the votes per group and choice.
    Ties go to the smallest choice.

    To limit join fan-out, a subject's largest group (by number of choices) is never expanded. A choice
    found only in that group cannot beat its leader, so only the leader and the choices from the
    subject's other groups need to be looked up in it.
    """
    votes_df = materialize(votes_df)
    group_stats_df = votes_df.groupBy(*group_keys).agg(
        F.count("*").alias("choices"),
        F.sum("votes").alias("total"),
        _top_choice().alias("leader"),
    )
    subject_groups_df = materialize(
        lookup_join(subjects_df, group_stats_df, group_keys, "inner")
    )
    largest_group_df = top_per_key(
        subject_groups_df, ["subject"], [F.desc("choices"), *group_keys]
    )
    other_groups_df = anti_join(
        subject_groups_df, largest_group_df.select("subject", *group_keys)
    ).select("subject", *group_keys)
    candidates_df = (
        union_all(
            [
                fan_out_join(other_groups_df, votes_df, group_keys),
                largest_group_df.select("subject", F.col("leader").alias("choice")),
            ]
        )
        .groupBy("subject", "choice")
        .agg(F.sum("votes").alias("elsewhere"))
    )
    winners_df = (
        lookup_join(
            lookup_join(candidates_df, largest_group_df, ["subject"]),
            votes_df,
            [*group_keys, "choice"],
        )
        .fillna(0, ["votes", "elsewhere"])
        .withColumn("votes", F.col("votes") + F.col("elsewhere"))
        .groupBy("subject")
        .agg(_top_choice().alias("choice"), F.max("votes").alias("votes"))
    )
    return winners_df.join(
        subject_groups_df.groupBy("subject").agg(F.sum("total").alias("total")),
        "subject",
    )


def _top_choice() -> Column:
    return F.min(F.struct(-F.col("votes"), "choice"))["choice"]
