"""Entity resolution for unmapped teams by kick-off time and opponent, independent of the team's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import anti_join
from matchlake.operators.voting import weighted_vote

# Identifies a fixture from one team's perspective.
FIXTURE_JOIN_KEY = ["kickoff", "side", "opponent"]


def infer_mappings_from_fixtures(
    named_matches: DataFrame, events: DataFrame, team_map: DataFrame
) -> DataFrame:
    """For each unmapped odds name, propose the match feed team that most often has the same fixture key."""

    def build_side_struct(
        side: Column | str, name_col: str, opponent_col: str
    ) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(name_col).alias("name"),
            F.col(opponent_col).alias("opponent"),
        )

    # A match with the same name on both sides must vote only once, so it uses the special side "either".
    has_same_names = F.col("home_team_name") == F.col("away_team_name")
    side_pairs = (("home", "away"), ("away", "home"))
    match_sides = [
        build_side_struct(
            F.when(has_same_names, "either").otherwise(own),
            f"{own}_team_name",
            f"{other}_link_name",
        )
        for own, other in side_pairs
    ]
    event_sides = [
        build_side_struct(side, f"{own}_team_name", f"{other}_team_name")
        for own, other in side_pairs
        for side in (own, "either")
    ]
    candidate_votes = (
        named_matches.dropna(subset=["match_id"])
        .select(
            F.col("match_at_utc").alias("kickoff"),
            F.inline(F.array_distinct(F.array(*match_sides))),
        )
        .dropna()
        .groupBy(*FIXTURE_JOIN_KEY, F.col("name").alias("choice"))
        .agg(F.count("*").alias("votes"))
    )
    event_teams = events.select(
        F.col("event_at_utc").alias("kickoff"), F.inline(F.array(*event_sides))
    ).dropna()
    unmapped_teams = anti_join(
        event_teams, team_map.select(F.col("odds_api_name").alias("name"))
    ).distinct()
    proposals = weighted_vote(
        unmapped_teams.withColumnRenamed("name", "subject"),
        candidate_votes,
        FIXTURE_JOIN_KEY,
    )
    return proposals.toDF(
        "odds_api_name", "proposed_football_api_name", "votes", "total_votes"
    )
