"""Gold dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import local_date

# Display names for known competition codes.
COMPETITION_NAMES = {
    "PL": "Premier League",
    "BL1": "Bundesliga",
    "PD": "La Liga",
    "SA": "Serie A",
    "CL": "Champions League",
}

TEAM_ATTRIBUTES = ("team_name", "short_name", "tla", "country")


def distinct_teams(teams: DataFrame) -> DataFrame:
    """Return distinct team records. A team has multiple rows if its attributes differ across competitions."""
    return teams.select("team_id", *TEAM_ATTRIBUTES).distinct()


def get_latest_teams(versions: DataFrame) -> DataFrame:
    """Return the latest loaded record per team id across all competitions, with its competition count."""
    return (
        versions.dropna(subset=["team_id"])
        .groupBy("team_id")
        .agg(
            F.max(F.struct("loaded_at", "batch_id", *TEAM_ATTRIBUTES)).alias("latest"),
            F.count_distinct("competition").alias("competitions"),
        )
        .select(
            "team_id", *(f"latest.{name}" for name in TEAM_ATTRIBUTES), "competitions"
        )
    )


def competitions(matches: DataFrame) -> DataFrame:
    """Return each distinct competition code with its display name, falling back to the code."""
    name_map = F.map_from_arrays(
        F.lit(list(COMPETITION_NAMES)), F.lit(list(COMPETITION_NAMES.values()))
    )
    code = F.col("competition_code")
    codes = matches.select(F.col("competition").alias("competition_code")).distinct()
    return codes.withColumn(
        "competition_name", F.coalesce(F.try_element_at(name_map, code), code)
    )


def calendar(matches: DataFrame) -> DataFrame:
    """Generate one row per date from the first to the last local match date, inclusive."""
    match_date = local_date(F.col("match_at_utc"))
    bounds = matches.agg(
        F.min(match_date).alias("first"), F.max(match_date).alias("last")
    )
    offsets = bounds.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.date_diff("last", "first"))).alias("offset"),
    )
    return offsets.select(F.date_add("first", F.col("offset")).alias("calendar_date"))
