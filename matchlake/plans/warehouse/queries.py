"""Entry points for the silver and gold relations.

Functions that accept a `lake` publish their result to it and return the stored table. If `lake` is
omitted, they publish to the source lake, or to a temporary lake if the source is a plain directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.registry import register_sql_functions
from matchlake.plans.relations import RELATIONS, Relations
from matchlake.plans.warehouse import compaction, dimensions
from matchlake.sources.lake import Lake, Source, output_lake
from matchlake.sources.tables import Table


def stg_matches(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the latest loaded version of each match, with typed columns."""
    return _publish(spark, source, lake, "stg_matches")


def stg_teams(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the latest loaded version of each team per competition, with typed columns."""
    return _publish(spark, source, lake, "stg_teams")


def stg_odds_events(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish one row per odds event, with the maximum of each attribute across its snapshots."""
    return _publish(spark, source, lake, "stg_odds_events")


def stg_odds_market_lines(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the latest loaded version of each price in every market, with cleaned participant names."""
    return _publish(spark, source, lake, "stg_odds_market_lines")


def int_team_mapping(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the team name mapping used to link matches as a silver table."""
    return _publish(spark, source, lake, "int_team_mapping")


def int_matches_normalized(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish matches with team names normalized to those of the odds feed."""
    return _publish(spark, source, lake, "int_team_mapping", "int_matches_normalized")


def int_matches_with_odds(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish each match joined to every odds event with the same home and away teams."""
    return _publish(spark, source, lake, "int_matches_with_odds")


def fct_matches(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the match fact table: Warsaw kick-off time and result, with one row per linked event."""
    return _publish(spark, source, lake, "fct_matches")


def fct_match_vs_odds(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish match results with average closing odds, implied probabilities, the favourite and whether it won."""
    return _publish(spark, source, lake, "fct_match_vs_odds")


def fct_team_match_stats(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the goals, points and result for each side of each finished match."""
    return _publish(spark, source, lake, "fct_team_match_stats")


def fct_team_form(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish rolling five-match points and average goals per team and competition."""
    return _publish(spark, source, lake, "fct_team_form")


def fct_daily_competition(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the match count and average goals per Warsaw date and competition."""
    return _publish(spark, source, lake, "fct_daily_competition")


def dim_team(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the distinct team records across competitions."""
    return _publish(spark, source, lake, "dim_team")


def dim_competition(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish each distinct competition code with its display name."""
    return _publish(spark, source, lake, "dim_competition")


def dim_date(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish one row per calendar date from the first match to the last."""
    return _publish(spark, source, lake, "dim_date")


def closing_moneyline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's home, away and draw closing prices, averaged over all sportsbooks and lines."""
    return Relations(spark, source).derive("closing_moneyline")


def odds_events_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest snapshot of each odds event, which reflects final statuses and corrected scores."""
    return Relations(spark, source)["odds_events_latest"]


def matches_with_odds_nearest(spark: SparkSession, source: Source) -> DataFrame:
    """Link each match to at most one event: the one with the same teams and the nearest kick-off within 24 hours."""
    links = Relations(spark, source)["nearest_links"]
    return links.select(
        "match_id",
        "competition",
        "match_at_utc",
        "odds_event_id",
        "odds_event_at_utc",
        "candidates",
    )


def dim_team_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one row per team, with its latest attributes across competitions."""
    return dimensions.get_latest_teams(Relations(spark, source)["team_versions"])


def scoreline_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count matches per scoreline, deriving the result and points with the registered SQL functions."""
    register_sql_functions(spark)
    return (
        Relations(spark, source)["stg_matches"]
        .groupBy("home_score", "away_score")
        .count()
        .selectExpr(
            "home_score",
            "away_score",
            "count AS matches",
            "get_match_result(home_score, away_score) AS result",
            "get_points(home_score, away_score) AS home_points",
            "get_points(away_score, home_score) AS away_points",
        )
    )


def odds_bronze_compaction(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Write deduplicated odds snapshots to the bronze table `odds_compacted` and return it without payloads."""
    table = Table(
        spark, f"{output_lake(spark, source, lake).bronze.root}/odds_compacted"
    )
    table.replace(
        compaction.deduplicate_snapshots(Relations(spark, source)["odds_raw"])
    )
    return table.read().drop("data")


def _publish(
    spark: SparkSession, source: Source, lake: Lake | None, *names: str
) -> DataFrame:
    relations = Relations(spark, source)
    lake = output_lake(spark, source, lake)
    for name in names:
        relations.publish(name, lake)
    return relations[names[-1]]
