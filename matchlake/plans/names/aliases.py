"""Graph analysis of the name maps: resolving mapping chains and grouping each club's aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.leaves import as_long, as_text
from matchlake.operators.graph import connected_components, resolve_chains
from matchlake.operators.joins import lookup_join, union_all
from matchlake.operators.parsing import PAYLOAD, build_schema, with_payload
from matchlake.plans.warehouse.payloads import EVENT_TEAMS_SCHEMA
from matchlake.sources.scratch import materialize


def compute_transitive_closure(team_map: DataFrame) -> DataFrame:
    """Resolve each name by applying the team map until it reaches a fixed point, and flag cycles.

    Linking applies the map only twice, so it does not fully resolve a name with more than two `hops`.
    """
    edges = team_map.select(
        F.col("football_api_name").alias("node"),
        F.col("odds_api_name").alias("successor"),
    )
    resolved_names = resolve_chains(edges).toDF(
        "football_api_name", "resolved_name", "hops"
    )
    return resolved_names.withColumn("loops", F.col("hops").isNull())


def find_alias_groups(
    team_versions: DataFrame, odds_raw: DataFrame, *name_maps: DataFrame
) -> DataFrame:
    """Return every team name with the minimum name and the size of its connected component.

    Two names are connected if a row in any of the `name_maps` links them, or if they share a team id within a feed.
    """
    event_teams = with_payload(odds_raw, build_schema([], EVENT_TEAMS_SCHEMA)).select(
        F.inline(f"{PAYLOAD}.teams")
    )
    aliases = materialize(
        team_versions.select(
            F.lit("matches").alias("feed"), "team_id", F.col("team_name").alias("a")
        )
        .union(
            event_teams.select(
                F.lit("odds"), as_long(F.col("team_id")), as_text(F.col("name"))
            )
        )
        .where(F.col("a") != "")
        .distinct()
    )
    # Linking each alias to the minimum name for its team id connects them all without generating every pair.
    min_names = (
        aliases.dropna(subset=["team_id"])
        .groupBy("feed", "team_id")
        .agg(F.min("a").alias("b"))
    )
    same_id_edges = lookup_join(aliases, min_names, ["feed", "team_id"]).select(
        "a", "b"
    )
    edges = materialize(
        union_all(
            [same_id_edges, *(name_map.toDF("a", "b") for name_map in name_maps)]
        ).replace("", None)
    )

    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    members = materialize(
        lookup_join(nodes, connected_components(edges), ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        F.col("node").alias("team_name"), "group_name", "group_size"
    )
