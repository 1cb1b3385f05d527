"""Graph algorithms implemented as iterative joins. Both converge in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import lookup_join
from matchlake.sources.scratch import materialize, materialize_measured, release


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Follow `successor` links from each `node` to the end of its chain using pointer jumping.

    A chain ends at a value that is not a node or that links to itself. Returns `node`, `end` and `hops`;
    the last two are null if the chain leads into a cycle.
    """
    is_self_loop = F.col("node") == F.col("successor")
    paths_df = links_df.select(
        "node",
        F.col("successor").alias("end"),
        (~is_self_loop).cast("bigint").alias("hops"),
        is_self_loop.alias("done"),
    )
    while True:
        successors_df = paths_df.select(
            F.col("node").alias("end"), F.struct("end", "hops", "done").alias("ahead")
        )
        extended_df = lookup_join(
            paths_df.where(~F.col("done")), successors_df, ["end"]
        ).select(
            "node",
            F.coalesce("ahead.end", "end").alias("end"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
            F.lit(True).alias("moved"),
        )
        previous_df = paths_df
        paths_df, metrics = materialize_measured(
            paths_df.where("done")
            .withColumn("moved", F.lit(False))
            .unionByName(extended_df),
            arrived=F.count_if(F.col("moved") & F.col("done")),
            walking=F.count_if(~F.col("done")),
        )
        release(previous_df)
        # A chain has a node at every distance from its end, so if an iteration resolves none, only cycles remain.
        if not metrics["arrived"] or not metrics["walking"]:
            return paths_df.select(
                "node",
                *(F.when(F.col("done"), F.col(c)).alias(c) for c in ("end", "hops")),
            )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a `component`, identified by one of its members.

    Each iteration contracts every node into the neighbour with the lowest hash, which shrinks the graph by
    a constant fraction regardless of topology (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Nodes with only self-loops are excluded.
    """
    levels = []
    edges_df, edge_count = _simplify_edges(edges_df)
    while edge_count or not levels:
        incident_edges_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(levels)), endpoint).alias("draw"),
                F.col(endpoint).alias("end"),
            )
            for endpoint in "ab"
        ]
        labels_df = materialize(
            incident_edges_df.groupBy("node").agg(
                F.min(F.least(*hashed_endpoints))["end"].alias("component")
            )
        )
        levels.append(labels_df)
        previous_df = edges_df
        edges_df, edge_count = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges_df, "a", labels_df), "b", labels_df)
        )
        release(previous_df)

    components_df = levels.pop()
    for level_df in reversed(levels):
        components_df = _relabel_nodes(level_df, "component", components_df)
    return components_df


def _simplify_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    no_self_loops_df = edges_df.where(F.col("a") != F.col("b"))
    distinct_df = no_self_loops_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    materialized_df, metrics = materialize_measured(distinct_df, edges=F.count("*"))
    return materialized_df, metrics["edges"]


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup_df, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
