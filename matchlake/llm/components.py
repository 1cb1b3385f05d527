"""Connected components over integer node ids, using union-find within partitions and joins across them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tasks import map_partitions
from matchlake.sources.scratch import materialize, materialize_measured, release

EDGES_PER_TASK = 500_000


class DisjointSets:
    """Union-find structure that uses the smallest member of each set as its root."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self._parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self._parents[max(a, b)] = min(a, b)

    def columns(self) -> list[list[int]]:
        """Return all nodes and their roots as two parallel lists."""
        nodes = list(self._parents)
        return [nodes, [self.find(node) for node in nodes]]


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` of the undirected edges `a`-`b` to `root`, the smallest node in its component.

    Each task contracts its edges into star graphs. Nodes that appear in multiple partitions link those
    stars, and the links form a smaller graph for the next iteration. Edges are range-partitioned to
    co-locate adjacent edges while still splitting high-degree nodes across tasks.
    """
    levels: list[DataFrame] = []
    materialized_edges, metrics = materialize_measured(
        edges.select("a", "b"), edges=F.count("*")
    )
    edges = materialized_edges
    while metrics["edges"] or not levels:
        node_hashes = [F.xxhash64(F.lit(len(levels)), endpoint) for endpoint in "ab"]
        num_tasks = max(1, math.ceil(metrics["edges"] / edges_per_task))
        partitioned = edges.distinct().repartitionByRange(
            num_tasks, F.least(*node_hashes), F.greatest(*node_hashes)
        )
        stars = map_partitions(
            partitioned, _contract_edges, "node bigint, centre bigint"
        )
        needs_merge = F.col("centre") != F.col("root")
        level, metrics = materialize_measured(
            stars.withColumn("root", F.min("centre").over(Window.partitionBy("node"))),
            edges=F.count_if(needs_merge),
        )
        levels.append(level)
        edges = level.where(needs_merge).select(
            F.col("centre").alias("a"), F.col("root").alias("b")
        )

    roots, *earlier_levels = (
        level.select("node", "root").distinct() for level in reversed(levels)
    )
    for level in earlier_levels:
        roots = level.join(roots.toDF("root", "above"), "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
    roots = materialize(roots)
    release(materialized_edges, *levels)
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    disjoint_sets = DisjointSets()
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            disjoint_sets.union(a, b)
    yield disjoint_sets.columns()
