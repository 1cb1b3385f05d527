"""Exact top-k search by inner product, as a Voronoi kNN join (after Lu, Shen, Chen and Ooi, 2012).

Query and data vectors are assigned to the cell of the nearest pivot by angle, so each cell is a cone.
A few representative vectors per cell (witnesses) give a lower bound on each query's k-th score, and a
cell's maximum angle and norm give an upper bound on its scores. Cells are packed into groups of bounded
size, with large cells split across groups. A row is replicated only to the groups of the other side
whose upper bound reaches the lower bound, and each pair of groups is scored by matrix multiplication.
The choice of pivots affects performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import lengths_to_offsets
from matchlake.llm.tasks import map_partitions
from matchlake.operators.skew import repartition_across_cores, get_shuffle_task_count
from matchlake.sources.scratch import materialize

# Maximum number of scores or bounds that a task holds in memory at once.
MAX_MATRIX_ELEMENTS = 1 << 21

# Angular tolerance added to each cone, well above any floating-point rounding error.
_EPSILON = 1e-6
_CELL_ASSIGNMENT_SCHEMA = (
    "id bigint, vector array<bigint>, cell int, angle double, norm double, floor double"
)
_RESULT_SCHEMA = "query bigint, query_id bigint, id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if the component is null or not finite."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def top_k_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    max_pivots: int = 1024,
    group_rows: int = 50_000,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return up to `k` highest inner products between each query and the integer vectors in `data`.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`; ties go to the smaller id.
    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded. Duplicate rows
    count as separate queries and candidates. The result is empty if either input is empty. Scores that
    could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, data = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    replicated_dfs = replicate_to_groups(
        queries, data, k, exclude_own_id, max_pivots, group_rows
    )
    group_keys = ["query_group", "data_group"]
    grouped_queries, grouped_data = (
        repartition_across_cores(df, *group_keys).groupBy(*group_keys)
        for df in replicated_dfs
    )

    def score_cogroup(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return _compute_local_top_k(query_table, data_table, k, exclude_own_id)

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        grouped_queries.cogroup(grouped_data)
        .applyInArrow(score_cogroup, _RESULT_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            F.col("id").alias("vec_id"),
            "score",
        )
        .where(F.col("rank") <= k)
    )


def replicate_to_groups(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own_id: bool,
    max_pivots: int,
    group_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate the (`id`, `vector`) rows of both sides to each (`query_group`, `data_group`) that needs them."""
    spark = data.sparkSession
    broadcast = spark.sparkContext.broadcast
    pivots = broadcast(_sample_pivots(data, max_pivots))
    data = _assign_cells(data, pivots)
    projection_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.desc(F.col("norm") * F.cos("angle")), "id")
    )
    witnesses = broadcast(
        data.select("id", "vector", projection_rank.alias("place"))
        .where(F.col("place") <= k + 1)
        .toArrow()
    )
    queries = _assign_cells(
        queries,
        pivots,
        partial(
            _compute_score_lower_bounds,
            witnesses=witnesses,
            k=k,
            exclude_own_id=exclude_own_id,
        ),
    )

    query_stats, data_stats = (_CellStats.summarize(df) for df in (queries, data))
    balanced_group_size = (
        math.isqrt(
            int(query_stats.rows.sum())
            * int(data_stats.rows.sum())
            // get_shuffle_task_count(spark)
        )
        + 1
    )
    group_size = min(group_rows, balanced_group_size)

    def replicate(
        df: DataFrame, own: _CellStats, other: _CellStats, are_queries: bool
    ) -> DataFrame:
        own_group_column, other_group_column = (
            ("query_group", "data_group")
            if are_queries
            else ("data_group", "query_group")
        )
        route = partial(
            _route_to_groups,
            pivots=pivots,
            own=own,
            other=other,
            side=group_size,
            are_queries=are_queries,
        )
        schema = f"row bigint, id bigint, vector array<bigint>, {own_group_column} bigint, visits array<bigint>"
        routed_df = map_partitions(
            df.withColumn("draw", F.xxhash64("row")), route, schema
        )
        return routed_df.withColumn(other_group_column, F.explode("visits")).drop(
            "visits"
        )

    return replicate(queries, query_stats, data_stats, True), replicate(
        data, data_stats, query_stats, False
    )


@dataclass(frozen=True)
class _CellStats:
    """Statistics for one side's non-empty cells: cell id, row count, max angle, max norm and min score lower bound."""

    cell: np.ndarray
    rows: np.ndarray
    angle: np.ndarray
    norm: np.ndarray
    floor: np.ndarray

    @classmethod
    def summarize(cls, assigned_df: DataFrame) -> _CellStats:
        summary_df = assigned_df.groupBy("cell").agg(
            F.count("*"), F.max("angle"), F.max("norm"), F.min("floor")
        )
        return cls(
            *(
                column.to_numpy()
                for column in summary_df.toArrow().sort_by("cell").columns
            )
        )

    def group_of(
        self, cells: np.ndarray, row_hashes: np.ndarray, side: int
    ) -> np.ndarray:
        """Return each row's group id by hashing it to an offset in its cell and bucketing every `side` rows."""
        cell_indices = np.searchsorted(self.cell, cells)
        return (
            lengths_to_offsets(self.rows)[cell_indices]
            + row_hashes % self.rows[cell_indices]
        ) // side

    def group_extents(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) cell index of each group of `side` rows."""
        offsets = lengths_to_offsets(self.rows)
        group_starts = np.arange(0, offsets[-1], side)
        return np.searchsorted(
            offsets, group_starts, side="right"
        ) - 1, np.searchsorted(offsets[:-1], group_starts + side)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<bigint>").alias("vector"),
    )
    return vectors_df.where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _sample_pivots(data: DataFrame, limit: int) -> np.ndarray:
    """Sample up to `limit` rows as unit vectors, ordered so that consecutive pivots are similar."""
    row_count = data.count()
    id_hash = F.xxhash64("id")
    pivot_count = min(limit, 4 * math.isqrt(row_count) + 1)
    sample = (
        data.where(F.pmod(id_hash, F.lit(row_count + 1)) < 2 * pivot_count)
        .orderBy(id_hash)
        .limit(pivot_count)
        .toArrow()
    )
    vectors = _to_matrix(sample["vector"].combine_chunks())
    directions = np.unique(_normalize_vectors(vectors[vectors.any(axis=1)])[0], axis=0)
    if not len(directions):
        return np.ones((1, 1))
    similarities = directions @ directions.T
    order = [0]
    while len(order) < len(directions):
        similarities[:, order[-1]] = -np.inf
        order.append(int(similarities[order[-1]].argmax()))
    return directions[order]


def _assign_cells(
    df: DataFrame, pivots: Broadcast, lower_bound_fn: partial | None = None
) -> DataFrame:
    """Materialize each row with its `cell`, `angle` to the pivot, `norm` and, for queries, lower bound (`floor`)."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _slice_batches(batches, len(pivots.value)):
            directions, norms = _normalize_vectors(_to_matrix(batch["vector"]))
            cosines = _inner_products(directions, pivots.value)
            angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
            lower_bounds = (
                lower_bound_fn(batch["id"].to_numpy(), directions)
                if lower_bound_fn
                else np.zeros(len(batch))
            )
            yield [
                batch["id"],
                batch["vector"],
                cosines.argmax(axis=1),
                angles,
                norms,
                lower_bounds,
            ]

    return materialize(
        map_partitions(df, assign_partition, _CELL_ASSIGNMENT_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def _compute_score_lower_bounds(
    ids: np.ndarray,
    directions: np.ndarray,
    witnesses: Broadcast,
    k: int,
    exclude_own_id: bool,
) -> np.ndarray:
    """Return each normalized query's k-th highest score against the witness vectors."""
    top_scores = np.full((len(ids), k), -np.inf)
    for batch in _slice_batches(
        witnesses.value.combine_chunks().to_batches(), len(ids)
    ):
        vectors = _to_matrix(batch["vector"]).astype(np.float64)
        scores = _inner_products(directions, vectors) - _EPSILON * np.linalg.norm(
            vectors, axis=1
        )
        if exclude_own_id:
            scores[ids[:, None] == batch["id"].to_numpy()] = -np.inf
        top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[:, -k:]
    return top_scores.min(axis=1)


def _route_to_groups(
    batches: Iterator[pa.RecordBatch],
    pivots: Broadcast,
    own: _CellStats,
    other: _CellStats,
    side: int,
    are_queries: bool,
) -> Iterator[list]:
    """Assign each row to a group and list the groups of the other side that it must be compared with."""
    start_cells, end_cells = other.group_extents(side)
    for batch in _slice_batches(batches, len(other.cell) + len(start_cells)):
        directions, norms = _normalize_vectors(_to_matrix(batch["vector"]))
        angles = np.arccos(
            _inner_products(directions, pivots.value[other.cell]).clip(-1, 1)
        )
        max_cosines = np.cos((angles - other.angle - _EPSILON).clip(0, np.pi / 2))
        if are_queries:
            cell_mask = max_cosines * other.norm >= batch["floor"].to_numpy()[:, None]
        else:
            cell_mask = max_cosines * norms[:, None] >= other.floor
        prefix_sums = np.pad(cell_mask.cumsum(axis=1), ((0, 0), (1, 0)))
        group_mask = prefix_sums[:, end_cells] > prefix_sums[:, start_cells]
        target_groups = pa.ListArray.from_arrays(
            lengths_to_offsets(group_mask.sum(axis=1)), np.nonzero(group_mask)[1]
        )
        own_groups = own.group_of(
            batch["cell"].to_numpy(), batch["draw"].to_numpy(), side
        )
        yield [batch["row"], batch["id"], batch["vector"], own_groups, target_groups]


def _compute_local_top_k(
    queries: pa.Table, data: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return the top `k` rows of one data group for each query in one query group."""
    data = data.sort_by("id")
    ids = data["id"].to_numpy()
    vectors = _to_matrix(data["vector"].combine_chunks())
    max_norms = [
        _normalize_vectors(_to_matrix(table["vector"].combine_chunks()))[1].max(
            initial=0
        )
        for table in (queries, data)
    ]
    if math.prod(max_norms) >= 2**63:
        raise OverflowError(
            "The vectors are too long for their inner products to fit 64 bits."
        )
    # Floating-point products are much faster, and exact as long as every partial sum is below 2**53.
    dtype, sentinel = (
        (np.float64, -np.inf)
        if math.prod(max_norms) < 2**52
        else (np.int64, np.iinfo(np.int64).min)
    )
    vectors = vectors.astype(dtype)

    results = [np.empty((4, 0), dtype=np.int64)]
    for batch in _slice_batches(queries.to_batches(), len(ids)):
        row_ids = batch["row"].to_numpy()
        query_ids = batch["id"].to_numpy()
        query_indices = np.arange(len(batch))
        scores = _inner_products(_to_matrix(batch["vector"]).astype(dtype), vectors)
        if exclude_own_id:
            scores[query_ids[:, None] == ids] = sentinel
        for _ in range(min(k, len(ids))):
            best_indices = scores.argmax(axis=1)
            best_scores = scores[query_indices, best_indices]
            is_valid = best_scores != sentinel
            results.append(
                np.stack(
                    [
                        row_ids[is_valid],
                        query_ids[is_valid],
                        ids[best_indices[is_valid]],
                        best_scores[is_valid].astype(np.int64),
                    ]
                )
            )
            scores[query_indices, best_indices] = sentinel
    return pa.table(
        list(np.hstack(results)), names=["query", "query_id", "id", "score"]
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column_count: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the row count times `column_count` stays within `MAX_MATRIX_ELEMENTS`."""
    slice_size = max(1, MAX_MATRIX_ELEMENTS // max(1, column_count))
    return (
        batch[start : start + slice_size]
        for batch in batches
        for start in range(0, len(batch), slice_size)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and their original L2 norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(norms, 1)[:, None], norms


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    shared_dims = min(left.shape[1], right.shape[1])
    return left[:, :shared_dims] @ right[:, :shared_dims].T
