"""Distributed sparse linear solver that keeps the matrix and vectors on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.operators.joins import lookup_join, union_all
from matchlake.sources.scratch import materialize, materialize_measured, release

# Approximate number of matrix entries per block. Unknowns are assigned to blocks by hash.
BLOCK_ENTRIES = 250_000

_VECTOR_COLUMNS = (
    "diagonal",
    "solution",
    "residual",
    "direction",
    "direction_image",
    "image",
)
_METRIC_COLUMNS = ("worst", "energy", "curvature")


def conjugate_gradient(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve a symmetric positive definite system until every absolute residual is at most `tolerance`.

    `equations` has columns `row`, `diagonal` and `constant`. `off_diagonal` has columns `row`, `column`
    and `value`, and should be materialized. Returns columns `row` and `solution`.

    Uses the Chronopoulos and Gear (1989) variant of Jacobi-preconditioned conjugate gradient, which
    computes all inner products after the matrix-vector product. Each iteration therefore takes two
    shuffles and one write, and sends only three scalars to the driver. The matrix and vectors are packed
    into array blocks once, so an iteration shuffles a few rows per block instead of one per entry.
    """
    equations, counts = materialize_measured(equations, unknowns=F.count("*"))
    num_blocks = (counts["unknowns"] + off_diagonal.count()) // BLOCK_ENTRIES + 1
    local_index = F.row_number().over(Window.partitionBy("block").orderBy("row")) - 1
    indexed_df = materialize(
        equations.withColumn("block", F.pmod(F.xxhash64("row"), num_blocks)).withColumn(
            "place", local_index
        )
    )
    matrix = materialize(_build_block_matrix(off_diagonal, indexed_df))
    state = _build_initial_state(indexed_df)
    step_size = momentum = residual_dot = 0.0
    for _ in range(max_iterations):
        previous_state = state
        state, metrics = materialize_measured(
            _run_iteration(state, matrix, num_blocks, step_size, momentum),
            worst=F.max("worst"),
            energy=F.sum("energy"),
            curvature=F.sum("curvature"),
        )
        release(previous_state)
        if (metrics["worst"] or 0.0) <= tolerance:
            values_df = state.select(
                "block", F.posexplode("solution").alias("place", "solution")
            )
            solution_df = materialize(
                indexed_df.join(values_df.hint("merge"), ["block", "place"]).select(
                    "row", "solution"
                )
            )
            release(equations, indexed_df, matrix, state)
            return solution_df
        momentum = metrics["energy"] / residual_dot if residual_dot else 0.0
        residual_dot = metrics["energy"]
        step_size = residual_dot / (
            metrics["curvature"]
            - (momentum * residual_dot / step_size if step_size else 0.0)
        )
    raise ArithmeticError(
        f"The system was not solved to {tolerance} in {max_iterations} steps"
    )


def _build_block_matrix(off_diagonal: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Return one row per column `block`, with its entries grouped into `tiles` by `target` row block."""
    positions_df = indexed_df.select("row", "block", "place")
    entries_df = lookup_join(
        off_diagonal,
        positions_df.toDF("column", "block", "source"),
        ["column"],
        "inner",
    )
    entries_df = lookup_join(
        entries_df, positions_df.toDF("row", "target", "place"), ["row"], "inner"
    )
    entry = F.struct("place", "source", F.col("value").cast("double").alias("value"))
    tile = F.struct(
        "target",
        *(
            F.col(f"entries.{name}").alias(name)
            for name in ("place", "source", "value")
        ),
    )
    tiles_df = (
        entries_df.dropna(subset=["value"])
        .groupBy("block", "target")
        .agg(F.collect_list(entry).alias("entries"))
    )
    return tiles_df.groupBy("block").agg(F.collect_list(tile).alias("tiles"))


def _build_initial_state(indexed_df: DataFrame) -> DataFrame:
    """Return one row per `block` with its segment of each vector, for an initial guess of zero."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("place", "diagonal", "constant"))
    ).alias("rows")
    initial_values = {
        "diagonal": F.col("rows.diagonal"),
        "residual": F.col("rows.constant"),
    }
    zeros = F.array_repeat(F.lit(0.0), F.size("rows"))
    vectors = (
        initial_values.get(name, zeros).cast("array<double>").alias(name)
        for name in _VECTOR_COLUMNS
    )
    return indexed_df.groupBy("block").agg(sorted_rows).select("block", *vectors)


def _run_iteration(
    state: DataFrame,
    matrix: DataFrame,
    num_blocks: int,
    step_size: float,
    momentum: float,
) -> DataFrame:
    """Run one iteration and return each block's updated vectors and partial metrics.

    The `image` column holds the product of the matrix and the preconditioned residual.
    """
    vector_type = pa.list_(pa.float64())
    message_schema = pa.schema(
        {
            "block": pa.int64(),
            **dict.fromkeys(_VECTOR_COLUMNS, vector_type),
            "places": pa.list_(pa.int32()),
        }
    )
    state_schema = pa.schema(
        [
            *message_schema.remove(len(message_schema) - 1),
            *(pa.field(name, pa.float64()) for name in _METRIC_COLUMNS),
        ]
    )

    def flatten_column(table: pa.Table, name: str) -> pa.Array:
        return table[name].combine_chunks().flatten()

    def to_single_row_table(values: dict, schema: pa.Schema) -> pa.Table:
        return pa.table({name: [values.get(name)] for name in schema.names}, schema)

    def multiply_tiles(tiles: pa.Array, scaled_residual: np.ndarray) -> Iterator[dict]:
        for tile in tiles:
            row_indices, col_indices, values = (
                tile[name].values.to_numpy() for name in ("place", "source", "value")
            )
            row_sums = np.bincount(row_indices, values * scaled_residual[col_indices])
            nonzero_indices = np.flatnonzero(row_sums).astype(np.int32)
            yield {
                "block": tile["target"].as_py(),
                "places": nonzero_indices,
                "image": row_sums[nonzero_indices],
            }

    def update_and_scatter(table: pa.Table) -> pa.Table:
        diagonal, solution, residual, direction, direction_image, image = (
            flatten_column(table, name).to_numpy() for name in _VECTOR_COLUMNS
        )
        direction = residual / diagonal + momentum * direction
        direction_image = image + momentum * direction_image
        solution = solution + step_size * direction
        residual = residual - step_size * direction_image
        # The diagonal's contribution to the new matrix-vector product is the residual itself.
        block_state = dict(
            zip(
                _VECTOR_COLUMNS,
                (diagonal, solution, residual, direction, direction_image, residual),
            )
        )
        block_state |= {
            "block": table["block"][0].as_py(),
            "places": np.arange(len(diagonal), dtype=np.int32),
        }
        messages = [
            block_state,
            *multiply_tiles(flatten_column(table, "tiles"), residual / diagonal),
        ]
        return pa.concat_tables(
            to_single_row_table(message, message_schema) for message in messages
        )

    def gather(table: pa.Table) -> pa.Table:
        vectors = {
            name: flatten_column(table, name).to_numpy() for name in _VECTOR_COLUMNS
        }
        image = np.bincount(
            flatten_column(table, "places").to_numpy(), vectors["image"]
        )
        residual = vectors["residual"]
        scaled_residual = vectors["residual"] / vectors["diagonal"]
        metrics = zip(
            _METRIC_COLUMNS,
            (
                np.abs(residual).max(),
                (scaled_residual * residual).sum(),
                (scaled_residual * image).sum(),
            ),
        )
        return to_single_row_table(
            {
                **vectors,
                **dict(metrics),
                "block": table["block"][0].as_py(),
                "image": image,
            },
            state_schema,
        )

    def apply_per_block(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        return (
            df.repartition(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(func, from_arrow_schema(schema))
        )

    return apply_per_block(
        apply_per_block(
            union_all([state.drop(*_METRIC_COLUMNS), matrix]),
            update_and_scatter,
            message_schema,
        ),
        gather,
        state_schema,
    )
