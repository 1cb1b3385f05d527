"""Detect schema drift by tracking when each field was first and last seen in the schemaless payloads."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import union_all
from matchlake.operators.parsing import PAYLOAD, build_schema, with_payload
from matchlake.sources.feeds import Feed
from matchlake.sources.scratch import materialize_measured

# This object's keys are data rather than field names, so they are normalized to `*`.
DYNAMIC_KEY_FIELD = "prices"

# Nesting levels flattened per pass. Enough to reach the price fields; deeper values need additional passes.
LEVELS_PER_PASS = 9

_NAME_COLUMNS = [f"name_{level}" for level in range(LEVELS_PER_PASS + 1)]
_LEAF_COLUMNS = [
    "source_table",
    "root_path",
    *_NAME_COLUMNS[1:],
    "depth",
    "counts_from",
    "leaf_kind",
    "shut",
]


def detect_schema_drift(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return every observed field path and JSON type, at any depth, with its first and last batch."""
    roots = union_all(_parse_roots(rows, feed) for feed, rows in tables.items())
    pass_results = []
    while True:
        # Aggregate leaves before materializing them. Only unexpanded containers retain their JSON.
        leaf_counts, metrics = materialize_measured(
            _explode_leaves(roots)
            .groupBy("batch_id", *_LEAF_COLUMNS)
            .agg(F.sum("occurrences").alias("occurrences")),
            containers=F.count("shut"),
        )
        pass_results.append(leaf_counts)
        if not metrics["containers"]:
            return _aggregate_by_path(union_all(pass_results))
        roots = leaf_counts.where("shut is not null").select(
            "source_table",
            "batch_id",
            "occurrences",
            _field_path(F.col("depth")).alias("root_path"),
            F.col(_NAME_COLUMNS[-1]).alias(_NAME_COLUMNS[0]),
            F.parse_json("shut").alias("node"),
        )


def _parse_roots(rows: DataFrame, feed: Feed) -> DataFrame:
    parsed = with_payload(rows, build_schema([feed.record_id]), F.col("data")).where(
        F.col(PAYLOAD).isNotNull()
    )
    return parsed.select(
        F.lit(feed.table).alias("source_table"),
        "batch_id",
        F.lit(1).alias("occurrences"),
        F.lit("").alias("root_path"),
        F.lit("").alias(_NAME_COLUMNS[0]),
        F.try_parse_json("data").alias("node"),
    )


def _explode_leaves(roots: DataFrame) -> DataFrame:
    """Flatten to one row per leaf or value at the depth limit, with its path segments.

    Containers are counted through their first leaf and need no row of their own: each leaf represents all nodes
    on its path from level `counts_from` to its own `depth`. Array elements have a null name.
    """
    rows = roots.withColumns({"depth": F.lit(0), "counts_from": F.lit(1)})
    pos, key = F.col("pos"), F.col("key")
    for level, (parent_col, name_col) in enumerate(pairwise(_NAME_COLUMNS), 1):
        updates = {
            name_col: F.when(
                key.isNotNull() & (F.col(parent_col) == DYNAMIC_KEY_FIELD), "*"
            ).otherwise(key),
            "depth": F.when(pos.isNotNull(), level).otherwise(F.col("depth")),
            "counts_from": F.when(pos > 0, level).otherwise(F.col("counts_from")),
            "node": F.coalesce("value", "node"),
        }
        children = roots.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
        rows = (
            rows.lateralJoin(children).withColumns(updates).drop("pos", "key", "value")
        )
    is_unexpanded = (F.col("depth") == LEVELS_PER_PASS) & F.col("leaf_kind").isin(
        "object", "array"
    )
    return rows.withColumn("leaf_kind", _json_type(F.col("node"))).withColumn(
        "shut", F.when(is_unexpanded, F.to_json("node"))
    )


def _aggregate_by_path(leaves: DataFrame) -> DataFrame:
    level = F.col("level")
    container_type = F.when(
        F.get(F.array(*_NAME_COLUMNS[1:]), level).isNull(), "array"
    ).otherwise("object")
    json_type = F.when(level == F.col("depth"), F.col("leaf_kind")).otherwise(
        container_type
    )
    return (
        leaves.where(F.col("depth") > 0)
        .withColumn("level", F.explode(F.sequence("counts_from", "depth")))
        .groupBy(
            "source_table",
            F.substr(_field_path(level), F.lit(2)).alias("field_path"),
            json_type.alias("json_kind"),
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def _field_path(level: Column) -> Column:
    """Build a leaf's path up to `level`, prefixing each key with a dot."""
    segments = F.array(
        *(
            F.coalesce(F.concat(F.lit("."), name), F.lit("[]"))
            for name in _NAME_COLUMNS[1:]
        )
    )
    return F.concat("root_path", F.array_join(F.slice(segments, 1, level), ""))


def _json_type(value: Column) -> Column:
    types_by_prefix = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_map = F.create_map(
        *(F.lit(part) for entry in types_by_prefix.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3)),
        F.lit("number"),
    )
