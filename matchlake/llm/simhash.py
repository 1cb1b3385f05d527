"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Searching every tree for every fingerprint would be quadratic, so the 64 bits are split into blocks.
Two matching fingerprints differ in at most `max_distance` blocks, and each combination of shared blocks
is used as a blocking key to bucket them. Oversized buckets are split into shards, and each shard's tree
is replicated to the later shards of its bucket. Trees move between executors and are never collected.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchlake.llm.bk_tree import BKTree
from matchlake.llm.components import DisjointSets, find_component_roots
from matchlake.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    select_documents_by_key,
)
from matchlake.llm.tasks import broadcast_if_small, map_batches
from matchlake.operators.joins import lookup_join
from matchlake.operators.skew import repartition_across_cores
from matchlake.sources.scratch import materialize, materialize_measured, release

HASH_SEED = 42

# Larger buckets are sharded. Shard count grows with the square root of bucket size, so shard pairs grow linearly.
SHARD_SIZE = 256

# Blocks are added until the expected number of unrelated fingerprints per bucket is at most this value.
_EXPECTED_BUCKET_SIZE = 32
_SHINGLES_PER_BATCH = 1 << 15
_TREE_SCHEMA = "bucket bigint, shards bigint, shard bigint, members array<bigint>, parents array<int>"


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and every shingle, including repeats, is hashed with XXH64. A bit is set if more
    than half of the hashes set it. Text shorter than a shingle counts as one shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), dtype="<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`, including duplicate rows.

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is the minimum
    id in the connected component. Null, empty and blank texts have fingerprint 0 and are matched as usual.
    Rows with a null id are included; `component_id` is null only if every id in the component is null.
    """
    grouped = _group_near_duplicates(
        select_keyed_texts(docs, id_column, text_column), shingle_words, max_distance
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the minimum id, with all columns."""
    grouped = _group_near_duplicates(
        select_keyed_texts(docs, id_column, text_column), shingle_words, max_distance
    )
    canonical_keys = (
        grouped.where(F.col("key") == F.col("leader"))
        .select("key", F.lit(1).alias("copies"))
        .distinct()
    )
    return select_documents_by_key(docs, canonical_keys, id_column, text_column)


def find_hamming_components(
    fingerprints: DataFrame, count: int, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the component `root` for each of the `count` distinct `fingerprint` values that has a near neighbor."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocking_keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(mask)
            for mask in build_blocking_masks(count, max_distance)
        )
    )
    bucketed = fingerprints.select(
        "fingerprint", F.posexplode(blocking_keys).alias("choice", "bits")
    ).select("fingerprint", F.xxhash64("choice", "bits").alias("bucket"))
    shard_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.sqrt(F.count("*") / shard_size)).alias("shards")
    )
    large_buckets, metrics = materialize_measured(
        shard_counts.where("shards > 1"), buckets=F.count("*")
    )
    shards = (
        bucketed.join(
            broadcast_if_small(large_buckets, metrics["buckets"]), "bucket", "left"
        )
        .fillna({"shards": 1})
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), F.col("shards")).alias("shard"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .where((F.size("members") > 1) | (F.col("shards") > 1))
    )
    trees = materialize(map_batches(shards, _build_bk_trees, _TREE_SCHEMA))

    intra_shard = trees.select("members", "parents", F.col("members").alias("probes"))
    replicas = trees.where("shard < shards - 1").select(
        "bucket",
        "members",
        "parents",
        F.explode(F.sequence(F.col("shard") + 1, F.col("shards") - 1)).alias("shard"),
    )
    probes = trees.where("shard > 0").select(
        "bucket", "shard", F.col("members").alias("probes")
    )
    cross_shard = repartition_across_cores(
        replicas.join(probes, ["bucket", "shard"]).select(*intra_shard.columns),
        "members",
        "probes",
    )
    searches = (
        intra_shard.unionByName(cross_shard) if metrics["buckets"] else intra_shard
    )
    roots = find_component_roots(
        map_batches(
            searches,
            partial(_find_spanning_edges, radius=max_distance),
            "a bigint, b bigint",
        )
    )
    release(large_buckets, trees)
    return roots.withColumnRenamed("node", "fingerprint")


def build_blocking_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` are equal under at least one."""
    required_bits = math.log2(max(count, 1) / _EXPECTED_BUCKET_SIZE)
    n_shared_blocks = next(
        (n for n in (1, 2, 3) if 64 * n / (n + max_distance) >= required_bits), 4
    )
    n_blocks = n_shared_blocks + max_distance
    block_masks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(block_masks, n_shared_blocks))
    ]


def _group_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the key of its group's canonical row as `leader`."""

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        return [
            batch["key"],
            [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ],
        ]

    binary_texts = texts.select("key", F.col("text").cast("binary"))
    fingerprints = materialize(
        map_batches(
            binary_texts, compute_fingerprints, f"key {KEY_TYPE}, fingerprint bigint"
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_df, metrics = materialize_measured(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        count=F.count("*"),
    )
    components = distinct_df.join(
        find_hamming_components(distinct_df, metrics["count"], max_distance),
        "fingerprint",
    )
    min_key_by_root = components.groupBy("root").agg(F.min("first").alias("eldest"))
    component_keys = lookup_join(components, min_key_by_root, ["root"]).select(
        "fingerprint", "eldest"
    )
    canonical_keys = distinct_df.join(component_keys, "fingerprint", "left").select(
        "fingerprint", F.coalesce("eldest", "first")["key"].alias("leader")
    )
    return lookup_join(fingerprints, canonical_keys, ["fingerprint"])


def _build_bk_trees(shards: pa.RecordBatch) -> list:
    return [
        *shards.columns,
        [BKTree(members).parents for members in shards["members"].to_pylist()],
    ]


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> list:
    """Query each tree with its probes and return the edges of a spanning forest over the matches."""
    disjoint_sets = DisjointSets()
    for members, parents, probes in zip(*searches.to_pydict().values()):
        tree = BKTree(members, parents)
        for probe in probes:
            for neighbor in tree.within(probe, radius):
                if neighbor != probe:
                    disjoint_sets.union(probe, neighbor)
    nodes, roots = np.array(disjoint_sets.columns(), dtype=np.int64)
    return [nodes[nodes != roots], roots[nodes != roots]]
