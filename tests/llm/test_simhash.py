"""Tests for SimHash fingerprints, BK-trees and connected components, checked against brute force."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from matchlake.llm.bk_tree import BKTree, hamming_distance
from matchlake.llm.components import find_component_roots
from matchlake.llm.simhash import (
    build_blocking_masks,
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    replace_words,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(rng: Random, value: int, num_bits: int) -> int:
    return to_signed_int64(
        value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_bk_tree_matches_linear_scan_and_restores_from_parents():
    rng = Random(1)
    values = list(
        {
            flip_random_bits(rng, rng.choice([0, -1, 12345]), rng.randrange(6))
            for _ in range(400)
        }
    )
    tree = BKTree(values)
    assert BKTree(values, tree.parents).children == tree.children
    for probe in values[:60]:
        assert sorted(tree.within(probe, 3)) == sorted(
            value for value in values if hamming_distance(value, probe) <= 3
        )
    assert list(BKTree([]).within(0, 3)) == []


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11, 10**13])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = build_blocking_masks(count, 3)
    for flipped_bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)
    assert count / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 200


def test_connected_components_are_merged_across_partitions(spark):
    rng = Random(2)
    path = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (5000, 5001),
        (5000, 5001),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task=100
    )
    assert collect_sorted_rows(roots_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_sharding_a_skewed_bucket_preserves_connectivity(spark):
    rng = Random(3)
    skewed_values = [to_signed_int64(rng.getrandbits(48) << 16) for _ in range(150)]
    values = {
        *skewed_values,
        *(value ^ (1 << 20 | 1 << 40 | 1 << 60) for value in skewed_values[:70]),
    }
    values |= {
        flip_random_bits(rng, value, rng.randint(1, 5)) for value in list(values)
    }
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    expected = reference_connected_components(
        [(a, b) for a, b in combinations(values, 2) if hamming_distance(a, b) <= 3]
    )
    assert collect_sorted_rows(
        find_hamming_components(df, len(values), 3, shard_size=16)
    ) == sorted(expected.items())


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    rng = Random(4)
    originals = [random_text(rng, 400) for _ in range(5)]
    texts = [
        replace_words(text, rng.randrange(400)) for text in originals for _ in range(8)
    ]
    texts += [
        *[originals[0].upper()] * 30,
        "one",
        "two Words",
        random_text(rng, 40_000),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, originals[0]),
        *zip(rng.sample(range(1000), len(texts)), texts),
    ]

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        [
            (a, b)
            for a in set(fingerprints)
            for b in set(fingerprints)
            if hamming_distance(a, b) <= 3
        ]
    )
    ids = {
        root: [row[0] for row, value in zip(rows, fingerprints) if roots[value] == root]
        for root in roots.values()
    }
    min_ids = {
        root: min((x for x in group if x is not None), default=None)
        for root, group in ids.items()
    }
    assert len(min_ids) < len(roots)

    docs = documents(spark, rows)
    expected = [
        (doc_id, value, min_ids[roots[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        [(doc_id,) for doc_id in min_ids.values()]
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
