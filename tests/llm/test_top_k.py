"""Tests for the Voronoi-partitioned top-k join, checked against brute-force inner product search."""

import math
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.llm import queries
from matchlake.llm.top_k import quantize, replicate_to_groups, top_k_inner_product
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents

SCHEMA = "vec_id bigint, values array<bigint>"


def brute_force(
    query_rows: list[tuple], data: list[tuple], k: int, exclude_own_id: bool
) -> list[tuple]:
    query_rows, data = (
        [r for r in rows if None not in r and None not in r[1]]
        for rows in (query_rows, data)
    )
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data
            if not (exclude_own_id and vec_id == query_id)
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def generate_clustered_vectors(rng: Random, count: int) -> list[tuple]:
    centroids = [[rng.randint(-100, 100) for _ in range(12)] for _ in range(15)]
    return [
        (vec_id, [x + rng.randint(-4, 4) for x in rng.choice(centroids)])
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(
    ("k", "exclude_own_id", "group_rows"), [(5, True, 40), (2, False, 1000)]
)
def test_results_match_brute_force(spark, k, exclude_own_id, group_rows):
    rows = generate_clustered_vectors(Random(1), 400)
    edge_cases = [
        (None, [1]),
        (900, None),
        (901, [1, None]),
        (902, []),
        (903, [0] * 12),
        (904, [-3, 2]),
    ]
    edge_cases += [(905, [9] * 14)] * 2
    data = [*rows, *edge_cases, *((1000 + i, rows[0][1]) for i in range(200))]
    query_rows = [*data[::9], *edge_cases]
    input_dfs = (
        documents(spark, input_rows, SCHEMA) for input_rows in (query_rows, data)
    )
    result_df = top_k_inner_product(
        *input_dfs, k, exclude_own_id, group_rows=group_rows, vector_column="values"
    )
    assert collect_sorted_rows(result_df) == brute_force(
        query_rows, data, k, exclude_own_id
    )


def test_rows_are_replicated_only_to_candidate_groups(spark):
    df = spark.createDataFrame(
        generate_clustered_vectors(Random(2), 1500), "id bigint, vector array<bigint>"
    )
    query_df, candidate_df = replicate_to_groups(
        df, df, k=3, exclude_own_id=True, max_pivots=100, group_rows=50
    )
    num_groups = 1500 // 50
    assert max(query_df.count(), candidate_df.count()) < 1500 * num_groups / 3


@pytest.mark.parametrize(
    ("asking", "data"),
    [
        ([(1, [2**30, 1])], [(1, [1, 1]), (2, [-(2**30), -2]), (3, [-(2**30), -1])]),
        ([], [(1, [1])]),
        ([(1, [1])], []),
    ],
    ids=["few rows with large negative scores", "no queries", "no data"],
)
def test_small_and_empty_inputs_match_brute_force(spark, asking, data):
    input_dfs = (documents(spark, input_rows, SCHEMA) for input_rows in (asking, data))
    assert collect_sorted_rows(
        top_k_inner_product(*input_dfs, 5, True, vector_column="values")
    ) == brute_force(asking, data, 5, True)


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    vectors = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert vectors.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_vectors_match_brute_force_on_sample_embeddings(spark, sample_folder):
    embeddings = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pylist()
    data = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = brute_force([row for row in data if row[0] % 50 == 0], data, 5, True)
    assert (
        collect_sorted_rows(queries.nearest_vectors(spark, sample_folder)) == expected
    )
