import math

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.embeddings import group_similar_vectors
from tests.llm.corpus import (
    read_sample_table,
    compute_component_ids,
    canonicalize_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_duplicates(ids, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    group_ids = compute_component_ids(ids, adjacency)
    return [
        (vec_id, int(n), group_id, vec_id == group_id)
        for vec_id, n, group_id in zip(ids, adjacency.sum(axis=1) - 1, group_ids)
    ]


@pytest.mark.parametrize("length", [3, 32])
def test_grouping_with_small_tiles_matches_brute_force(spark, many_partitions, length):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(60, length)) * np.geomspace(2, 0.3, length)
    near_threshold = centroids[rng.integers(60, size=500)] + rng.normal(
        scale=0.33, size=(500, length)
    )
    dense_cluster = centroids[0] + rng.normal(scale=0.001, size=(300, length))
    matrix = np.vstack([near_threshold, dense_cluster, near_threshold[[7] * 100]])
    ids = rng.permutation(len(matrix)).tolist()
    vectors = spark.createDataFrame(zip(ids, matrix.tolist()), SCHEMA)
    actual_df = group_similar_vectors(
        vectors, tile_values=(70 if length == 3 else 400) * length
    )
    assert canonicalize_rows(actual_df.collect()) == canonicalize_rows(
        brute_force_duplicates(ids, matrix)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (11, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (12, [1.0, 1.0, 0.0]),
        (13, [-1.0, -1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 12, 13]
    ]
    expected += [
        (10, 3, 10, True),
        (11, 3, 10, False),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    actual_df = group_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert canonicalize_rows(actual_df.collect()) == canonicalize_rows(expected)


def test_empty_table(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_table(sample_dir, "embeddings")
    expected = brute_force_duplicates(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert canonicalize_rows(
        queries.embedding_duplicates(spark, sample_dir).collect()
    ) == canonicalize_rows(expected)
