"""Test near-duplicate vector detection against the full cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.nn_descent import (
    NNDescentConfig,
    RecallError,
    find_near_duplicate_vectors,
)
from tests.llm.support import find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(sizes_and_spreads, dimensions=24):
    rng = np.random.default_rng(0)
    clusters = [
        rng.standard_normal(dimensions)
        + spread * rng.standard_normal((size, dimensions))
        for size, spread in sizes_and_spreads
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def make_boundary_vectors(cluster, count):
    """Generate vectors around a dense cluster, each just similar enough to match its nearest member."""
    unit_vectors = cluster / np.linalg.norm(
        cluster.astype(float), axis=1, keepdims=True
    )
    centroid = unit_vectors.mean(axis=0)
    directions = np.random.default_rng(1).standard_normal((count, len(centroid)))
    low = np.zeros((count, 1))
    high = np.ones((count, 1))
    for _ in range(30):
        mid = (low + high) / 2
        boundary_vectors = centroid + mid * directions
        boundary_vectors /= np.linalg.norm(boundary_vectors, axis=1, keepdims=True)
        is_match = (boundary_vectors @ unit_vectors.T).max(
            axis=1, keepdims=True
        ) >= 0.95005
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid)
    return boundary_vectors


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, row.sum() - 1, component_ids[i], component_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]


def collect_near_duplicates(spark, vectors, config):
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    return sorted(find_near_duplicate_vectors(vectors_df, config).collect())


def test_duplicates_cliques_and_sparse_clusters_match_brute_force(spark):
    cluster_specs = [(200, 0), (400, 0.03), (1100, 0.22), (20, 0.05), (10, 0.05)]
    vectors = make_clustered_vectors(cluster_specs + [(2, 0.1)] * 60 + [(1, 0)] * 500)
    actual = collect_near_duplicates(spark, vectors, NNDescentConfig())
    assert [row[:4] for row in actual] == brute_force_dedup(vectors)
    assert actual[0].audit_recall == 1


def test_nn_descent_recovers_neighbours_missed_by_initialization(spark):
    vectors = make_clustered_vectors([(20, 0.08)] * 30)
    # Two trees with a leaf size of 4 initialize each vector with at most 6 of its 19 neighbours.
    actual = collect_near_duplicates(
        spark,
        vectors,
        NNDescentConfig(trees=2, leaf_size=4, min_recall=0.5, attempts=1),
    )
    recalls = [
        row.n_links / expected_links
        for row, (_, expected_links, *_) in zip(actual, brute_force_dedup(vectors))
    ]
    assert max(recalls) <= 1 and 0.9 < np.mean(recalls) == pytest.approx(
        actual[0].audit_recall
    )


def test_recall_audit_retries_with_more_trees_or_raises(spark):
    vectors = make_clustered_vectors([(2, 0.22)] * 300, dimensions=64)
    low_recall_params = {
        "trees": 1,
        "leaf_size": 16,
        "neighbours": 2,
        "min_recall": 0.75,
    }
    with pytest.raises(RecallError):
        collect_near_duplicates(
            spark, vectors, NNDescentConfig(**low_recall_params, attempts=1)
        )
    actual = collect_near_duplicates(
        spark, vectors, NNDescentConfig(**low_recall_params)
    )
    assert sum(row.n_links for row in actual) >= 0.75 * sum(
        row[1] for row in brute_force_dedup(vectors)
    )


@pytest.mark.parametrize("size", [7, 10])
def test_counts_all_links_between_connected_dense_clusters(spark, size):
    centroids = np.repeat([[1, 0] + [0] * 22, [1, 0.2] + [0] * 22], size, axis=0)
    noise = 0.001 * np.random.default_rng(0).standard_normal(centroids.shape)
    actual = collect_near_duplicates(
        spark,
        (centroids + noise).astype(np.float32),
        NNDescentConfig(attempts=1, min_recall=0),
    )
    assert {(row.n_links, row.component_id) for row in actual} == {(2 * size - 1, 0)}


@pytest.mark.parametrize(("size", "twins"), [(250, 1), (2000, 1), (2000, 26)])
def test_boundary_vectors_stay_linked_to_dense_cluster(spark, size, twins):
    cluster = make_clustered_vectors([(size, 0.05)], dimensions=64)
    # Enough near duplicates fill each other's neighbour lists, displacing all cluster members.
    boundary_vectors = np.repeat(
        make_boundary_vectors(cluster, 300 // twins), twins, axis=0
    )
    boundary_vectors += 1e-6 * np.random.default_rng(2).standard_normal(
        boundary_vectors.shape
    )
    vectors = np.vstack([cluster, boundary_vectors]).astype(np.float32)
    actual = collect_near_duplicates(
        spark, vectors, NNDescentConfig(trees=2, attempts=1, min_recall=0)
    )
    assert sum(row.component_id != 0 for row in actual) == 0
    assert [row[:4] for row in actual] == brute_force_dedup(vectors)


def test_dense_cluster_does_not_mask_low_recall_for_other_vectors(spark):
    vectors = make_clustered_vectors(
        [(1500, 0.02)] + [(2, 0.21)] * 30 + [(1, 0)] * 1000, dimensions=64
    )
    low_recall_params = {"trees": 2, "leaf_size": 16, "neighbours": 2}
    with pytest.raises(RecallError):
        collect_near_duplicates(
            spark, vectors, NNDescentConfig(**low_recall_params, attempts=1)
        )
    actual = collect_near_duplicates(
        spark, vectors, NNDescentConfig(**low_recall_params)
    )
    pair_link_counts = [
        actual[i].n_links
        for i, expected_links, *_ in brute_force_dedup(vectors)
        if expected_links == 1
    ]
    assert np.mean(pair_link_counts) >= 0.95


def test_handles_edge_case_vectors_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
    ]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, None),
        (21, [3e38, 1.0]),
        (22, [1e-44, -0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    vectors_df = vectors_df.withColumns(
        {name: F.lit("x") for name in ("node", "vector", "n_links")}
    )
    actual = Counter(
        row[:4] for row in find_near_duplicate_vectors(vectors_df).collect()
    )
    singleton_rows = [
        (i, 0, i, True) for i in [*range(len(invalid_vectors)), None, 30, 31]
    ]
    linked_rows = [(20, 2, 20, True)] * 3 + [(21, 2, 20, False), (22, 2, 20, False)]
    assert actual == Counter(singleton_rows + linked_rows)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )
