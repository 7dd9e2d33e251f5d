"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_tuples
from threadmart.llm import queries
from threadmart.llm.neighbours import RELAXATION, find_nearest_neighbours, recall
from threadmart.llm.tables import read_table
from threadmart.llm.vantage_tree import NearestNeighborSearch, VantageTree

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids: list[int]
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.linalg.norm(matrix, axis=1)
    neighbours = []
    for query_id in query_ids:
        scores = (
            (matrix * vectors[query_id]).sum(axis=1)
            / norms
            / np.linalg.norm(vectors[query_id])
        )
        top_indices = [i for i in np.lexsort((ids, -scores))[:6] if ids[i] != query_id][
            :5
        ]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return neighbours


def make_clustered_vectors(
    count: int, dimensions: int, spread: float = 0.3
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, dimensions))
    return centroids[np.arange(count) % 30] + spread * rng.normal(
        size=(count, dimensions)
    )


@pytest.mark.parametrize(("dimensions", "spread"), [(3, 0.3), (8, 9.0), (32, 0.3)])
def test_tree_pruning_is_exact_at_factor_one_and_relaxation_reduces_comparisons(
    dimensions, spread
):
    vectors = make_clustered_vectors(6000, dimensions, spread)
    ids = np.arange(6000)
    ground_truth = np.array(
        [
            row[2]
            for row in brute_force_neighbours(
                dict(enumerate(vectors)), list(range(100))
            )
        ]
    ).reshape(100, 5)
    tree = VantageTree(ids, vectors, leaf_points=32)
    exact, default, aggressive = (
        NearestNeighborSearch(tree, ids[:100], vectors[:100], 5, factor)
        for factor in (1, RELAXATION, 20)
    )
    assert (exact.neighbours == ground_truth).all()
    assert (
        aggressive.comparisons
        < default.comparisons
        < exact.comparisons
        < 100 * 6000 * 0.6
    )
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(default.neighbours, ground_truth)
            ]
        )
        >= 0.95
    )


def test_search_is_exact_across_shards_and_blocks_and_breaks_ties_by_lowest_id(spark):
    vectors = make_clustered_vectors(1500, 6)
    vectors[::3] = vectors[0]
    embeddings_df = create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 50 = 0"),
        5,
        1,
        shard_values=9000,
        block_values=800,
    )
    assert_same_rows(
        collect_tuples(neighbours_df),
        brute_force_neighbours(dict(enumerate(vectors)), list(range(0, 1500, 50))),
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (1, [1e200, 0.0]),
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [-2.0, 0.0]),
        (3, [5.0, 5.0]),
    ]
    edge_case_df = create_df(spark, EMBEDDING_SCHEMA, rows).selectExpr(
        "*", "'x' as id", "1 as score", "2 as shard"
    )
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(
        collect_tuples(find_nearest_neighbours(edge_case_df, edge_case_df)), expected
    )
    assert (
        find_nearest_neighbours(edge_case_df.limit(0), edge_case_df).collect()
        == find_nearest_neighbours(edge_case_df, edge_case_df.limit(0)).collect()
        == []
    )


def test_meets_target_recall_on_sample_data(spark, data_dir):
    rows = collect_tuples(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = {vec_id: np.array(embedding) for vec_id, embedding in rows}
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    neighbours_df = queries.vector_neighbours(spark, data_dir)
    assert (
        recall(
            neighbours_df,
            create_df(
                spark,
                "query_id long, rank int, vec_id long, score double",
                ground_truth,
            ),
        )
        >= 0.9
    )
