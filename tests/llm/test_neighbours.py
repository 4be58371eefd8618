"""Tests comparing nearest-neighbour search with a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import create_df
from wellspark.llm.kmeans_tree import KMeansTree
from wellspark.llm.neighbours import SearchConfig, find_nearest_neighbours


def table(spark, rows):
    vectors_df = create_df(
        spark, "vec_id long, embedding array<double>", rows
    ).repartition(3)
    return vectors_df.selectExpr(
        "*", "'x' AS leaf", "'x' AS norm", "'x' AS lot", "'x' AS score"
    )


def search(spark, rows, **config_kwargs):
    vectors_df = table(spark, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), SearchConfig(**config_kwargs)
    )
    return neighbours_df.orderBy("query_id", "rank").collect()


def inner_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_neighbours(rows, k):
    for query_id, query in sorted(
        {(n, tuple(vector)) for n, vector in rows if n % 20 == 0}
    ):
        candidates = sorted(
            (-inner_product(query, vector), n) for n, vector in rows if n != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("spread, most_visits", [(0.3, 12), (30, 90)])
def test_calibration_meets_target_recall_with_bounded_leaf_visits(
    spark, spread, most_visits
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)]
    points = (centroids + spread * rng.normal(size=(4000, 16))) * rng.uniform(
        1, 2, (4000, 1)
    )
    rows = list(enumerate(points.tolist()))
    neighbours = search(
        spark,
        rows,
        k=10,
        sample_rows=2000,
        calibration_queries=80,
        leaf_rows=32,
        block_rows=100,
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, 10)
    }
    assert len(neighbours) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(expected)
    assert (
        neighbours[0].leaf_visits <= most_visits
        and neighbours[0].calibrated_recall >= 0.95
    )

    neg_scores_by_query = defaultdict(list)
    for row in neighbours:
        assert row.score == inner_product(rows[row.query_id][1], rows[row.vec_id][1])
        neg_scores_by_query[row.query_id].append(-row.score)
    assert all(scores == sorted(scores) for scores in neg_scores_by_query.values())


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, rng.normal(size=3).tolist() if n % 4 else [3.1, 0.7, 1.9])
        for n in range(900)
    ]
    neighbours = search(spark, rows, recall=1, block_rows=16)
    assert [row[:4] for row in neighbours] == list(brute_force_neighbours(rows, 20))


def test_edge_case_vectors(spark):
    valid_rows = [
        *[(0, [1.0, 0.0])] * 2,
        (1, [2.0]),
        (2, [-1.0, 5.0, 1.0]),
        (-20, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    assert [row[:4] for row in search(spark, rows)] == list(
        brute_force_neighbours(valid_rows, 20)
    )


def test_empty_table_and_single_vector(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0])]) == []


def test_deep_tree_traversal_visits_each_leaf_once():
    points = np.random.default_rng(2).normal(size=(500, 4))
    tree = KMeansTree.fit(points, leaf_points=5, branching=3)
    assert len(tree.leaf_numbers) > 60
    assert set(tree.leaves_of(points).tolist()) <= set(tree.leaf_numbers.values())
    assert sorted(tree.best_bins(points[0])) == list(range(len(tree.leaf_numbers)))
