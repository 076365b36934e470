"""Tests that dual-tree top-k search is exact for any block size and prunes clustered data."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from carelake.llm import queries
from carelake.llm.cover_tree import CoverTree, dual_tree_search
from carelake.llm.top_k import top_k_search
from tests.llm.corpus import EMBEDDINGS_SCHEMA, run_sql_definition, make_dataframe
from tests.support import assert_same_rows, assert_same_table, executed_plan


def brute_force_top_k(points: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query in query_ids.tolist():
        scores = points @ points[query]
        top_k = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ][:k]
        neighbours += [
            (query, rank, row, float(scores[row])) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def make_clustered_points(size: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-100, 100, (30, 8))
    return centres[rng.integers(0, 30, size)] + rng.integers(0, spread, (size, 8)) * 1.0


def test_neighbours_match_sql_definition(spark, corpus):
    neighbours_df = queries.nearest_embeddings(spark, corpus)
    assert_same_table(neighbours_df, run_sql_definition("nearest_embeddings", corpus))
    assert "Join" not in executed_plan(neighbours_df)


@pytest.mark.parametrize("block_rows, leaf_size", [(40, 4), (1000, 1), (1000, 64)])
def test_ranking_matches_brute_force_with_ties_and_duplicates(
    spark, block_rows, leaf_size
):
    points = make_clustered_points(300, spread=2)
    points[::3] = points[0]
    vectors = make_dataframe(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    neighbours_df = top_k_search(
        vectors.filter("vec_id % 5 = 0"), vectors, 7, block_rows, leaf_size
    )
    assert_same_rows(neighbours_df, brute_force_top_k(points, np.arange(0, 300, 5), 7))


def test_deduplicates_rows_and_zero_pads_short_vectors(spark):
    vectors = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, -1] + [5] * 9000),
    ]
    vectors = make_dataframe(spark, vectors, EMBEDDINGS_SCHEMA)
    neighbours_df = top_k_search(vectors.filter("vec_id = 1"), vectors)
    assert_same_rows(neighbours_df, [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)])


def test_most_pairs_of_clustered_vectors_are_pruned():
    points = make_clustered_points(6000, spread=6)
    query_ids = np.arange(0, 6000, 10)
    trees = CoverTree(points[query_ids], 16), CoverTree(points, 16)
    result = dual_tree_search(*trees, 5, query_ids, np.arange(6000))
    expected = {
        (query, row) for query, _, row, _ in brute_force_top_k(points, query_ids, 5)
    }
    assert set(zip(query_ids[result.query_rows], result.data_rows)) == expected
    assert result.pairs_scored < 0.15 * len(query_ids) * len(points)


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree(make_clustered_points(500, spread=40), 2)
    stack = [tree.root]
    while stack:
        node = stack.pop()
        stack += node.children
        distances = np.linalg.norm(tree.points[node.rows] - node.centre, axis=1)
        assert distances.min() == 0 and distances.max() == pytest.approx(node.radius)
        assert not node.children or (node.children[0].centre == node.centre).all()
        for child_a, child_b in itertools.combinations(node.children, 2):
            assert np.linalg.norm(child_a.centre - child_b.centre) > node.radius / 2
