"""Tests for exact top-k search against a brute-force inner product search."""

import numpy as np
import pytest

from stayframe.frames import create_small_df
from stayframe.llm.mtree import MTree
from stayframe.llm.search import top_k
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_mtree_is_exact_and_prunes_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(16)
    centroids = rng.normal(size=(40, 16)) * 100
    vectors = np.rint(
        centroids[rng.integers(40, size=8000)] + rng.normal(size=(8000, 16)) * 4
    )
    query_ids = np.arange(0, 8000, 100)
    result = MTree(np.arange(8000), vectors, page_entries=32).search(
        query_ids, vectors[query_ids], 5
    )
    assert result.ids.ravel().tolist() == [
        row[2] for row in brute_force_knn(vectors, query_ids, 5)
    ]
    assert result.products_computed < 0.15 * len(query_ids) * len(vectors)


def test_blockwise_search_handles_ties_and_many_duplicates(spark):
    rng = np.random.default_rng(17)
    vectors = rng.integers(-3, 4, (1500, 6)).astype(float)
    vectors[::3], vectors[20] = vectors[0], 0
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        block_vectors=600,
        block_queries=30,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, range(0, 1500, 20), 7
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (4, None),
        (5, [1, None]),
        (6, [np.nan, 1]),
        (7, [1, -np.inf]),
        (None, [9, 9]),
    ]
    rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (8, [-1] * 5000), *invalid_rows]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "id", "score", "rank", "vector"
    )
    actual = collect_sorted_rows(
        top_k(vectors_df.filter("vec_id IN (1, 3, 5, 6)"), vectors_df)
    )
    assert actual[:3] == [(1, 1, 2, 3), (1, 2, 3, 0), (1, 3, 8, -3)]
    assert actual[3:] == [(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 8, 0)]


@pytest.mark.parametrize(("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_handles_empty_queries_or_vectors(spark, queries, vectors):
    assert top_k(
        *(create_small_df(spark, rows, SCHEMA) for rows in (queries, vectors))
    ).isEmpty()
