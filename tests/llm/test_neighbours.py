"""Tests for top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import table, with_clashing_columns
from tocsin.llm.kd_tree import NO_SCORE, TopKResults, build_tree, iter_candidate_leaves
from tocsin.llm.neighbours import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (negated_score, neighbour_id) in enumerate(
            sorted(scored)[:k], start=1
        ):
            yield query_id, rank, neighbour_id, -negated_score


@pytest.mark.parametrize(
    "dimensions, reach", [(2, 3), (3, 1000), (40, 500), (4, 2**29)]
)
def test_matches_brute_force_with_many_ties_shards_and_blocks(spark, dimensions, reach):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-reach, reach, (900, dimensions))
    vectors[::3] = vectors[0]
    rows = list(zip((rng.permutation(900) - 450).tolist(), vectors.tolist()))
    result = top_inner_products(
        table(spark, VECTOR_SCHEMA, rows),
        table(spark, VECTOR_SCHEMA, rows[::20]),
        k=7,
        shard_rows=80,
        block_rows=16,
        leaf_rows=4,
    )
    assert collect_sorted_tuples(result) == sorted(
        brute_force_top_k(rows, rows[::20], 7)
    )


@pytest.mark.parametrize("matrix_bytes", [16 * 700, 1 << 20])
def test_many_queries_match_brute_force_in_one_block_or_split_by_size(
    spark, matrix_bytes
):
    vectors = np.random.default_rng(0).integers(-50, 50, (2500, 2))
    rows = list(enumerate(vectors.tolist()))
    candidates = table(spark, VECTOR_SCHEMA, rows[:60])
    queries = table(spark, VECTOR_SCHEMA, rows)
    result = top_inner_products(candidates, queries, k=2, matrix_bytes=matrix_bytes)
    assert collect_sorted_tuples(result) == sorted(
        brute_force_top_k(rows[:60], rows, 2)
    )


def test_bounding_boxes_and_score_lower_bound_prune_most_leaves():
    points = np.random.default_rng(0).normal(0, 1000, (8192, 3)).round()
    tree = build_tree(points, np.arange(len(points)), 16)
    query = points[:1]

    def search(min_score):
        top_k = TopKResults(np.array([min_score]), 5)
        n_visited = 0
        for rows, active_queries in iter_candidate_leaves(tree, query, top_k.floors):
            top_k.offer(active_queries, rows, (query @ points[rows].T).astype(np.int64))
            n_visited += 1
        return top_k.scores[0].tolist(), n_visited

    scores, n_visited = search(NO_SCORE)
    assert scores == sorted(points @ query[0], reverse=True)[:5]
    assert search(scores[0])[1] < n_visited < 512 / 10


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 9]),
        (4, [0, 1]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    vectors = with_clashing_columns(table(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted_tuples(top_inner_products(vectors, vectors)) == sorted(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    single_row_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(vectors, queries).isEmpty()


def test_score_overflow_raises(spark):
    vectors = table(spark, VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="do not fit"):
        top_inner_products(vectors, vectors).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 0.0009], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(spark, "n long, x array<float>", enumerate(vectors))
    actual = [
        vector
        for _, vector in collect_sorted_tuples(df.select("n", quantize(col("x"), 1024)))
    ]
    assert actual == [[512, -1, 0], [], None, None, None, None]
