"""Test top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from lapledger.llm.top_k import quantize, find_top_inner_products
from tests.llm.support import create_df
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scores = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in filter_valid(candidates)
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    queries_df, candidates_df = (
        create_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, candidates)
    )
    result_df = find_top_inner_products(queries_df, candidates_df, k, **options)
    assert_same_rows(result_df, brute_force_top_k(queries, candidates, k))


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("length_spread, block_rows", [(0.0, 600), (1.5, 30)])
def test_search_is_exact_with_similar_and_skewed_norms(
    spark, length_spread, block_rows
):
    rng = np.random.default_rng(7)
    base_vectors = (
        rng.normal(size=(2000, 8)) * [9, 6, 3, 1, 1, 1, 1, 1] @ rng.normal(size=(8, 8))
    )
    matrix = (base_vectors * rng.lognormal(-2, length_spread, (2000, 1))).astype(int)
    matrix[::3] = matrix[1]
    rows = list(zip(rng.permutation(2000).tolist(), matrix.tolist()))
    assert_matches_brute_force(
        spark, rows[:70], rows, 5, block_components=8 * block_rows
    )


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [0, 0]),
        (-1, [-3, 1]),
        (2, [2]),
        (2, [2]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    rows += [(None, [1, 1]), (6, [2**30 + 1, -(2**30)])]
    assert_matches_brute_force(spark, [*rows, (9, [1, 2, 3])], rows, 20)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.999, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<float>"
    )
    assert collect_rows(vectors_df.select(quantize("x", 64))) == [
        ([63, -1],),
        *[(None,)] * 4,
    ]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, [1])], 3)
    assert_matches_brute_force(spark, [(1, [1])], [], 3)
