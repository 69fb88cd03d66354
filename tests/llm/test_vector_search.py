"""Test that vector search matches brute force exactly while reading few full-precision vectors."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows
from tillhouse.llm import vector_search
from tillhouse.llm.vector_search import build_approximation_file, top_inner_products


def brute_force_top_k(candidates, queries, k):
    scores_by_query = {}
    for query_id, query in queries:
        for vec_id, vector in candidates:
            if vec_id != query_id:
                scores, score = scores_by_query.setdefault(query_id, {}), sum(
                    x * y for x, y in zip(query, vector)
                )
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        )
    ]


@pytest.mark.parametrize(("bits", "spread"), [(2, 3), (8, 10**9)])
def test_top_k_matches_brute_force_across_blocks_with_ties_and_duplicates(
    spark, bits, spread
):
    vectors = np.random.default_rng(1).integers(-spread, spread, (300, 6)).tolist()
    rows = list(enumerate([*vectors, *[vectors[0]] * 150, [0] * 6]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        build_approximation_file(df, bits),
        df.filter("vec_id % 3 = 0"),
        5,
        block_components=600,
    )
    assert_rows(result_df, brute_force_top_k(rows, rows[::3], 5))


def test_skips_invalid_rows_and_deduplicates_matches(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.5, 8.0]),
        (4, [2.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    df = df.selectExpr("*", "'x' AS id", "'y' AS vector", "0 AS score")
    assert_rows(
        top_inner_products(build_approximation_file(df), df),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )
    assert_rows(top_inner_products(build_approximation_file(df), df.limit(0)), [])
    assert_rows(top_inner_products(build_approximation_file(df.limit(0)), df), [])


def test_upper_bounds_are_valid_and_prune_most_candidates():
    vectors = np.random.default_rng(2).uniform(-1, 1, (5000, 32))
    grid = vector_search.QuantizationGrid(np.full(32, -1.0), np.full(32, 2 / 256), 256)
    upper_bounds = vector_search.compute_upper_bounds(
        grid, vector_search.assign_cells(grid, vectors), vectors[:1]
    )[0]
    ids, _, num_reads = vector_search.scan_with_early_stopping(
        vectors[0], upper_bounds, np.arange(5000), vectors, 10
    )
    assert (upper_bounds >= vectors @ vectors[0]).all()
    assert list(ids) == list(np.argsort(-vectors @ vectors[0])[:10])
    assert num_reads < 50
