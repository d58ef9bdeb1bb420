"""Tests for the KD-tree and the sharded exact top-k inner product search."""

import math
import re
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cograph.llm import kd_tree, queries, vector_search
from cograph.llm.kd_tree import LONG_OVERFLOW_MESSAGE, NO_SCORE, KdTree, Regions
from cograph.llm.vector_search import quantize, top_inner_products
from tests.llm import brute_force
from tests.llm.support import get_executed_plan, fetch_sql_rows, with_clashing_columns
from tests.support import assert_rows_equal, make_df, collect_rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 70),
    st.integers(1, 4),
    st.sampled_from([1, 50, 10**9]),
    st.integers(2, 9),
    st.integers(1, 6),
)
def test_kd_tree_returns_top_k_with_ties_broken_by_id(
    n_points, n_dims, max_abs, leaf_size, k
):
    rng = np.random.default_rng(n_points * k)
    ids = rng.permutation(n_points) - 5
    points = rng.integers(-max_abs, max_abs + 1, (n_points, n_dims))
    neighbor_ids, scores = KdTree.of(ids, points, leaf_size).search(
        ids[:5], points[:5], np.full(n_points, NO_SCORE)[:5], k
    )
    actual = [
        (ids[row], rank + 1, neighbor_ids[row, rank], scores[row, rank])
        for row, rank in np.argwhere(scores != NO_SCORE)
    ]
    vectors = list(zip(ids.tolist(), points.tolist()))
    assert actual == brute_force.top_inner_products(vectors, vectors[:5], k)


def test_search_prunes_nodes_below_kth_score(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    tree = KdTree.of(np.arange(len(points)), points, 16)
    pushed = []
    original_heappush = kd_tree.heapq.heappush
    monkeypatch.setattr(
        kd_tree.heapq,
        "heappush",
        lambda heap, item: (pushed.append(item), original_heappush(heap, item)),
    )
    tree.search(np.array([-1]), np.array([[3, 4]]), np.array([NO_SCORE]), 10)
    assert 1 < len(pushed) < len(tree.low) / 50
    pushed.clear()
    _, scores = tree.search(np.array([-1]), np.array([[3, 4]]), np.array([7000]), 10)
    assert len(pushed) == 1 and (scores == NO_SCORE).all()


def test_regions_are_balanced_with_many_duplicate_points():
    rng = np.random.default_rng(2)
    points = rng.integers(-99, 99, (30_000, 3))
    tiebreakers = rng.integers(-(2**62), 2**62, 30_000)
    points[::3] = 7
    sizes = np.bincount(
        Regions.of(points[:1100], tiebreakers[:1100], 64).find(points, tiebreakers)
    )
    assert len(sizes) == 16 and sizes.max() < 1.5 * sizes.mean()


@pytest.mark.parametrize(
    "components", [40, 1 << 20], ids=["many shards and blocks", "one block"]
)
def test_sharded_search_is_exact_with_many_duplicate_vectors(
    spark, monkeypatch, components
):
    merge_spy = Mock(wraps=vector_search.top_per_group)
    monkeypatch.setattr(vector_search, "top_per_group", merge_spy)
    points = np.random.default_rng(1).integers(-4, 5, (300, 4)).tolist()
    vectors = [
        (vec_id - 20, point if vec_id % 3 else [3, 3, 3, 3])
        for vec_id, point in enumerate(points)
    ]
    input_dfs = make_df(spark, vectors, VECTORS_SCHEMA), make_df(
        spark, vectors[::10], VECTORS_SCHEMA
    )
    result_df = top_inner_products(
        *input_dfs,
        k=7,
        shard_components=components,
        leaf_size=4,
        block_components=components,
    )
    assert_rows_equal(
        result_df, brute_force.top_inner_products(vectors, vectors[::10], 7)
    )
    # Each block takes two search passes, neither of which replicates or shuffles vectors.
    assert merge_spy.call_count >= (16 if components == 40 else 2)
    assert not any(
        re.search("Exchange|Generate|Join", get_executed_plan(call.args[0]))
        for call in merge_spy.call_args_list
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, -3]),
        (2, [5]),
        (3, []),
        (4, [3 * 10**9, 1]),
        (5, [3 * 10**9 - 1, 0, 7]),
        (6, [1] * 3000),
    ]
    valid_rows.append((9, [0, 0, 0, 2**62]))
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None])]
    vectors_df = with_clashing_columns(
        make_df(spark, [*valid_rows, valid_rows[0], *invalid_rows], VECTORS_SCHEMA)
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df),
        brute_force.top_inner_products([*valid_rows, valid_rows[0]], valid_rows, 10),
    )


def test_large_norm_vector_is_a_valid_candidate(spark):
    vectors_df = quantize(
        make_df(
            spark,
            [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [2.0, 0.0])],
            EMBEDDINGS_SCHEMA,
        )
    )
    result_df = top_inner_products(vectors_df, vectors_df.filter("vec_id = 0"))
    assert_rows_equal(
        result_df, [(0, 1, 1, 3 * 10**6 * 1024**2), (0, 2, 2, 2 * 1024**2)]
    )


def test_score_overflow_raises_only_within_top_k(spark):
    vectors_df = make_df(spark, [(1, [-(2**40)]), (2, [5])], VECTORS_SCHEMA)
    assert_rows_equal(
        top_inner_products(
            vectors_df, make_df(spark, [(0, [2**40])], VECTORS_SCHEMA), k=1
        ),
        [(0, 1, 2, 5 * 2**40)],
    )
    for query, k in [(2**40, 2), (-(2**40), 1)]:
        with pytest.raises(PySparkException, match=LONG_OVERFLOW_MESSAGE):
            top_inner_products(
                vectors_df, make_df(spark, [(0, [query])], VECTORS_SCHEMA), k
            )


def test_quantize_floors_values_and_nulls_only_non_finite_vectors(spark):
    rows = [(1, [0.5, -0.0001, 0.9999, -(2.0**53)]), (2, None), (2, [])]
    rows += [
        (3, [3e38, invalid_value])
        for invalid_value in (math.nan, math.inf, -math.inf, None)
    ]
    expected = [(1, [512, -1, 1023, -(2**63)]), (2, None), (2, []), *[(3, None)] * 4]
    assert collect_rows(quantize(make_df(spark, rows, EMBEDDINGS_SCHEMA))) == expected
    with pytest.raises(PySparkException, match=LONG_OVERFLOW_MESSAGE):
        quantize(make_df(spark, [(1, [2.0**53])], EMBEDDINGS_SCHEMA)).collect()


def test_empty_vectors_or_queries_return_no_rows(spark):
    single_row_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(top_inner_products(empty_df, single_row_df), [])
    assert_rows_equal(top_inner_products(single_row_df, empty_df), [])


def test_sample_nearest_vectors_match_brute_force_and_sql(spark, small_dir):
    embeddings = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    actual = sorted(collect_rows(queries.nearest_vectors(spark, small_dir)))
    assert actual == sorted(
        brute_force.top_inner_products(
            vectors, [row for row in vectors if row[0] % 100 == 0], 10
        )
    )
    assert actual == sorted(fetch_sql_rows(small_dir, queries.NEAREST_VECTORS_SQL))
