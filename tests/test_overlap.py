"""Tests for pairwise overlaps, the co-rating graph and its edge threshold."""

from collections import Counter

import pytest

from cograph.operators import overlap, projection, thresholds
from cograph.operators.holdings import common_products, holdings
from cograph.operators.overlap_index import build_overlap_index, with_popularity
from cograph.session import session_settings
from cograph.settings import HOT_GROUP_ROWS
from tests import brute_force
from tests.support import (
    LARGE_ID,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_interactions_df,
    make_random_edges,
    collect_rows,
    make_skewed_pairs,
)

# Catches using > instead of >=, counting duplicates, dropping isolated users and sorting IDs lexicographically.
BOUNDARY_PAIRS = [
    *((1, product) for product in range(1, 8)),
    *((2, product) for product in range(1, 9)),
    *((3, product) for product in [*range(1, 7)] * 2),
    *((10, product) for product in range(2, 9)),
    *[(4, 99), (4, 100), (5, None), (None, 1)],
]


def test_exactly_seven_distinct_shared_products_create_an_edge(spark, any_bounds):
    graph = projection.build_graph(make_interactions_df(spark, BOUNDARY_PAIRS))
    assert_rows_equal(graph.edges, [(1, 2), (2, 10)])
    assert_rows_equal(graph.vertices, [(1,), (2,), (3,), (4,), (10,)])


@pytest.mark.parametrize("hot_rows", [3, 12, 24])
@pytest.mark.parametrize("min_shared", [1, 2, 3, 5])
def test_overlaps_are_exact_for_any_mix_of_light_and_heavy_users(
    spark, hot_rows, min_shared
):
    pairs = make_skewed_pairs(min_shared)
    with session_settings(spark, {HOT_GROUP_ROWS.key: hot_rows}):
        actual = overlap.pair_overlap(make_interactions_df(spark, pairs), min_shared)
    assert_rows_equal(
        actual, flatten_to_rows(brute_force.count_shared_products(pairs, min_shared))
    )


def test_equally_popular_products_are_counted_once(spark, tight_bounds):
    pairs = [
        (user, product) for user in range(6) for product in range(6) if user != product
    ]
    assert_rows_equal(
        overlap.pair_overlap(make_interactions_df(spark, pairs), 4),
        flatten_to_rows(brute_force.count_shared_products(pairs, 4)),
    )


def test_most_popular_products_are_excluded_from_candidate_generation(spark):
    interactions = spark.range(20_000).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L, id div 2)) AS product_id"
    )
    index = build_overlap_index(with_popularity(interactions), 3)
    assert index.probes().filter("product_id < 0").isEmpty()
    assert_rows_equal(
        index.verified(index.candidates()).groupBy("shared").count(), [(3, 10_000)]
    )


def test_rejects_min_shared_below_one(spark):
    with pytest.raises(ValueError, match="min_shared"):
        overlap.pair_overlap(make_interactions_df(spark, BOUNDARY_PAIRS), 0)


def test_overlaps_for_selected_users(spark, any_bounds):
    pairs = make_skewed_pairs(7)
    selected_ids = {1, 5, 8, 12345}
    users = make_df(spark, [(user,) for user in selected_ids], "user_id long")
    expected = [
        row
        for row in flatten_to_rows(brute_force.count_shared_products(pairs, 3))
        if selected_ids & set(row[:2])
    ]
    assert_rows_equal(
        overlap.overlap_around(make_interactions_df(spark, pairs), users, 3), expected
    )


def test_common_products(spark):
    pairs = make_skewed_pairs(8)
    user_pairs = [(1, 2), (3, LARGE_ID), (4, 12345)]
    products_by_user = brute_force.group_products_by_user(pairs)
    holdings_df = holdings(make_interactions_df(spark, pairs))
    actual = common_products(
        make_df(spark, user_pairs, "src long, dst long"), holdings_df
    )
    expected = [
        (a, b, product)
        for a, b in user_pairs
        for product in products_by_user[a] & products_by_user.get(b, set())
    ]
    assert_rows_equal(actual.select("src", "dst", "product_id"), expected)


def test_product_sets_are_distinct_and_numerically_ordered(spark):
    product_sets = projection.user_item_sets(
        make_interactions_df(spark, BOUNDARY_PAIRS)
    )
    assert_rows_equal(
        product_sets.filter("user_id IN (3, 4, 5)"),
        [(3, 6, "1,2,3,4,5,6"), (4, 2, "99,100")],
    )


def test_product_graph_is_bipartite_projection_onto_products(spark, tight_bounds):
    pairs = make_skewed_pairs(9)
    expected = brute_force.count_shared_products([pair[::-1] for pair in pairs], 4)
    assert_rows_equal(
        projection.product_graph(make_interactions_df(spark, pairs), 4),
        flatten_to_rows(expected),
    )


def test_pair_loads_do_not_overflow(spark):
    raters = spark.range(100_000).selectExpr("id AS user_id", "1L AS product_id")
    raters = raters.union(make_interactions_df(spark, [(1, 2)]))
    assert_rows_equal(
        projection.product_pair_load(raters),
        [(1, 100_000, 4_999_950_000, 1.0), (2, 1, 0, 0.0)],
    )
    assert_rows_equal(
        projection.product_pair_load(make_interactions_df(spark, [(1, 2)])),
        [(2, 1, 0, None)],
    )


def test_backbone_is_maximum_spanning_forest(spark, any_bounds):
    weights = {edge: 3 + sum(edge) % 3 for edge in make_random_edges(2, 40, 90)}
    backbone = thresholds.overlap_backbone(
        make_df(spark, flatten_to_rows(weights), "src long, dst long, shared long")
    )
    assert_rows_equal(
        backbone, flatten_to_rows(brute_force.maximum_spanning_forest(weights))
    )


def test_profile_reports_zeros_for_thresholds_without_edges(spark):
    pairs, expected = make_skewed_pairs(3), []
    for threshold in range(2, 15):
        edges = brute_force.count_shared_products(pairs, threshold)
        component_sizes = Counter(brute_force.connected_components(edges).values())
        expected.append(
            (
                threshold,
                len(edges),
                component_sizes.total(),
                len(component_sizes),
                max(component_sizes.values(), default=0),
            )
        )
    assert expected[-1] == (14, 0, 0, 0, 0)
    assert_rows_equal(
        thresholds.threshold_profile(make_interactions_df(spark, pairs), 2, 14),
        expected,
    )


@pytest.mark.parametrize("wanted", [1, 4, 60, 10_000])
def test_threshold_equals_kth_largest_overlap(spark, wanted):
    pairs = make_skewed_pairs(4)
    sorted_overlaps = sorted(
        brute_force.count_shared_products(pairs, 1).values(), reverse=True
    )
    graph, min_shared = thresholds.strongest_pairs_graph(
        make_interactions_df(spark, pairs), wanted
    )
    assert min_shared == (
        sorted_overlaps[wanted - 1] if wanted <= len(sorted_overlaps) else 1
    )
    assert set(collect_rows(graph.edges)) == set(
        brute_force.count_shared_products(pairs, min_shared)
    )
