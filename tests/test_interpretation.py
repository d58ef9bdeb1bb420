"""Tests for cluster interpretation: top products, member roles and shared products per edge."""

from cograph.operators import interpretation
from tests.support import (
    TWO_CLUSTER_EDGES,
    assert_rows_equal,
    make_df,
    make_graph,
    make_interactions_df,
)


def test_lift_uses_all_users_as_baseline(spark):
    pairs = [
        (1, 10),
        (1, 10),
        (1, 9),
        (1, 11),
        (2, 10),
        (2, 11),
        (2, 12),
        (3, 10),
        (4, 5),
    ]
    assignment = make_df(
        spark, [(1, 1), (2, 1), (3, 3), (4, 4)], "id long, cluster_id long"
    )
    actual = interpretation.cluster_top_products(
        assignment, make_interactions_df(spark, pairs)
    )
    assert_rows_equal(
        actual, [(1, 10, 1, 2, 4 / 3), (1, 11, 2, 2, 2.0), (1, 9, 3, 1, 2.0)]
    )


def test_only_bridge_endpoints_have_nonzero_participation(spark):
    assignment = make_df(
        spark, enumerate([1, 1, 1, 4, 4, 4, 4, 8], 1), "id long, cluster_id long"
    )
    triangle = [
        (1, 1, 2, 2, 0.0, 0.0),
        (2, 1, 3, 2, 0.0, 4 / 9),
        (3, 1, 2, 2, 0.0, 0.0),
    ]
    diamond = [
        (4, 4, 4, 3, 1.0, 3 / 8),
        (5, 4, 2, 2, -1.0, 0.0),
        (6, 4, 3, 3, 1.0, 0.0),
        (7, 4, 2, 2, -1.0, 0.0),
    ]
    assert_rows_equal(
        interpretation.member_roles(
            make_graph(spark, TWO_CLUSTER_EDGES, [8]), assignment
        ),
        triangle + diamond,
    )


def test_edge_products_count_all_distinct_raters(spark):
    pairs = make_interactions_df(
        spark,
        [(1, 10), (1, 10), (2, 10), (3, 10), (None, 10), (1, 11), (2, 11), (2, 12)],
    )
    actual = interpretation.edge_products(
        make_graph(spark, [(1, 2), (3, 4)]).edges, pairs
    )
    assert_rows_equal(actual, [(1, 2, 10, 3), (1, 2, 11, 2)])
