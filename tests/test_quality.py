"""Tests for modularity, the modularity sweep and agreement metrics between clusterings."""

import random
from fractions import Fraction

import pytest

from cograph.operators import quality, sweep
from cograph.operators.components import connected_components
from tests import brute_force
from tests.support import (
    ISOLATED_VERTICES,
    MIXED_EDGES,
    SQUARE_EDGES,
    TWO_CLUSTER_EDGES,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_graph,
    make_random_edges,
)

ASSIGNMENT_SCHEMA = "id long, cluster_id long"


def make_ranked_edges_df(spark, edges):
    return make_df(
        spark,
        [(rank, *edge) for rank, edge in enumerate(edges, 1)],
        "rank long, src long, dst long",
    )


@pytest.mark.parametrize(
    ("cut", "expected"), [(0, 1 / 4), (1, 19 / 32), (2, 11 / 32), (4, 0.0)]
)
def test_modularity_uses_pruned_graph_degrees(spark, cut, expected):
    pruned = make_graph(spark, SQUARE_EDGES[cut:], range(1, 5))
    assert_rows_equal(
        quality.modularity(pruned, make_graph(spark, SQUARE_EDGES)), [(4, expected)]
    )


def test_closed_form_modularity_matches_pairwise_sum(spark):
    remaining_edges = brute_force.ranking(MIXED_EDGES)[5:]
    pruned = make_graph(
        spark,
        remaining_edges,
        brute_force.build_adjacency(MIXED_EDGES, ISOLATED_VERTICES),
    )
    original = make_graph(spark, MIXED_EDGES, ISOLATED_VERTICES)
    expected = brute_force.cut_modularity(remaining_edges, MIXED_EDGES) | dict.fromkeys(
        ISOLATED_VERTICES, 0.0
    )
    assert_rows_equal(
        quality.cluster_modularity(pruned, original), flatten_to_rows(expected)
    )


def test_removed_edge_counts_as_internal_if_endpoints_stay_connected(spark):
    assignment_df = connected_components(make_graph(spark, SQUARE_EDGES[1:], [5]))
    assert_rows_equal(
        quality.internal_edges(
            make_graph(spark, [*SQUARE_EDGES, (4, 5)]), assignment_df
        ),
        [(1, 4), (5, 0)],
    )


def test_modularity_sweep_matches_known_values(spark):
    ranked_df = make_ranked_edges_df(spark, brute_force.ranking(TWO_CLUSTER_EDGES))
    sweep_df = sweep.modularity_sweep(
        make_graph(spark, TWO_CLUSTER_EDGES, [8]), ranked_df
    )
    cluster_counts = [2, 3, 3, 4, 4, 4, 5, 6, 7, 8]
    scores = [
        Fraction(numerator, 162)
        for numerator in (25, 95, 102, 70, 84, 95, 48, 34, 17, 0)
    ]
    assert_rows_equal(
        sweep_df,
        [(cut, cluster_counts[cut], scores[cut], cut == 2) for cut in range(10)],
    )


@pytest.mark.parametrize(
    "edges", [MIXED_EDGES, make_random_edges(10, 16, 34)], ids=["mixed", "dense"]
)
def test_modularity_sweep_matches_brute_force_for_random_ranking(
    spark, any_bounds, edges
):
    ranked_edges = random.Random(1).sample(edges, len(edges))
    sweep_df = sweep.modularity_sweep(
        make_graph(spark, edges, [-1, -2]), make_ranked_edges_df(spark, ranked_edges)
    )
    assert_rows_equal(sweep_df, brute_force.sweep_cuts(ranked_edges, [-1, -2]))


def test_edgeless_graph_has_one_cut_and_null_modularity(spark):
    graph = make_graph(spark, [], [1, 2])
    assert_rows_equal(
        sweep.modularity_sweep(graph, make_ranked_edges_df(spark, [])),
        [(0, 2, None, True)],
    )
    assert_rows_equal(quality.modularity(graph, graph), [(0, None)])


def test_textbook_modularity_counts_edges_to_unassigned_vertices(spark):
    assignment_df = make_df(
        spark,
        [(1, 10), (2, 10), (3, 10), (4, 11), (5, None), (8, 12), (99, 13)],
        ASSIGNMENT_SCHEMA,
    )
    expected = [
        (10, 3, 3, 1, 3 / 9 - (7 / 18) ** 2, 1 / 7),
        (11, 1, 0, 4, -((4 / 18) ** 2), 1.0),
        (12, 1, 0, 0, 0.0, None),
    ]
    assert_rows_equal(
        quality.textbook_modularity(
            make_graph(spark, TWO_CLUSTER_EDGES, [8]), assignment_df
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([1, 1, 2, 2, 3], [9, 9, 8, 8, None], (4, 1.0, 1.0)),
        ([1, 1, 2, 2], [1, 2, 1, 2], (4, 0.0, -0.5)),
        ([1, 1, 2, 3], [1, 1, 2, 2], (4, 0.8, 4 / 7)),
        ([1, 1, 1], [2, 2, 2], (3, None, None)),
        ([1, 2, 3], [4, 5, 6], (3, 1.0, None)),
        ([1, 1, 1], [4, 5, 6], (3, 0.0, 0.0)),
        ([1], [1], (1, None, None)),
        ([1], [None], (0, None, None)),
    ],
)
def test_partition_agreement(spark, first, second, expected):
    assignments = [
        make_df(spark, enumerate(labels), ASSIGNMENT_SCHEMA)
        for labels in (first, second)
    ]
    assert_rows_equal(quality.partition_agreement(*assignments), [expected])
