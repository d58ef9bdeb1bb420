"""Tests for edge lists, components, triangles, k-cores, bridges and articulation points."""

import pytest

from cograph.graph import Graph, canonical_edges
from cograph.operators import cohesion, components, structure, triangles
from tests import brute_force
from tests.support import (
    LARGE_ID,
    ISOLATED_VERTICES,
    MIXED_EDGES,
    TWO_CLUSTER_EDGES,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_graph,
    make_random_edges,
)

RAW_EDGES = [
    (10, 9, "a"),
    (9, 10, None),
    (9, 10, None),
    (LARGE_ID, 9, "b"),
    (3, 3, "c"),
    (None, 4, "d"),
    (5, None, "e"),
]
RAW_SCHEMA = "src long, dst long, note string"


def test_canonical_edges_preserves_duplicates_self_loops_and_extra_columns(spark):
    expected = [
        (9, 10, "a"),
        (9, 10, None),
        (9, 10, None),
        (9, LARGE_ID, "b"),
        (3, 3, "c"),
    ]
    assert_rows_equal(canonical_edges(make_df(spark, RAW_EDGES, RAW_SCHEMA)), expected)


def test_from_links_builds_simple_graph(spark):
    graph = Graph.from_links(make_df(spark, RAW_EDGES, RAW_SCHEMA))
    assert_rows_equal(structure.edge_count(graph), [(2, 3)])
    assert_rows_equal(structure.degrees(graph), [(9, 2), (10, 1), (LARGE_ID, 1)])
    assert_rows_equal(
        structure.adjacency(graph), [(9, f"10,{LARGE_ID}"), (10, "9"), (LARGE_ID, "9")]
    )


def test_remove_edges_ignores_direction_and_preserves_vertices(spark):
    removals_df = make_df(
        spark,
        [(LARGE_ID, 9), (LARGE_ID, 9), (9, None), (10, 10), (1, 2)],
        "src long, dst long",
    )
    pruned = structure.remove_edges(
        Graph.from_links(make_df(spark, RAW_EDGES, RAW_SCHEMA)), removals_df
    )
    assert_rows_equal(pruned.edges, [(9, 10)])
    assert_rows_equal(structure.isolated_vertices(pruned), [(LARGE_ID,)])
    clusters_df = components.cluster_members(components.connected_components(pruned))
    assert_rows_equal(clusters_df, [(9, "9,10", 2), (LARGE_ID, str(LARGE_ID), 1)])


def test_collapse_graph_excludes_unassigned_vertices(spark):
    assignment_df = make_df(
        spark,
        [(1, 20), (2, 20), (3, None), (4, 3), (5, 3), (6, 20)],
        "id long, cluster_id long",
    )
    assert_rows_equal(
        structure.collapse_graph(make_graph(spark, TWO_CLUSTER_EDGES), assignment_df),
        [(20, 20, 1), (3, 20, 3), (3, 3, 1)],
    )


def test_each_triangle_is_found_once(spark, any_bounds):
    edges = make_random_edges(3, 14, 50)
    adjacency = brute_force.build_adjacency(edges)
    expected = [
        ([a, b, c],) for a, b in edges for c in adjacency[a] & adjacency[b] if c > b
    ]
    assert_rows_equal(
        triangles.triangles(make_graph(spark, edges)).selectExpr(
            "sort_array(array(a, b, c))"
        ),
        expected,
    )


def test_clustering_coefficients(spark):
    result_df = triangles.clustering_coefficients(
        make_graph(spark, [(1, 2), (1, 3), (2, 3), (3, 4)], [5])
    )
    assert_rows_equal(
        result_df, [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1 / 3), (4, 1, 0, 0.0)]
    )


def test_overlapping_communities_merge_triangles_on_shared_edges_not_vertices(
    spark, any_bounds
):
    triangle_strip = [(i, j) for i in range(1, 9) for j in (i + 1, i + 2) if j <= 9]
    result_df = triangles.overlapping_communities(
        make_graph(spark, [*triangle_strip, (9, 10), (9, 11), (10, 11), (11, 12)])
    )
    assert_rows_equal(
        result_df,
        [(1, 2, member, 9) for member in range(1, 10)]
        + [(9, 10, member, 3) for member in (9, 10, 11)],
    )


def test_core_numbers(spark, any_bounds):
    edges = [*make_random_edges(4, 18, 45), (50, 51)]
    assert_rows_equal(
        cohesion.core_numbers(make_graph(spark, edges, [60])),
        flatten_to_rows(brute_force.core_numbers(edges, [60])),
    )


@pytest.mark.parametrize(
    "edges", [MIXED_EDGES, [(0, leaf) for leaf in range(1, 12)]], ids=["mixed", "star"]
)
def test_bridges(spark, any_bounds, edges):
    assert_rows_equal(
        cohesion.bridge_edges(make_graph(spark, edges, ISOLATED_VERTICES)),
        flatten_to_rows(brute_force.bridges(edges)),
    )


@pytest.mark.parametrize(
    "edges", [MIXED_EDGES, make_random_edges(5, 30, 38)], ids=["mixed", "sparse"]
)
def test_articulation_points(spark, any_bounds, edges):
    result_df = cohesion.articulation_points(
        make_graph(spark, edges, ISOLATED_VERTICES)
    )
    assert_rows_equal(
        result_df, flatten_to_rows(brute_force.articulation_points(edges))
    )
