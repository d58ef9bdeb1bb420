"""Tests for rooted trees, subtree aggregates and the biconnected components (blocks) derived from them."""

import random
from itertools import combinations

import pytest

from cograph.operators import centrality, cohesion
from cograph.plans import scratch, tiles
from cograph.plans.trees import rooted_trees, with_subtree_min_max
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests import brute_force
from tests.support import (
    LARGE_ID,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_graph,
    make_random_edges,
    recording,
)


def test_subtree_ranges_and_min_max_match_brute_force(spark, tight_bounds):
    # One tree exceeds the tight_bounds limit and has a hub and a negative root ID; the other two fit within it.
    rng = random.Random(0)
    vertex_ids = rng.sample([*range(-5, 20), LARGE_ID], 16)
    edges = [
        (vertex_ids[n], vertex_ids[rng.choice([n - 1, n // 4, 0])])
        for n in range(1, 16)
    ]
    edges = brute_force.simple(
        [*edges, (30, 32), (31, 32), (32, 33), (31, 34), (40, 41)]
    )
    roots = brute_force.connected_components(edges)
    adjacency = brute_force.build_adjacency(edges)
    root_paths = {
        vertex: brute_force.shortest_paths(adjacency, root)[vertex][0]
        for vertex, root in roots.items()
    }
    subtrees = {
        subtree_root: {
            vertex for vertex, path in root_paths.items() if subtree_root in path
        }
        for subtree_root in roots
    }

    forest_df = make_df(
        spark,
        [(roots[edge[0]], *edge) for edge in edges],
        "cluster_id long, src long, dst long",
    )
    trees_df = rooted_trees(forest_df)
    rows_by_id = {row.id: row for row in trees_df.collect()}
    assert rows_by_id.keys() == roots.keys()
    for subtree_root, row in rows_by_id.items():
        vertices_in_range = {
            v
            for v in rows_by_id
            if roots[v] == roots[subtree_root]
            and row.first <= rows_by_id[v].first < row.stop
        }
        assert (vertices_in_range, row.below, row.parent) == (
            subtrees[subtree_root],
            len(subtrees[subtree_root]),
            root_paths[subtree_root][-2:][0],
        )
        assert (row.up_first, row.up_stop) == (
            rows_by_id[row.parent].first,
            rows_by_id[row.parent].stop,
        )

    vertex_values = [
        (vertex, rng.randrange(1000)) for vertex in rng.choices(list(roots), k=30)
    ]
    values_df = make_df(
        spark,
        [(roots[v], rows_by_id[v].first, x) for v, x in vertex_values],
        "cluster_id long, first long, value long",
    )
    values_by_subtree = {
        subtree_root: [
            value for vertex, value in vertex_values if vertex in subtrees[subtree_root]
        ]
        for subtree_root in roots
    }
    expected = [
        (subtree_root, min(values), max(values))
        for subtree_root, values in values_by_subtree.items()
        if values
    ]
    assert_rows_equal(
        with_subtree_min_max(trees_df, values_df).select("id", "low", "high"), expected
    )


def test_articulation_points_of_random_components_exceeding_task_edge_limit(spark):
    edges = [
        (50 * n + a, 50 * n + b)
        for n in range(12)
        for a, b in make_random_edges(n, 36, 42 + n)
    ]
    with session_settings(spark, {MAX_TASK_EDGES.key: 36}):
        assert_rows_equal(
            cohesion.articulation_points(make_graph(spark, edges)),
            flatten_to_rows(brute_force.articulation_points(edges)),
        )


def test_deep_component_needs_far_fewer_passes_than_its_depth(spark):
    diamond_chain_edges = [
        (3 * n + src_offset, 3 * n + dst_offset)
        for n in range(300)
        for src_offset, dst_offset in [(0, 1), (0, 2), (1, 3), (2, 3)]
    ]
    with session_settings(spark, {MAX_TASK_EDGES.key: 800}), recording(
        scratch, "_write"
    ) as scratch_writes:
        result_df = cohesion.articulation_points(make_graph(spark, diamond_chain_edges))
        assert_rows_equal(
            result_df,
            [
                (cut_vertex, 2, min(cut_vertex, 900 - cut_vertex))
                for cut_vertex in range(3, 900, 3)
            ],
        )
    assert len(scratch_writes) < 60


@pytest.mark.usefixtures("tight_bounds")
def test_large_component_skips_tiled_search_when_each_block_fits_in_a_task(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "_TiledSearch", None)
    edges = [
        *combinations([1, 2, 3, 4], 2),
        *combinations([4, 5, 6, LARGE_ID], 2),
        (0, 1),
    ]
    assert_rows_equal(
        centrality.edge_betweenness(make_graph(spark, edges)),
        flatten_to_rows(brute_force.edge_betweenness(edges)),
    )
