"""Tests for merging twin vertices (those with the same neighbors) before searching a large block."""

import random
from itertools import combinations, product

import pytest

from cograph.graph import Graph
from cograph.operators import centrality
from cograph.operators.twins import find_twin_classes
from cograph.plans import tiles
from cograph.plans.search import EDGE_LOADS, search
from cograph.plans.split import split_by_cluster_id
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests import brute_force
from tests.support import (
    LARGE_ID,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_graph,
)

# Each vertex of a ring with one chord expands into a twin class: (size, whether its members are adjacent).
TWIN_CLASSES = [
    (3, True),
    (1, False),
    (2, False),
    (2, True),
    (1, False),
    (3, False),
    (1, False),
    (2, False),
]
RING_EDGES = [
    *((n, (n + 1) % len(TWIN_CLASSES)) for n in range(len(TWIN_CLASSES))),
    (0, 3),
]


def make_twin_class_ring():
    vertex_ids = iter(random.Random(0).sample([*range(-3, 11), LARGE_ID], 15))
    class_members = [
        [next(vertex_ids) for _ in range(size)] for size, _ in TWIN_CLASSES
    ]
    intra_class_edges = [
        pair
        for members, (_, is_clique) in zip(class_members, TWIN_CLASSES)
        if is_clique
        for pair in combinations(members, 2)
    ]
    return class_members, brute_force.simple(
        [
            *intra_class_edges,
            *(
                pair
                for a, b in RING_EDGES
                for pair in product(class_members[a], class_members[b])
            ),
        ]
    )


def make_block_df(spark, edges):
    schema = "cluster_id long, src long, dst long, src_mass double, dst_mass double"
    return make_df(spark, [(0, *edge, 1.0, 1.0) for edge in edges], schema)


def test_merging_twins_preserves_betweenness_in_single_task_and_tiled_search(
    spark, any_bounds
):
    edges = make_twin_class_ring()[1]
    twin_classes = find_twin_classes(make_block_df(spark, edges))
    merged_split = split_by_cluster_id(twin_classes.merged_edges())
    assert merged_split.edge_count == len(RING_EDGES)
    scores_df = twin_classes.shared_out(
        centrality.sum_edge_loads(search(merged_split, EDGE_LOADS))
    )
    assert_rows_equal(
        scores_df.drop("cluster_id"),
        flatten_to_rows(brute_force.edge_betweenness(edges)),
    )


def test_find_twin_classes_returns_none_for_block_without_twins(spark):
    assert (
        find_twin_classes(make_block_df(spark, brute_force.simple(RING_EDGES))) is None
    )


def test_betweenness_is_exact_for_twins_with_different_pendant_trees_or_in_two_blocks(
    spark,
):
    class_members, edges = make_twin_class_ring()
    pendant_edges = [
        (class_members[0][0], 20),
        (20, 21),
        (class_members[2][0], 22),
        (class_members[2][1], 23),
        (class_members[5][0], 24),
    ]
    pendant_edges += [(class_members[3][0], 25), (class_members[3][1], 26)]
    dense_block_edges = [
        *product([class_members[7][0], 30, 31], range(40, 45)),
        *combinations([class_members[7][1], *range(50, 57)], 2),
    ]
    edges = brute_force.simple(
        [*edges, *pendant_edges, *dense_block_edges, *combinations(range(60, 66), 2)]
    )
    with session_settings(spark, {MAX_TASK_EDGES.key: 14}):
        assert_rows_equal(
            centrality.edge_betweenness(make_graph(spark, edges)),
            flatten_to_rows(brute_force.edge_betweenness(edges)),
        )


def test_overlapping_cliques_are_scored_without_tiled_search(spark, monkeypatch):
    # Two 400-user cliques, as formed by raters of the same best sellers, share 200 users.
    # The other 200 users in each clique reach the opposite clique only through the shared users.
    monkeypatch.setattr(tiles, "_TiledSearch", None)
    pairs_df = spark.range(600 * 600).selectExpr("id div 600 AS src", "id % 600 AS dst")
    graph = Graph.from_links(pairs_df.filter("src < dst AND (src >= 200 OR dst < 400)"))
    with session_settings(spark, {MAX_TASK_EDGES.key: 50_000}):
        scores_df = centrality.edge_betweenness(graph).selectExpr(
            "round(betweenness, 9) AS score"
        )
        assert_rows_equal(
            scores_df.groupBy("score").count(), [(1.0, 3 * 19_900), (2.0, 2 * 40_000)]
        )
