"""Tests for degree-preserving random rewiring and cluster significance against that null model."""

from collections import Counter
from itertools import combinations

import pytest

from cograph.operators.significance import cluster_significance, rewire
from tests import brute_force
from tests.support import (
    MIXED_EDGES,
    assert_rows_equal,
    make_df,
    make_graph,
    collect_rows,
)


def count_degrees(edges):
    return Counter(vertex for edge in edges for vertex in edge)


def test_each_run_has_its_own_rewiring_cut_and_modularity(spark):
    actual = sorted(
        collect_rows(
            cluster_significance(make_graph(spark, MIXED_EDGES), rewirings=7, k=3)
        )
    )
    edges_by_run = [[row[1:3] for row in actual if row[0] == run] for run in range(8)]
    labels = brute_force.connected_components(MIXED_EDGES)
    assert (
        edges_by_run[0] == sorted(MIXED_EDGES)
        and len(set(map(tuple, edges_by_run))) == 8
    )
    for edges in edges_by_run:
        assert edges == brute_force.simple(edges) and count_degrees(
            edges
        ) == count_degrees(MIXED_EDGES)
        assert all(labels[src] == labels[dst] for src, dst in edges)
    rankings = list(map(brute_force.ranking, edges_by_run))
    scores = [
        sum(brute_force.cut_modularity(ranked[3:], ranked).values())
        for ranked in rankings
    ]
    p_value = sum(score >= scores[0] for score in scores) / 8
    reversed_result_df = cluster_significance(
        make_graph(spark, MIXED_EDGES[::-1]), rewirings=7, k=3
    )
    flagged_edges = [
        (run, *edge, rank < 3)
        for run, ranked in enumerate(rankings)
        for rank, edge in enumerate(ranked)
    ]
    assert_rows_equal(
        reversed_result_df, [(*row, scores[row[0]], p_value) for row in flagged_edges]
    )
    assert sorted(collect_rows(reversed_result_df)) == actual


@pytest.mark.parametrize(
    "edges", [[], [(0, leaf) for leaf in range(1, 7)]], ids=["empty", "star"]
)
def test_p_value_is_one_when_graph_cannot_be_rewired(spark, edges):
    result_df = cluster_significance(make_graph(spark, edges), rewirings=2, k=2)
    assert_rows_equal(
        result_df.select("src", "dst", "p_value"), [(*edge, 1.0) for edge in edges] * 3
    )


def test_rewire_samples_uniformly_from_graphs_with_same_degree_sequence(spark):
    initial_edges = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 4), (3, 5)]
    possible_graphs = [
        edges
        for edges in combinations(combinations(range(6), 2), 6)
        if count_degrees(edges) == count_degrees(initial_edges)
    ]
    replicated_edges = [
        (6 * replica + src, 6 * replica + dst)
        for replica in range(200 * len(possible_graphs))
        for src, dst in initial_edges
    ]
    sampled_edges = [
        (src % 6, dst % 6)
        for src, dst in sorted(
            collect_rows(rewire(make_df(spark, replicated_edges, "src long, dst long")))
        )
    ]
    counts = Counter(
        tuple(sampled_edges[offset : offset + 6])
        for offset in range(0, len(sampled_edges), 6)
    )
    assert counts == pytest.approx(
        dict.fromkeys(possible_graphs, 200), abs=4 * 200**0.5
    )


def test_rewire_mixes_multi_cell_component_with_hub(spark):
    ring = [
        (vertex, (vertex + step) % 1500) for vertex in range(1500) for step in (1, 2)
    ]
    edges = brute_force.simple(ring + [(-1, vertex) for vertex in range(300)])
    rewired = sorted(
        collect_rows(rewire(make_graph(spark, edges).edges, sweeps=8, cell_edges=400))
    )
    assert rewired == brute_force.simple(rewired) and count_degrees(
        rewired
    ) == count_degrees(edges)
    # By chance, the hub retains about a quarter of its neighbors and the ring about ten of its edges.
    retained_by_is_hub = Counter(src == -1 for src, _ in set(edges) & set(rewired))
    assert 45 < retained_by_is_hub[True] < 105 and retained_by_is_hub[False] < 60
