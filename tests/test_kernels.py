"""Property-based tests comparing the task-local kernels with brute-force implementations on generated graphs."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cograph.kernels import cohesion, directed, forests, merges, search
from tests import brute_force
from tests.support import flatten_to_rows, arrow_to_tuples

property_test_settings = settings(
    max_examples=120, deadline=None, derandomize=True, database=None
)
ids = st.integers(-3, 9)
edge_lists = (
    st.lists(st.tuples(ids, ids), max_size=30).map(brute_force.simple).filter(len)
)


@st.composite
def connected_graphs(draw):
    edges = draw(edge_lists)
    labels = brute_force.connected_components(edges)
    largest_component = Counter(labels.values()).most_common(1)[0][0]
    return draw(
        st.permutations(
            [edge for edge in edges if labels[edge[0]] == largest_component]
        )
    )


def run(kernel, edges, /, **overrides):
    src, dst = np.array(edges).T
    subgraph = {
        "cluster_id": 0,
        "src": src,
        "dst": dst,
        "slice": 0,
        "slices": 1,
    } | overrides
    return [
        row
        for columns in kernel(subgraph)
        for row in zip(*(column.tolist() for column in columns))
    ]


@property_test_settings
@given(connected_graphs(), st.integers(1, 4))
def test_edge_loads_across_slices_sum_to_twice_betweenness(edges, num_slices):
    totals = Counter()
    for slice_index in range(num_slices):
        for _, src, dst, load in run(
            search.edge_loads, edges, slice=slice_index, slices=num_slices
        ):
            totals[src, dst] += load / 2
    assert totals == pytest.approx(brute_force.edge_betweenness(edges))
    assert max(totals.values()) <= len(brute_force.build_adjacency(edges)) ** 2 / 4


@property_test_settings
@given(connected_graphs())
def test_scaled_loads_over_all_roots_equal_betweenness_excluding_direct_path(edges):
    loads = {
        (src, dst): 1 + load
        for _, src, dst, load, _ in run(search.scaled_edge_loads, edges)
    }
    assert loads == pytest.approx(brute_force.edge_betweenness(edges))


@property_test_settings
@given(connected_graphs())
def test_depths_and_path_counts(edges):
    adjacency = brute_force.build_adjacency(edges)
    expected = [
        (root, vertex, len(paths[0]) - 1, len(paths))
        for root in adjacency
        for vertex, paths in brute_force.shortest_paths(adjacency, root).items()
    ]
    assert sorted(run(search.reached, edges)) == sorted(expected)
    counts = Counter((root, depth) for root, _, depth, _ in expected if depth)
    assert sorted(run(search.depth_counts, edges)) == sorted(flatten_to_rows(counts))


@property_test_settings
@given(edge_lists)
def test_stars_map_each_vertex_to_min_id_in_component(edges):
    table = pa.table(list(np.array(edges).T), ["src", "dst"])
    assert dict(
        arrow_to_tuples(forests.stars(table))
    ) == brute_force.connected_components(edges)


@property_test_settings
@given(edge_lists, st.randoms(use_true_random=False))
def test_maximum_spanning_forest(edges, rng):
    weights = {edge: rng.randrange(3) for edge in edges}
    src, dst, weight = np.array(flatten_to_rows(weights)).T
    table = pa.table(
        {"src": src, "dst": dst, "weight": weight, "src_tree": src, "dst_tree": dst}
    )
    assert {
        row[:2]: row[2] for row in arrow_to_tuples(forests.heaviest_forest(table))
    } == brute_force.maximum_spanning_forest(weights)


@property_test_settings
@given(edge_lists, st.integers(1, 12), st.integers(1, 12))
def test_bounded_chunk_forests_preserve_maximum_spanning_forest(
    edges, chunk_rows, batch_rows
):
    weights = {edge: sum(edge) % 3 for edge in edges}
    chunk_sizes = []
    src, dst, weight = np.array(flatten_to_rows(weights)).T
    table = pa.table(
        {"src": src, "dst": dst, "weight": weight, "src_tree": src, "dst_tree": dst}
    )

    def compute_chunk_forest(chunk):
        chunk_sizes.append(chunk.num_rows)
        return forests.heaviest_forest(chunk)

    candidate_edges = pa.Table.from_batches(
        forests.summarize_chunks(
            compute_chunk_forest, chunk_rows, table.to_batches(batch_rows)
        )
    )
    assert sum(chunk_sizes) == len(edges) and max(chunk_sizes) <= chunk_rows
    assert {
        row[:2]: row[2]
        for row in arrow_to_tuples(forests.heaviest_forest(candidate_edges))
    } == brute_force.maximum_spanning_forest(weights)


@property_test_settings
@given(connected_graphs())
def test_cores_and_bridges(edges):
    assert dict(run(cohesion.cores, edges)) == brute_force.core_numbers(edges)
    actual = {
        (min(parent, child), max(parent, child)): (
            (subtree_size, size - subtree_size)
            if child < parent
            else (size - subtree_size, subtree_size)
        )
        for _, parent, child, subtree_size, size, is_bridge in run(
            cohesion.blocks, edges
        )
        if is_bridge
    }
    assert actual == brute_force.bridges(edges)


@property_test_settings
@given(
    st.lists(
        st.tuples(ids, ids).filter(lambda link: link[0] != link[1]),
        min_size=1,
        max_size=30,
        unique=True,
    )
)
def test_strongly_connected_components_and_tiers(links):
    expected = [
        (vertex, label, tier)
        for vertex, label, _, tier in brute_force.strongly_connected_components(links)
    ]
    assert sorted(run(directed.tiered_components, links)) == sorted(expected)


@property_test_settings
@given(connected_graphs())
def test_merge_history_counts_new_intra_cluster_edges(edges):
    zeros = np.zeros(len(edges), np.int64)
    steps = np.arange(1, len(edges) + 1)
    history = run(
        merges.merge_history,
        edges,
        src_volume=zeros,
        dst_volume=zeros,
        step=steps,
        edges=zeros + 1,
    )
    labels_by_step = [
        brute_force.connected_components(
            edges[:step], brute_force.build_adjacency(edges)
        )
        for step in steps
    ]
    intra_cluster_counts = [
        sum(labels[a] == labels[b] for a, b in edges) for labels in labels_by_step
    ]
    assert list(accumulate(row[-1] for row in history)) == intra_cluster_counts
