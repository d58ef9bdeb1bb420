"""Test that edge swaps batched across components match rewiring each component separately."""

import numpy as np

from cograph.kernels import swaps
from cograph.operators import significance
from cograph.plans.split import split_graph
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests import brute_force
from tests.support import (
    LARGE_ID,
    assert_rows_equal,
    make_graph,
    make_random_edges,
    recording,
)


def test_only_largest_components_use_sequential_swaps():
    components, expected = [], []
    for cluster_id in range(200):
        src, dst = np.array(
            make_random_edges(cluster_id, 12, 1 + cluster_id % 30)[::-1]
        ).T
        component = {
            "cluster_id": cluster_id,
            "src": LARGE_ID * src,
            "dst": LARGE_ID * dst,
            "lot": 100 - cluster_id,
            "shift": cluster_id,
        }
        _, *endpoint_columns = next(
            swaps.swap_ends(
                5,
                True,
                component
                | {
                    "src": LARGE_ID * src + cluster_id,
                    "dst": LARGE_ID * dst + cluster_id,
                },
            )
        )
        components.append(component)
        expected += zip(*(column.tolist() for column in endpoint_columns))
    with recording(swaps, "swap_ends") as sequential_calls:
        actual = swaps.rewire_components(5, components)
    labels = brute_force.connected_components(expected)
    assert sorted(zip(*(column.tolist() for column in actual))) == sorted(
        (labels[a], a, b) for a, b in expected
    )
    assert len(sequential_calls) < 50


def test_top_edges_per_run_skips_components_too_small_to_qualify(spark):
    # The first run's top edge is in the middle of the chain, even though the star has more vertices.
    star = [(1, leaf) for leaf in range(2, 8)]
    chain = [(vertex, vertex + 1) for vertex in range(10, 15)]
    edges = [*star, *chain, (20, 21), (101, 102), (102, 103), (110, 111)]
    split = split_graph(make_graph(spark, edges).edges)
    with session_settings(spark, {MAX_TASK_EDGES.key: 8}), recording(
        significance, "component_scores"
    ) as score_dfs:
        assert_rows_equal(
            significance._top_edges_per_run(split, 100, 1).select("src", "dst"),
            [(12, 13), (101, 102)],
        )
    assert score_dfs[1].count() == len(chain)
