"""Test that a backbone too large to replicate within one task is labelled once, not once per threshold."""

from cograph.operators import thresholds
from cograph.plans.scratch import row_count
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests.support import assert_rows_equal, make_interactions_df, recording


def test_backbone_edges_are_labelled_once(spark):
    shared_counts = {(1, 9): 5, (2, 3): 3, (3, 4): 3, (4, 9): 2, (-5, 3): 1, (6, 7): 1}
    interactions = [
        (user, 10 * n + i)
        for n, edge in enumerate(shared_counts)
        for user in edge
        for i in range(shared_counts[edge])
    ]
    with session_settings(spark, {MAX_TASK_EDGES.key: 8}), recording(
        thresholds, "component_labels"
    ) as label_dfs:
        profile_df = thresholds.threshold_profile(
            make_interactions_df(spark, interactions), 1, 3
        )
    assert_rows_equal(profile_df, [(1, 6, 8, 2, 6), (2, 4, 5, 1, 5), (3, 3, 5, 2, 3)])
    assert sum(map(row_count, label_dfs)) <= 2 * len(shared_counts)
