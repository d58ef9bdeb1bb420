"""Test that recommendation votes are shuffled as per-user product baskets instead of individual rows."""

from cograph.operators import similarity
from tests.support import assert_rows_equal, make_graph, make_interactions_df, recording


def test_only_votes_involving_high_volume_users_are_shuffled_individually(
    spark, tight_bounds
):
    interactions = [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (8, 5),
        *((9, product_id) for product_id in range(5, 10)),
    ]
    graph = make_graph(spark, [(1, 2), (2, 3), (3, 4), (8, 9)])
    with recording(similarity, "_votes") as shuffled_vote_dfs:
        recommendations_df = similarity.neighbor_recommendations(
            graph, make_interactions_df(spark, interactions), k=1
        )
    assert_rows_equal(
        recommendations_df,
        [(1, 3, 1, 1), (2, 1, 1, 2), (3, 2, 1, 1), (4, 1, 1, 1), (8, 6, 1, 1)],
    )
    assert_rows_equal(shuffled_vote_dfs[0].select("user_id").distinct(), [(8,), (9,)])
