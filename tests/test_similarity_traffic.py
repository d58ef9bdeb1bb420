"""Test that similarity, being symmetric, is computed once per unordered pair."""

from cograph.operators import similarity
from tests.support import assert_rows_equal, make_interactions_df, recording


def test_similarity_is_computed_once_per_pair(spark):
    ratings_df = make_interactions_df(
        spark, [(1, 9), *((user, product) for user in (1, 2) for product in range(3))]
    )
    with recording(similarity, "_similarities") as similarity_dfs:
        assert_rows_equal(
            similarity.similar_users(ratings_df),
            [(1, 2, 1, 3, 0.75), (2, 1, 1, 3, 0.75)],
        )
    assert sum(df.count() for df in similarity_dfs) == 1
