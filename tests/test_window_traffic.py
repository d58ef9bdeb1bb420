"""Test that the windows in which a user pair is linked are computed in the same step as its common products."""

from datetime import date

from cograph.operators import temporal
from tests.support import assert_rows_equal, at, make_df, recording


def test_common_products_emits_only_windows_where_pair_is_linked(spark):
    ratings = [
        (user_id, product_id, at()) for user_id in (1, 2) for product_id in range(10)
    ]
    ratings += [
        (user_id, product_id, at(days))
        for user_id, days in [(1, 40), (1, 100), (2, 130)]
        for product_id in range(3)
    ]
    with recording(temporal, "common_products") as common_product_dfs:
        result_df = temporal.window_clusters(
            make_df(
                spark, ratings, "user_id long, product_id long, rated_at timestamp"
            ),
            2,
            3,
        )
    assert_rows_equal(
        result_df,
        [
            (date(2024, month, 1), user_id, 1)
            for month in (1, 2, 5)
            for user_id in (1, 2)
        ],
    )
    assert common_product_dfs[0].count() == 3
