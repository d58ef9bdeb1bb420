"""Test that users with few ratings get the top-ranked products as a single array instead of one row per rank."""

from cograph.learning import backtest
from cograph.session import session_settings
from cograph.settings import HOT_GROUP_ROWS
from tests.support import assert_rows_equal, at, make_df, recording, collect_rows


def test_only_heavy_users_use_per_rank_lookup(spark):
    history = {1: [1, 2], 2: [1, 2, 3, 4, 5], 3: [4, 5, 6], 4: [7], 5: [7], 6: [7]}
    rows = [(user, product, at()) for user in history for product in history[user]] + [
        (1, 4, at(9)),
        (2, 6, at(9)),
    ]
    ratings_df = make_df(
        spark, rows, "user_id long, product_id long, rated_at timestamp"
    )
    with session_settings(spark, {HOT_GROUP_ROWS.key: 4}), recording(
        backtest, "_group_favourites"
    ) as lookup_dfs:
        result_df = backtest.backtest_recommendations(
            ratings_df, at(5), k=2, min_shared=2
        )
    expected = [
        ("neighbors", 2, 2, 3, 1.0, 0.75),
        ("component", 2, 2, 3, 1.0, 1.0),
        ("popular", 2, 2, 3, 1.0, 0.5),
    ]
    assert_rows_equal(result_df, expected)
    assert collect_rows(lookup_dfs[0].select("user_id")) == [(2,)]
