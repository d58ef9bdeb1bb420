"""Tests that below-threshold pairs and non-shared products produce no intermediate rows."""

from cograph.operators import holdings, overlap, overlap_index
from tests.support import assert_rows_equal, make_df, make_interactions_df, recording


def test_changed_users_are_not_joined_to_users_sharing_only_one_product(spark):
    pairs = [(user, 0) for user in range(100)] + [
        (user, item) for user in (1, 2, 3, 5) for item in (1, 2)
    ]
    with recording(overlap_index, "tiled_pairs") as joins:
        actual = overlap.overlap_around(
            make_interactions_df(spark, pairs),
            spark.range(0, 100, 2).toDF("user_id"),
            3,
        )
    assert_rows_equal(actual, [(1, 2, 3), (2, 3, 3), (2, 5, 3)])
    assert sum(join.count() for join in joins) < 100


def test_small_baskets_are_intersected_unless_they_contain_duplicates(spark):
    rows = [
        (1, 5, 10),
        (1, 6, 20),
        (2, 7, 30),
        (2, 6, 40),
        (3, 6, 50),
        (3, 6, 60),
        (4, None, 70),
        (5, None, 80),
    ]
    holdings_df = make_df(spark, rows, "user_id long, product_id long, day long")
    with recording(holdings, "_looked_up") as lookups:
        actual = holdings.common_products(
            make_df(spark, [(1, 2), (1, 3), (4, 5), (1, 9)], "src long, dst long"),
            holdings_df,
        )
    actual = actual.selectExpr(
        "src",
        "dst",
        "product_id",
        "least(one_day, other_day)",
        "greatest(one_day, other_day)",
    )
    assert_rows_equal(actual, [(1, 2, 6, 20, 40), (1, 3, 6, 20, 50), (1, 3, 6, 20, 60)])
    assert_rows_equal(lookups[0].select("src", "dst").distinct(), [(1, 3)])
