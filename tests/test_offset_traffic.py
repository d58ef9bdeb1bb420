"""Tests that the rating model's training iterations reuse shuffles."""

from cograph.learning import ratings
from tests.support import assert_rows_equal, make_df, recording


def test_offsets_are_materialized_once_after_all_iterations(spark, tmp_path):
    ratings_df = make_df(
        spark,
        [(1, 7, 5.0), (2, 8, 1.0)],
        "user_id long, product_id long, rating double",
    )
    with recording(ratings, "materialize") as materialized_dfs:
        ratings.train_rating_model(ratings_df, str(tmp_path))
    user_offset = 0
    for _ in range(3):
        product_offset = (2 - user_offset) / 2.5
        user_offset = (2 - product_offset) / 3
    expected = [
        (1, 7, 5.0, 3 + user_offset + product_offset),
        (2, 8, 1.0, 3 - user_offset - product_offset),
    ]
    assert_rows_equal(ratings.predict_ratings(ratings_df, str(tmp_path)), expected)
    assert sum("offset" in df.columns for df in materialized_dfs) == 1
