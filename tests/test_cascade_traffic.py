"""Tests that one deep cascade does not increase the rows materialized for shallow cascades."""

from cograph.operators import influence
from tests.support import assert_rows_equal, at, make_df, recording


def test_adoptions_resolved_to_their_root_are_not_rematerialized(
    spark, lasting_scratch
):
    ratings = [(user, 1, at(user + 1)) for user in [*range(9), *range(100, 200)]]
    links = [(user, user - 1, at()) for user in range(1, 9)] + [
        (user, 0, at()) for user in range(100, 200)
    ]
    with recording(influence, "materialize_measuring") as materializations:
        cascades = influence.adoption_cascades(
            make_df(
                spark, ratings, "user_id long, product_id long, rated_at timestamp"
            ),
            make_df(spark, links, "src long, dst long, linked_at timestamp"),
        )
    assert_rows_equal(cascades, [(1, 0, 109, 8, at(1), at(200))])
    assert sum(df.count() for df, _ in materializations) < 2 * len(links)
