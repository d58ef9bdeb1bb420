"""Tests for adoption cascades."""

import random

from cograph.operators import influence
from cograph.queries import influence as queries
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    write_tables,
)

LINKS_SCHEMA = "src long, dst long, linked_at timestamp"
RATINGS_SCHEMA = "user_id long, product_id long, rated_at timestamp"


def test_cascades_with_ties_late_links_and_nulls(spark, tmp_path):
    rng = random.Random(1)
    users = [None, -(2**63), *range(14)]
    timestamps = [None, *map(at, range(7))]
    ratings = [
        (
            rng.choice(users),
            rng.choice([None, *range(9)]),
            3.0,
            rng.choice(timestamps),
            at(),
        )
        for _ in range(150)
    ]
    links = [
        (rng.choice(users), rng.choice(users), rng.choice(timestamps[:5]))
        for _ in range(70)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, user_links=links)
    cascades = queries.adoption_cascades(spark, data_dir)
    assert_matches_sql(cascades, data_dir, queries.ADOPTION_CASCADES_SQL)
    assert_rows_equal(
        cascades, brute_force.cascades([(*row[:2], row[3]) for row in ratings], links)
    )
    assert not cascades.filter("depth > 1").isEmpty()


def test_long_chain_forms_single_cascade(spark):
    ratings = make_df(
        spark, [(user, 5, at(user)) for user in range(300)], RATINGS_SCHEMA
    )
    links = make_df(
        spark, [(user + 1, user, at()) for user in range(299)], LINKS_SCHEMA
    )
    assert_rows_equal(
        influence.adoption_cascades(ratings, links), [(5, 0, 300, 299, at(), at(299))]
    )


def test_empty_links_return_no_cascades(spark):
    assert_rows_equal(
        influence.adoption_cascades(
            make_df(spark, [(1, 1, at())], RATINGS_SCHEMA),
            make_df(spark, [], LINKS_SCHEMA),
        ),
        [],
    )
