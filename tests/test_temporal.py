"""Tests for temporal operators: cluster evolution, lockstep detection, windowed clusters and lineage."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from cograph.operators import temporal
from cograph.session import session_settings
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    flatten_to_rows,
    make_df,
    make_skewed_pairs,
)

TIMESTAMPED_RATINGS_SCHEMA = "user_id long, product_id long, rated_at timestamp"


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        yield


def test_cluster_evolution_classifies_born_grown_merged_and_same(spark):
    before, after = at(microseconds=-1), at()
    edge_timestamps = dict.fromkeys([(1, 2), (3, 4), (6, 7), (8, 9)], before) | {
        (4, 5): None,
        (7, 8): after,
        (10, 11): after,
    }
    ratings = [
        (user_id, product_id, rated_at)
        for product_id, (edge, rated_at) in enumerate(edge_timestamps.items())
        for user_id in edge
    ]
    result_df = temporal.cluster_evolution(
        make_df(spark, [*ratings, (12, 99, before)], TIMESTAMPED_RATINGS_SCHEMA),
        at(),
        min_shared=1,
    )
    assert_rows_equal(
        result_df,
        [
            (1, 2, 1, 0, "same"),
            (3, 3, 1, 1, "grown"),
            (6, 4, 2, 0, "merged"),
            (10, 2, 0, 2, "born"),
        ],
    )


def test_lockstep_pairs_count_each_product_once(spark, any_bounds):
    rng = random.Random(2)
    timestamps_near_epoch = [at(-19_725, hours=8 * step) for step in range(14)]
    ratings = [
        (*pair, rng.choice(timestamps_near_epoch))
        for pair in make_skewed_pairs(12, users=20)
    ] + [(1, 1, None)]
    non_null_ratings = [row for row in ratings if None not in row]
    lockstep_matches = {
        (user_a, user_b, product_a)
        for (user_a, product_a, rated_at_a), (user_b, product_b, rated_at_b) in product(
            non_null_ratings, non_null_ratings
        )
        if user_a < user_b
        and product_a == product_b
        and abs(rated_at_a - rated_at_b) <= timedelta(hours=24)
    }
    expected = [
        row
        for row in flatten_to_rows(Counter(triple[:2] for triple in lockstep_matches))
        if row[2] >= 3
    ]
    assert_rows_equal(
        temporal.lockstep_pairs(make_df(spark, ratings, TIMESTAMPED_RATINGS_SCHEMA), 3),
        expected,
    )


def test_lockstep_window_includes_ratings_exactly_one_day_apart(spark):
    rated_at_by_user = {
        1: at(),
        2: at(1),
        10: at(2),
        11: at(3, microseconds=1),
        12: at(4),
    }
    ratings_df = make_df(
        spark,
        [
            (user_id, product_id, rated_at)
            for user_id, rated_at in rated_at_by_user.items()
            for product_id in range(7)
        ],
        TIMESTAMPED_RATINGS_SCHEMA,
    )
    assert_rows_equal(temporal.lockstep_rings(ratings_df), [(1, 3, 2, "1,2,10")])


def test_window_clusters_match_connected_components_per_window(spark):
    rng = random.Random(3)
    ratings = [
        (*pair, at(rng.choice([0, 30, 31, 59, 60, 100]), hours=23))
        for pair in make_skewed_pairs(13)
    ]
    expected = []
    for month in range(1, 5):
        window_pairs = [row[:2] for row in ratings if month - 2 < row[2].month <= month]
        labels = brute_force.connected_components(
            brute_force.count_shared_products(window_pairs, 3)
        )
        expected += [(date(2024, month, 1), *row) for row in flatten_to_rows(labels)]
    result_df = temporal.window_clusters(
        make_df(spark, [*ratings, (1, 2, None)], TIMESTAMPED_RATINGS_SCHEMA),
        months=2,
        min_shared=3,
    )
    assert_rows_equal(result_df, expected)


def test_cluster_lineage_preserves_ids_across_splits_merges_and_returns(spark):
    history = [
        (1, [1, 2, 3, 4, 5, 6], "2024-01/1", "born", 0),
        (1, [20, 21, 22], "2024-01/20", "born", 0),
        (2, [2, 3, 4, 5, 6, 7], "2024-01/1", "continued", 1),
        (3, [2, 3], "2024-03/2", "split", 1),
        (3, [4, 5, 6, 7], "2024-01/1", "continued", 1),
        (4, [2, 3, 4, 5, 6], "2024-01/1", "merged", 2),
        (4, [21, 22, 23], "2024-01/20", "returned", 1),
        (4, [1, 30, 31], "2024-04/1", "born", 0),
    ]
    rows = [
        (date(2024, month, 1), member, members[0])
        for month, members, *_ in history
        for member in members
    ]
    expected = [
        (date(2024, month, 1), members[0], *lineage_fields, len(members))
        for month, members, *lineage_fields in history
    ]
    assert_rows_equal(
        temporal.cluster_lineage(
            make_df(spark, rows, "month date, id long, cluster_id long")
        ),
        expected,
    )
