"""Tests for cluster stability, singleton user assignment and recommendation backtests."""

import math
import random
from collections import Counter

from cograph.operators import placement
from cograph.operators.placement import assign_singleton_users
from cograph.operators.stability import cluster_stability
from cograph.queries import similarity
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    flatten_to_rows,
    make_df,
    make_interactions_df,
    recording,
    make_skewed_pairs,
    write_tables,
)

ASSIGNMENT_SCHEMA = "id long, cluster_id long"


def test_stability_with_negative_ids(spark):
    rng = random.Random(3)
    pairs = [
        (user, 7 * (user // 4) + rng.randrange(9))
        for user in range(-12, 30)
        for _ in range(8)
    ] + [(1, None)]
    expected = brute_force.stability(pairs, 3, 4)
    assert len({row[3] for row in expected}) > 1
    assert_rows_equal(
        cluster_stability(make_interactions_df(spark, pairs), min_shared=3, k=4),
        expected,
    )


def test_singleton_assignment_is_exact_for_any_hot_product_scan_depth(
    spark, any_bounds
):
    # Clusters with equal weight on product 0 tie, and user 900 shares no products with any cluster.
    pairs = (
        make_skewed_pairs(5, users=200, products=40, rows=700)
        + [(user, 0) for user in range(300, 341)]
        + [(900, 900)]
    )
    products_by_user = brute_force.group_products_by_user(pairs)
    labels = {
        user: user - user % 2 if 0 <= user < 120 or 300 <= user < 340 else user
        for user in products_by_user
    }
    clusters = {
        label: members
        for label, members in brute_force.group_by_label(labels).items()
        if len(members) > 1
    }
    rater_counts = {
        label: Counter(item for user in members for item in products_by_user[user])
        for label, members in clusters.items()
    }
    expected = []
    for user in (user for user in products_by_user if labels[user] not in clusters):
        dot_products = {
            label: sum(counts[item] for item in products_by_user[user])
            for label, counts in rater_counts.items()
        }
        cosine_scores = {
            c: n
            / math.hypot(*rater_counts[c].values())
            / math.sqrt(len(products_by_user[user]))
            for c, n in dot_products.items()
            if n
        }
        best_cluster = min(
            cosine_scores,
            key=lambda label: (-round(cosine_scores[label], 9), label),
            default=None,
        )
        expected.append((user, best_cluster, cosine_scores.get(best_cluster)))
    assert_rows_equal(
        assign_singleton_users(
            make_interactions_df(spark, pairs),
            make_df(spark, flatten_to_rows(labels), ASSIGNMENT_SCHEMA),
        ),
        expected,
    )


def test_users_with_the_same_hot_products_share_one_cluster_search(spark):
    pairs = [(user, 0) for user in range(700)] + [
        (user, user) for user in range(600, 700)
    ]
    pairs += [(user, -1 - user // 2) for user in range(2, 600)]
    labels = make_df(
        spark, [(user, user - user % 2) for user in range(600)], ASSIGNMENT_SCHEMA
    )
    with recording(placement, "_best_clusters") as searches:
        assignments = assign_singleton_users(make_interactions_df(spark, pairs), labels)
    assert_rows_equal(
        assignments, [(user, 0, math.sqrt(0.5)) for user in range(600, 700)]
    )
    assert [search.count() for search in searches] == [1]


def test_no_clusters_returns_null_assignments_and_empty_stability(spark):
    ratings = make_interactions_df(spark, [(1, 5), (2, 5)])
    assignments = assign_singleton_users(
        ratings, make_df(spark, [(1, 1)], ASSIGNMENT_SCHEMA)
    )
    assert_rows_equal(assignments, [(1, None, None), (2, None, None)])
    assert_rows_equal(cluster_stability(ratings), [])


def test_backtest_handles_duplicates_nulls_and_few_products(spark, tmp_path):
    rng = random.Random(4)
    timestamps = [None, at(0), at(9), at(273, hours=23), at(274), at(300)]
    ratings = [
        (*pair, 3.0, rng.choice(timestamps), at())
        for pair in make_skewed_pairs(6, users=25, products=45, rows=900)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)
    backtest = similarity.recommendation_backtest(spark, data_dir)
    assert_matches_sql(backtest, data_dir, similarity.RECOMMENDATION_BACKTEST_SQL)
    assert_rows_equal(
        backtest, brute_force.backtest([(*row[:2], row[3]) for row in ratings], at(274))
    )
    assert backtest.filter("hits > 0").count() == 3


def test_backtest_without_users_returns_null_means(spark, tmp_path):
    expected = [
        (method, 0, 0, 0, None, None)
        for method in ("neighbors", "component", "popular")
    ]
    assert_rows_equal(
        similarity.recommendation_backtest(spark, write_tables(tmp_path)), expected
    )
