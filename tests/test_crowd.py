"""Tests for overlaps under skew: many hot products, or a few products shared by very many users."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from cograph.learning import abuse
from cograph.operators import crowd, distances, similarity, thresholds
from cograph.operators.overlap import Overlaps, find_overlaps
from cograph.operators.overlap_index import build_overlap_index, with_popularity
from cograph.session import session_settings
from cograph.settings import HOT_GROUP_ROWS
from tests import brute_force
from tests.support import (
    LARGE_ID,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_interactions_df,
    collect_rows,
)

NUM_USERS = 50_000


@pytest.fixture(scope="module")
def mixed():
    """Return (user, product) pairs mixing seven hot products with rare ones; one user has all the hot products."""
    rng = random.Random(2)
    hot_pairs = [
        (user, product)
        for user in range(-5, 85)
        for product in rng.sample(range(7), rng.choice([1, 2, 2, 3, 4]))
    ]
    rare_pairs = [
        (rng.randrange(-5, 90), product) for product in range(10, 60) for _ in range(3)
    ]
    return [*hot_pairs, *rare_pairs, *((LARGE_ID, product) for product in range(7))]


@pytest.fixture
def few_raters_are_hot(spark):
    with session_settings(spark, {HOT_GROUP_ROWS.key: 6}):
        yield


@pytest.fixture(scope="module")
def clique(spark):
    """Return interactions in which all users share three products, implying over a billion pairs.

    Each user also shares a fourth product with exactly one other user.
    """
    return spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L, -3L, id div 2)) AS product_id"
    )


def test_pairs_counts_and_backbone_match_brute_force(spark, mixed, few_raters_are_hot):
    expected = brute_force.count_shared_products(mixed, 2)
    overlaps = find_overlaps(make_interactions_df(spark, mixed), 2).stored()
    assert overlaps.crowd is not None
    assert_rows_equal(overlaps.pairs(), flatten_to_rows(expected))
    assert_rows_equal(
        overlaps.pair_counts(), flatten_to_rows(Counter(expected.values()))
    )
    assert_rows_equal(
        thresholds.overlap_backbone(overlaps.skeleton()),
        flatten_to_rows(brute_force.maximum_spanning_forest(expected)),
    )


@pytest.mark.parametrize("hot_rows", [6, 1000], ids=["crowd", "no crowd"])
def test_partner_counts_by_group_match_brute_force(spark, mixed, hot_rows):
    adjacency = brute_force.build_adjacency(brute_force.count_shared_products(mixed, 2))
    with session_settings(spark, {HOT_GROUP_ROWS.key: hot_rows}):
        overlaps = find_overlaps(make_interactions_df(spark, mixed), 2)
    actual = overlaps.partners_by_group(
        make_df(spark, [(user, user % 3) for user in adjacency], "id long, group long")
    )
    assert_rows_equal(
        actual,
        flatten_to_rows(
            Counter(
                (user, neighbor % 3)
                for user in adjacency
                for neighbor in adjacency[user]
            )
        ),
    )


def test_same_day_co_raters_are_counted_without_enumerating_pairs(clique):
    co_rater_counts = abuse.count_co_raters(clique.selectExpr("*", "7 AS day"))
    assert_rows_equal(
        co_rater_counts.groupBy("partners", "closest_partner").count(),
        [(NUM_USERS - 1, 4, NUM_USERS)],
    )


def test_similar_users_match_brute_force(spark, mixed, few_raters_are_hot):
    product_sets = brute_force.group_products_by_user(mixed)
    expected = []
    for user, neighbors in brute_force.build_adjacency(
        brute_force.count_shared_products(mixed, 2)
    ).items():
        scored = [
            (
                Fraction(
                    -len(product_sets[user] & product_sets[other]),
                    len(product_sets[user] | product_sets[other]),
                ),
                other,
            )
            for other in neighbors
        ]
        expected += [
            (user, other, rank, -score)
            for rank, (score, other) in enumerate(sorted(scored)[:3], 1)
        ]
    assert_rows_equal(
        similarity.similar_users(
            make_interactions_df(spark, mixed), k=3, min_shared=2
        ).drop("shared"),
        expected,
    )


def test_approx_reach_is_exact_at_low_cardinality(spark, mixed, few_raters_are_hot):
    adjacency = brute_force.build_adjacency(brute_force.count_shared_products(mixed, 3))
    depths = {
        user: brute_force.bfs_distances(adjacency, user).values() for user in adjacency
    }
    expected = [
        (user, hops, sum(depth <= hops for depth in depths[user]))
        for user in adjacency
        for hops in (1, 2)
    ]
    assert_rows_equal(
        distances.approx_corating_reach(
            make_interactions_df(spark, mixed), 3, max_hops=2
        ),
        expected,
    )


def test_product_combinations_prune_candidates_when_all_products_are_hot(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    interaction_matrix = np.zeros((6000, 200), np.float32)
    for row in interaction_matrix:
        row[rng.choice(200, 12, replace=False)] = 1
    interaction_matrix[0, :30] = 1
    shared_counts = np.triu(interaction_matrix @ interaction_matrix.T, 1)
    candidates = []
    original_fn = crowd.profile_candidates
    monkeypatch.setattr(
        crowd,
        "profile_candidates",
        lambda *args: candidates.append(original_fn(*args)) or candidates[0],
    )
    index = build_overlap_index(
        with_popularity(
            make_interactions_df(spark, np.argwhere(interaction_matrix).tolist())
        ),
        7,
    )
    assert_rows_equal(
        Overlaps.of(index).pairs(),
        [
            (a, b, int(shared_counts[a, b]))
            for a, b in np.argwhere(shared_counts >= 7).tolist()
        ],
    )

    probe_matrix = np.zeros_like(interaction_matrix)
    probe_matrix[
        tuple(
            np.transpose(collect_rows(index.probes().select("user_id", "product_id")))
        )
    ] = 1
    assert 10 * candidates[0].count() < np.count_nonzero(
        np.triu(probe_matrix @ probe_matrix.T, 1)
    )


def test_threshold_profile_counts_clique_without_enumerating_pairs(clique):
    expected = [
        (3, NUM_USERS * (NUM_USERS - 1) // 2, NUM_USERS, 1, NUM_USERS),
        (4, NUM_USERS // 2, NUM_USERS, NUM_USERS // 2, 2),
        (5, 0, 0, 0, 0),
    ]
    assert_rows_equal(thresholds.threshold_profile(clique, 3, 5), expected)


def test_clique_backbone_is_a_star(clique):
    skeleton = find_overlaps(clique, 3).stored().skeleton()
    assert skeleton.count() < 2 * NUM_USERS
    expected = [(user, user + 1, 4) for user in range(0, NUM_USERS, 2)] + [
        (0, user, 3) for user in range(2, NUM_USERS, 2)
    ]
    assert sorted(collect_rows(thresholds.overlap_backbone(skeleton))) == sorted(
        expected
    )


def test_similar_users_in_a_clique(clique):
    actual = similarity.similar_users(clique, k=3).select("user_id", "rank", "other_id")
    top_matches = {
        user: [user ^ 1, *((2, 3) if user < 2 else (0, 1))] for user in range(NUM_USERS)
    }
    assert sorted(collect_rows(actual)) == [
        (user, *ranked)
        for user in top_matches
        for ranked in enumerate(top_matches[user], 1)
    ]


def test_reach_in_a_clique(clique):
    [(reach, row_count)] = collect_rows(
        distances.approx_corating_reach(clique, 3, max_hops=2).groupBy("reach").count()
    )
    assert row_count == 2 * NUM_USERS and reach == pytest.approx(NUM_USERS, rel=0.1)
