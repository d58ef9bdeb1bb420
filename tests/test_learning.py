"""Tests for ML models: holdout accuracy on the sample tables, data leakage and edge-case inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cograph.learning import embeddings, interests
from tests import brute_force
from tests.support import (
    ISOLATED_VERTICES,
    MIXED_EDGES,
    assert_rows_equal,
    at,
    make_df,
    make_graph,
    make_random_edges,
    collect_rows,
    write_tables,
)


def test_every_vertex_has_unit_norm_embedding(spark, any_bounds):
    vectors = dict(
        collect_rows(
            embeddings.compute_user_embeddings(
                make_graph(spark, MIXED_EDGES, ISOLATED_VERTICES)
            )
        )
    )
    assert (
        vectors.keys()
        == brute_force.build_adjacency(MIXED_EDGES, ISOLATED_VERTICES).keys()
    )
    assert all(
        len(vector) == 32 and math.hypot(*vector) == pytest.approx(1)
        for vector in vectors.values()
    )


def test_high_cardinality_features_with_tiny_shares_are_preserved(spark, tmp_path):
    common_rows = [
        (user, "rates", f"common {n}", 0.999 / 5000)
        for user in range(4)
        for n in range(5000)
    ]
    predictive_rows = [(user, "rates", f"rare {user % 2}", 0.001) for user in range(4)]
    profiles = make_df(
        spark,
        common_rows + predictive_rows,
        "user_id long, kind string, value string, share double",
    )
    labels = make_df(spark, [(0, "even"), (1, "odd")], "user_id long, interest string")
    interests.train_interest_model(profiles, labels, str(tmp_path))
    assert_rows_equal(
        interests.predict_interests(profiles, str(tmp_path)),
        enumerate(["even", "odd"] * 2),
    )
    features = interests.build_feature_vectors(profiles, str(tmp_path)).first().features
    assert Counter(features.values) == {0.999 / 5000: 5000, 0.001: 1}


def write_synthetic_tables(
    directory, holdout_labels_seed=0, holdout_ratings_seed=0, holdout_links_seed=0
):
    """Write small synthetic tables with invalid rows. Each seed changes only the holdout values of one model type."""
    rng = random.Random(6)
    holdout_labels_rng = random.Random(holdout_labels_seed)
    holdout_ratings_rng = random.Random(holdout_ratings_seed)
    accounts = []
    for user in range(-5, 60):
        label_rng = rng if user % 5 else holdout_labels_rng
        joined_at = rng.choice([None, at(-400), at(900)])
        interest = label_rng.choice([None, "tea", "Tea ", "maps"])
        abuse_label = label_rng.choice([None, True, False])
        accounts.append((user, joined_at, None, interest, abuse_label))
    train_ratings = [
        (rng.randrange(50), rng.randrange(12), rng.choice([1.0, 3.5, 5.0]), at(n % 3))
        for n in range(250)
    ]
    holdout_ratings = [
        (user, user % 14, holdout_ratings_rng.choice([1.0, 5.0]), at(300))
        for user in range(40, 70)
    ]
    invalid_ratings = [
        (None, 1, 3.0, at()),
        (1, None, 3.0, at()),
        (1, 1, None, None),
        (2, 2, math.nan, at()),
        (3, 3, 99.0, at()),
    ]
    links = [
        (*edge, at(rng.randrange(-200, 170))) for edge in make_random_edges(11, 25, 90)
    ]
    links += [
        (*edge, at(200)) for edge in make_random_edges(holdout_links_seed, 25, 40)
    ]
    links += [(1, 1, at()), (None, 2, at()), (30, 31, None)]
    return write_tables(
        directory,
        reviewers=accounts,
        ratings=[
            (*row, at(301)) for row in train_ratings + holdout_ratings + invalid_ratings
        ],
        products=[
            (item, [None, "drinks", "paper"][item % 3], None) for item in range(10)
        ],
        user_links=links,
    )
