"""Tests for MinHash sketches and for clustering against an all-pairs reference. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cograph.llm import minhash, queries
from cograph.llm.minhash import cluster_similar_documents
from cograph.llm.shingle_sketch import ShingleSketcher
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, recording


def make_numbered_text(*ranges):
    return " ".join(f"w{number}" for numbers in ranges for number in numbers)


def sketches(sketcher, texts):
    return sketcher.sketches(pa.array([text.encode() for text in texts])).to_pylist()


def mutate_words(rng, words, n_changes):
    changed_indices = set(rng.sample(range(len(words)), n_changes))
    return [
        f"x{rng.random()}" if i in changed_indices else word
        for i, word in enumerate(words)
    ]


@pytest.fixture
def confirmed(monkeypatch):
    """Record how many candidate pairs each pass verifies against the full shingle sets."""
    counts = []
    original_confirm = minhash._LinkSearch._confirmed

    def count_and_confirm(search, candidates):
        counts.append(candidates.count())
        return original_confirm(search, candidates)

    monkeypatch.setattr(minhash._LinkSearch, "_confirmed", count_and_confirm)
    return counts


@pytest.mark.parametrize("fifth", [1, 8, 400])
def test_bin_and_band_collision_rates_follow_jaccard_similarity_even_for_small_sets(
    fifth,
):
    sketcher = ShingleSketcher(words=1)
    bin_matches = []
    band_matches = []
    for start in range(0, 200 * 5 * fifth, 5 * fifth):
        texts = [
            make_numbered_text(range(start, start + n_fifths * fifth))
            for n_fifths in (4, 5)
        ]
        bin_matches.append(
            np.equal(
                *(sketcher.signature(sketcher.hashes(text.encode())) for text in texts)
            )
        )
        band_matches.append(
            np.equal(*(sketch["buckets"] for sketch in sketches(sketcher, texts)))
        )
    assert np.mean(bin_matches) == pytest.approx(0.8, abs=0.01) and np.mean(
        band_matches
    ) == pytest.approx(0.8**5, abs=0.02)
    assert np.any(band_matches, axis=1).all()


def test_densification_fills_empty_bins_uniformly():
    values, counts = np.unique(
        ShingleSketcher(bands=200).signature(np.arange(4, dtype=np.uint64)),
        return_counts=True,
    )
    assert values.tolist() == [0, 1, 2, 3] and counts == pytest.approx(
        [250] * 4, rel=0.2
    )


def test_edges_must_meet_threshold_and_clusters_are_transitive(spark):
    rows = [
        (1, make_numbered_text(range(80))),
        (2, make_numbered_text(range(100))),
        (3, make_numbered_text(range(125))),
    ]
    rows += [
        (4, make_numbered_text(range(1000, 1079))),
        (5, make_numbered_text(range(1000, 1099))),
    ]
    expected = [
        (1, 80, 1, True),
        (2, 100, 1, False),
        (3, 125, 1, False),
        (4, 79, 4, True),
        (5, 99, 5, True),
    ]
    assert_rows_equal(
        cluster_similar_documents(documents(spark, rows), ShingleSketcher(words=1)),
        expected,
    )


def test_finds_edges_between_non_hub_members_of_hot_bucket(
    spark, monkeypatch, confirmed
):
    monkeypatch.setattr(minhash, "_MEMBERS_PER_LANE", 16)
    rng = random.Random(0)
    sketcher = ShingleSketcher(words=1, bands=2, rows=1)
    rows = [
        (doc_id, make_numbered_text(range(20), rng.sample(range(20, 60), 6)))
        for doc_id in range(160)
    ]
    buckets = [
        set(sketch["buckets"])
        for sketch in sketches(sketcher, [text for _, text in rows])
    ]
    expected = brute_force.near_duplicate_groups(
        rows, 1, 80, lambda i, j: buckets[i] & buckets[j]
    )
    assert_rows_equal(
        cluster_similar_documents(documents(spark, rows), sketcher), expected
    )
    assert 100 < sum(row[-1] for row in expected) < 150 and len(confirmed) == 3


def test_large_clusters_and_shared_passage_need_fewer_comparisons_than_distinct_texts(
    spark, confirmed
):
    rng = random.Random(1)
    original = make_numbered_text(range(200)).split()
    # The variants are near-duplicates of the original, which has the largest id, but rarely of each other.
    texts = [" ".join(mutate_words(rng, original, 4)) for _ in range(999)] + [
        " ".join(original)
    ]
    texts += [generate_text(1, 50)] * 1000
    texts += [
        make_numbered_text(range(500, 570), range(start, start + 30))
        for start in range(1000, 31_000, 30)
    ]
    clusters = cluster_similar_documents(
        documents(spark, list(enumerate(texts))), ShingleSketcher(words=4)
    )
    expected = [
        (doc_id, doc_id - doc_id % 1000 if doc_id < 2000 else doc_id)
        for doc_id in range(3000)
    ]
    assert_rows_equal(clusters.select("doc_id", "component_id"), expected)
    assert sum(confirmed) < len(set(texts))


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "ONE"),
        (31, "two\tspaces"),
        (32, "É"),
        (33, "é"),
        (-9, generate_text(1, 60_000) + " more"),
    ]
    result = cluster_similar_documents(with_clashing_columns(documents(spark, rows)))
    assert_rows_equal(result, brute_force.near_duplicate_groups(rows, 5, 80))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(cluster_similar_documents(documents(spark, [])), [])


def test_sample_clusters_match_brute_force(spark, tiny_dir):
    expected = brute_force.near_duplicate_groups(load_sample_texts(tiny_dir), 4, 80)
    assert_rows_equal(queries.similar_document_groups(spark, tiny_dir), expected)


def test_large_cluster_is_not_rejoined_to_its_buckets_on_every_pass(
    spark, confirmed, lasting_scratch
):
    # The last two texts contain only shingles from the other texts, but too few to meet the similarity threshold.
    texts = [
        make_numbered_text(range(100), [unique_number])
        for unique_number in range(1000, 1300)
    ]
    texts += [make_numbered_text(range(79)), make_numbered_text(range(21, 100))]
    with recording(minhash, "_to_members") as joins:
        clusters = cluster_similar_documents(
            documents(spark, list(enumerate(texts))),
            ShingleSketcher(words=1, bands=4, rows=1),
        )
    assert_rows_equal(
        clusters.groupBy("component_id").count(), [(0, 300), (300, 1), (301, 1)]
    )
    first_count, *later_counts = (join.count() for join in joins)
    # Allow one join to find multi-component buckets, one to find unmerged members, and one across both passes combined.
    assert len(confirmed) == 3 and sum(later_counts) < 3.1 * first_count
