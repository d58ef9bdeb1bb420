"""Tests for the kernel ridge quality classifier: numerical correctness, held-out accuracy and edge cases."""

import re
import shutil
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from cograph.llm import queries
from cograph.llm.quality_classifier import (
    STATISTIC_NAMES,
    fit_isotonic_curve,
    train_quality_model,
    with_statistics,
)
from tests.brute_force import roc_auc
from tests.llm.brute_force import encoded
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def sample_scores(spark, small_dir):
    return collect_rows(queries.quality_scores(spark, small_dir))


def test_aggregated_normal_equations_solve_nonlinear_problem(spark):
    points = np.zeros((3000, len(STATISTIC_NAMES)))
    points[:, :2] = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    stats_df = make_df(
        spark, list(enumerate(points.tolist())), "doc_id long, statistics array<double>"
    ).repartition(5)
    model = train_quality_model(
        stats_df,
        make_df(spark, list(enumerate(labels[:2500].tolist())), LABELS_SCHEMA),
        bandwidth=1,
    )

    features = model.features(points[:2500])
    gradient = (
        features.T @ (features @ model.weights - labels[:2500]) + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6
    sq_distances = (
        ((points[:200] - points[0])[:, :2] / points[:2500, :2].std(axis=0)) ** 2
    ).sum(axis=1)
    assert (
        np.abs(
            features[:200, :-1] @ features[0, :-1] - np.exp(-sq_distances / 2)
        ).mean()
        < 0.1
    )
    held_out_scores = collect_rows(
        model.score(stats_df).filter("doc_id >= 2500").select("doc_id", "score")
    )
    assert (
        np.mean([abs(score - labels[doc_id]) for doc_id, score in held_out_scores])
        < 0.06
    )


def test_computes_statistics_for_edge_case_texts(spark):
    rows = [*make_edge_case_rows(), (30, "Buy NOW now now!\n$5\n \n$5")]
    expected = []
    char_classes = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:]",
        rb"[!?]",
        rb"[#$%&*+<=>@\\^_`{|}~]",
        rb"\s",
    ]
    for data in (encoded(text) for _, text in rows):
        words, lines = data.split(), [
            line for line in data.split(b"\n") if line.split()
        ]
        if not words:
            expected.append([0] * len(STATISTIC_NAMES))
            continue
        sizes = [len(words), np.mean(list(map(len, words))), len(words) / len(lines)]
        counts = [
            len(set(words)),
            Counter(words).most_common(1)[0][1],
            sum(a == b for a, b in pairwise(words)),
        ]
        ratios = [*np.divide(counts, len(words)), 1 - len(set(lines)) / len(lines)]
        ratios += [
            len(re.findall(pattern, data)) / len(data) for pattern in char_classes
        ]
        expected.append([*np.log1p(sizes), *np.sqrt(ratios)])
    actual = [
        row[0]
        for row in collect_rows(
            with_statistics(documents(spark, rows)).select("statistics")
        )
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_calibration_is_fitted_on_leave_one_out_scores(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, len(STATISTIC_NAMES)))
    labels = (points[:, 0] + rng.normal(size=60) > 0).astype(int)
    stats_df = make_df(
        spark, list(enumerate(points.tolist())), "doc_id long, statistics array<double>"
    )
    model = train_quality_model(
        stats_df,
        make_df(spark, list(enumerate(labels.tolist())), LABELS_SCHEMA),
        n_features=24,
    )
    features = model.features(points)
    bins = defaultdict(int)
    for row, train_mask in enumerate(~np.eye(60, dtype=bool)):
        inverse = np.linalg.pinv(
            features[train_mask].T @ features[train_mask] + 0.1 * np.eye(25),
            hermitian=True,
        )
        score = features[row] @ inverse @ features[train_mask].T @ labels[train_mask]
        bins[np.floor(256 * score)] += np.array([1, score, labels[row]])
    scores, probabilities = fit_isotonic_curve(bins[key] for key in sorted(bins))
    assert model.ridge_scores == pytest.approx(
        scores
    ) and model.probabilities == pytest.approx(probabilities)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, probabilities = fit_isotonic_curve(
        [(2, 0.2, 0), (1, 0.3, 0.5), (1, 0.4, 1), (3, 1.5, 0), (2, 1.8, 2)]
    )
    assert scores == pytest.approx([0.1, 0.44, 0.9]) and probabilities == pytest.approx(
        [0, 0.3, 1]
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (seed, generate_text(seed, 50).replace(" ", "$$ " if seed % 2 else " "))
            for seed in range(50, 90)
        ),
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(50, 86)]
    labels += [(50, 1), (21, 0), (21, 1), (None, 1), (86, 7), (87, None)]
    stats_df = with_statistics(with_clashing_columns(documents(spark, rows)))
    model = train_quality_model(
        stats_df, with_clashing_columns(make_df(spark, labels, LABELS_SCHEMA))
    )
    scores = collect_rows(model.score(stats_df).select("doc_id", "score"))
    assert [row[0] for row in scores] == [row[0] for row in rows] and all(
        0 <= row[1] <= 1 for row in scores
    )
    assert scores[0][1] == pytest.approx(scores[1][1])
    assert [round(score) for _, score in scores[-4:]] == [1, 0, 1, 0]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    stats_df = with_statistics(
        documents(spark, [(1, "tea"), (2, generate_text(2, 30)), (3, None)])
    )
    model = train_quality_model(stats_df, make_df(spark, labels, LABELS_SCHEMA))
    assert_rows_equal(model.score(stats_df).select("score"), [(score,)] * 3)


def test_empty_input_returns_no_rows(spark):
    stats_df = with_statistics(documents(spark, []))
    assert_rows_equal(
        train_quality_model(stats_df, make_df(spark, [(1, 1)], LABELS_SCHEMA)).score(
            stats_df
        ),
        [],
    )


def test_held_out_sample_scores_meet_auc_and_calibration_targets(
    small_dir, sample_scores
):
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (row[2] >= 0.3)
        for row in sample_scores
    )
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    y_true, scores = np.array(
        [
            (labels[row[0]], row[2])
            for row in sample_scores
            if row[1] and row[0] in labels
        ]
    ).T
    assert roc_auc(scores[y_true == 1], scores[y_true == 0]) >= 0.8
    assert np.mean((scores - y_true) ** 2) <= 0.6 * y_true.var()


def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, sample_scores, tmp_path
):
    labels = read_table_rows(small_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, 1 - quality if is_held_out(doc_id) else quality)
        for doc_id, quality in labels
    ]
    pq.write_table(
        make_arrow_table(flipped_labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )
    shutil.copyfile(f"{small_dir}/documents.parquet", tmp_path / "documents.parquet")
    actual = dict(
        collect_rows(
            queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
        )
    )
    assert actual == pytest.approx({row[0]: row[2] for row in sample_scores}, abs=1e-6)
