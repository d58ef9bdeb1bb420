"""Document quality classifier using calibrated kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the statistics with a linear
model. Each task accumulates the normal equations for its rows. Only the aggregated equations, whose size depends
solely on the number of features, are solved on the driver. Isotonic regression then calibrates ridge scores to
probabilities. It is fitted on leave-one-out scores, which have a closed form for ridge regression, so no holdout
set is needed.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.batches import sliced_udf
from cograph.llm.columns import text_bytes
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import task_count

# ASCII character classes. The fraction of a text in each class is used as a statistic.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "spaces": string.whitespace,
}
STATISTIC_NAMES = (
    *("words", "word_length", "line_length"),
    *("distinct_words", "top_word", "echoed_words", "repeated_lines"),
    *_CHARACTER_CLASSES,
)

_CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
_ROWS_PER_CHUNK = 2048
_CALIBRATION_STEP = 1 / 256
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel, plus an intercept feature."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(
            (statistics - self.center) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of good quality, on the output of :func:`with_statistics`."""

        def score_batch(statistics: pa.ListArray) -> pa.Array:
            raw_scores = np.concatenate(
                [
                    self.features(chunk) @ self.weights
                    for chunk in _split_into_chunks(_to_statistics_matrix(statistics))
                ]
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return stats_df.withColumn(
            "score", sliced_udf(score_batch, "double", F.col("statistics"))
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, an array of the values in ``STATISTIC_NAMES`` computed over the full text.

    Null and empty texts get all zeros, duplicate rows are preserved, and empty input produces empty output.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(_compute_text_statistics, texts.to_pylist()), pa.list_(pa.float64())
        )

    return docs.withColumn(
        "statistics",
        sliced_udf(compute_batch_statistics, "array<double>", text_bytes()),
    )


def train_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the rows from :func:`with_statistics` that have a ``doc_id, quality`` label of 0 or 1.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null ids, other label values and
    extra columns are ignored. Multiple labels for one id are averaged, and documents are not deduplicated.
    With no labelled rows the model always predicts 0.5; with a single class it always predicts that class.
    """
    if n_features < 1 or bandwidth <= 0 or ridge <= 0:
        raise ValueError("n_features, bandwidth and ridge must be positive")
    mean_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = materialize(
        stats_df.select("doc_id", "statistics")
        .join(mean_labels, "doc_id")
        .drop("doc_id")
    )
    features = _sample_fourier_features(examples, n_features, bandwidth, seed)
    if not row_count(examples):
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )
    examples = examples.coalesce(task_count(examples.sparkSession, row_count(examples)))

    partial_sums = examples.mapInArrow(
        partial(_accumulate_normal_equations, features), "cell long, value double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    equations = sums["value"].to_numpy().reshape(n_features + 1, -1)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked to start the JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(n_features + 1), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    loo_scores = examples.mapInArrow(
        partial(_leave_one_out_scores, features, weights, inverse),
        "score double, label double",
    )
    loo_scores = loo_scores.selectExpr(
        "least(greatest(score, -1), 2) AS score", "label"
    )
    aggregations = F.count("*"), F.sum("score"), F.sum("label")
    bins = (
        loo_scores.groupBy(F.floor(F.col("score") / _CALIBRATION_STEP))
        .agg(*aggregations)
        .collect()
    )
    return QualityModel(
        features, weights, *fit_isotonic_curve([row[1:] for row in sorted(bins)])
    )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ``count, score sum, label sum`` bins; return each pool's mean score and label."""
    pools = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _compute_text_statistics(text: bytes) -> list[float]:
    """Compute one text's statistics, applying log1p to sizes and sqrt to ratios to stabilize their variance."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    frequencies = Counter(words)
    class_counts = _CHARACTER_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    sizes = [
        len(words),
        (len(text) - class_counts[-1]) / len(words),
        len(words) / len(lines),
    ]
    word_counts = [
        len(frequencies),
        max(frequencies.values()),
        sum(map(operator.eq, words, words[1:])),
    ]
    ratios = [
        *(count / len(words) for count in word_counts),
        1 - len(set(lines)) / len(lines),
        *(class_counts / len(text)),
    ]
    return [*map(math.log1p, sizes), *map(math.sqrt, ratios)]


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_columns = [F.col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    moments = (
        F.array(*(F.zeroifnull(moment(column)) for column in stat_columns))
        for moment in (F.avg, F.stddev_pop)
    )
    mean, stddev = map(np.array, examples.agg(*moments).first())
    rng = np.random.default_rng(seed)
    length_scales = bandwidth * np.maximum(stddev, _MIN_SCALE)
    frequencies = (
        rng.standard_normal((len(STATISTIC_NAMES), n_features)) / length_scales[:, None]
    )
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * math.pi, n_features))


def _to_statistics_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_CHUNK, len(rows), _ROWS_PER_CHUNK))


def _iter_training_chunks(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield from zip(
            map(
                features, _split_into_chunks(_to_statistics_matrix(batch["statistics"]))
            ),
            _split_into_chunks(batch["label"].to_numpy()),
        )


def _accumulate_normal_equations(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's augmented matrix ``[Z'Z | Z'y]``, flattened to ``cell, value`` rows."""
    size = len(features.phases) + 1
    sums = np.zeros((size, size + 1))
    for feature_matrix, labels in _iter_training_chunks(features, batches):
        sums += feature_matrix.T @ np.column_stack([feature_matrix, labels])
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _leave_one_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's label and the score it would get if it were excluded from training."""
    for feature_matrix, labels in _iter_training_chunks(features, batches):
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        yield pa.record_batch(
            {
                "score": (feature_matrix @ weights - leverage * labels)
                / (1 - leverage),
                "label": labels,
            }
        )
