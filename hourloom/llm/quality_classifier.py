"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training only
needs a fixed-size system of normal equations, aggregated from per-partition sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.tasks import (
    Columns,
    map_partitions,
    require,
    store,
    text_bytes,
    with_computed_columns,
    with_labels,
)
from hourloom.llm.text_statistics import compute_text_statistics

# The (numerator, denominator) counts for each ratio feature.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_beyond_ascii", "word_chars"),
    ("n_words", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_single_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_DIMENSIONS = len(_RATIO_FEATURES) + 1
_CALIBRATION_STEPS = 1000


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `statistics`: log word count and ratio features in [0, 1]."""

    def compute_features(block: pa.RecordBatch) -> Columns:
        counts = compute_text_statistics(block["text"].to_pylist())
        ratios = [
            counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIO_FEATURES
        ]
        return {
            "statistics": list(np.column_stack([np.log1p(counts["n_words"]), *ratios]))
        }

    featurized = with_computed_columns(
        docs, compute_features, "statistics array<double>", text_bytes()
    )
    return featurized.select("doc_id", "statistics")


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate `exp(-|(x - y) / length_scales|^2 / 2)`."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample the kernel's spectrum; each frequency yields a cosine and a sine feature."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(length_scales), n_features // 2)
        )
        return cls(samples / length_scales[:, None])

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and a monotonic calibration curve from scores (`knots`) to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add `ridge_score` and the calibrated `score` to `compute_document_statistics` output."""

        def predict(block: pa.RecordBatch) -> Columns:
            scores = self.features(_to_feature_matrix(block)) @ self.weights
            return {
                "score": np.interp(scores, self.knots, self.probabilities),
                "ridge_score": scores,
            }

        schema = "score double, ridge_score double"
        return with_computed_columns(statistics, predict, schema, F.col("statistics"))


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Train a model on `labels` (`doc_id`, `label` 0 or 1) and score every document.

    Returns `doc_id`, `score` (the probability of label 1) and `ridge_score` for each row. Scores
    depend only on the text, so duplicate rows get the same score. Null text is scored as empty, and
    other columns are ignored. Null labels and ids are excluded from training, and conflicting
    labels are averaged. With no labels, every score is 0.5. `fit_params` are passed to
    `fit_quality_model`.
    """
    statistics = store(compute_document_statistics(docs))
    return (
        fit_quality_model(statistics, labels, **fit_params)
        .score(statistics)
        .drop("statistics")
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all labelled rows. `bandwidth` is in standard deviations over all documents.

    Calibration uses each row's leave-one-out score, which has a closed form for ridge regression.
    This avoids label leakage without needing a holdout set.
    """
    require(
        n_features > 0 and n_features % 2 == 0, "n_features must be positive and even"
    )
    require(bandwidth > 0 and ridge > 0, "bandwidth and ridge must be positive")
    stddevs = statistics.agg(*map(_safe_stddev, range(_DIMENSIONS))).first()
    feature_map = FourierFeatures.draw(bandwidth * np.array(stddevs), n_features, seed)
    examples = with_labels(statistics, labels).select("statistics", "label")

    normal_equations = _build_normal_equations(examples, feature_map, n_features)
    # Avoid `inv`: the OpenBLAS LU routine can hang in a process that has forked to start a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(normal_equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ normal_equations[:, -1]

    def score_leave_one_out(block: pa.RecordBatch) -> Columns:
        features = feature_map(_to_feature_matrix(block))
        label = block["label"].to_numpy()
        leverage = np.sum(features @ inverse * features, axis=1)
        return {"ridge_score": (features @ weights - leverage * label) / (1 - leverage)}

    scored = with_computed_columns(
        examples, score_leave_one_out, "ridge_score double", *examples.columns
    )
    return QualityModel(feature_map, weights, *_calibrate(scored))


def _safe_stddev(dimension: int) -> Column:
    stddev = F.stddev_pop(F.col("statistics")[dimension])
    return F.when(stddev > 1e-9, stddev).otherwise(1.0)


def _to_feature_matrix(block: pa.RecordBatch) -> np.ndarray:
    return block["statistics"].flatten().to_numpy().reshape(-1, _DIMENSIONS)


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, n_features: int
) -> np.ndarray:
    """Build the augmented matrix `[Z'Z | Z'y]` by tree-aggregating per-partition sums."""
    shape = (n_features, n_features + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch))
            total += features.T @ np.column_stack([features, batch["label"]])
        if total.any():
            yield {"sums": [total.tobytes()]}

    partial_sums = map_partitions(examples, sum_partition, "sums binary").rdd
    return partial_sums.treeAggregate(
        np.zeros(shape),
        lambda acc, row: acc + np.frombuffer(row.sums).reshape(shape),
        np.add,
    )


def _calibrate(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    bin_id = F.width_bucket("ridge_score", F.lit(-0.5), F.lit(1.5), _CALIBRATION_STEPS)
    bins = (
        scored.groupBy(bin_id)
        .agg(F.avg("ridge_score"), F.avg("label"), F.count("*"))
        .collect()
    )
    if not bins:
        return np.zeros(1), np.full(1, 0.5)
    _, knots, positive_rates, counts = np.array(sorted(bins)).T
    return knots, isotonic_fit(positive_rates, counts)


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to `values` (pool adjacent violators algorithm)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, length = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, length = np.add(pools.pop(), (total, weight, length))
        pools.append((total, weight, int(length)))
    return np.concatenate(
        [np.full(length, total / weight) for total, weight, length in pools]
    )
