"""Tests for the quality classifier's components and its accuracy on held-out documents."""

import numpy as np
import pytest

from hourloom.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (str.upper, lambda t: t.replace(" ", " | "), lambda t: t[:40] * 30)
ROWS = [(i, generate_text(i, 80 + i)) for i in range(240)]
ROWS = [(i, TEXT_CORRUPTIONS[i % 6](text) if i % 6 < 3 else text) for i, text in ROWS]
LABELS = [(i, int(i % 6 >= 3)) for i in range(180)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_fit_pools_violators_by_weight():
    fitted = isotonic_fit(
        np.array([0.1, 0.6, 0.8, 0.2, 0.9]), np.array([1, 1, 1, 2, 1])
    )
    assert fitted == pytest.approx([0.1, 0.45, 0.45, 0.45, 0.9])


def test_distributed_fit_matches_ridge_solution(spark):
    statistics_df = compute_document_statistics(
        make_documents_df(spark, ROWS[:180]).repartition(7)
    )
    model = fit_quality_model(
        statistics_df, make_labels_df(spark, LABELS), n_features=32, ridge=0.5
    )
    features = model.features(
        np.array([row[1] for row in sorted(statistics_df.collect())])
    )
    residuals = np.array([label for _, label in LABELS]) - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.5 * model.weights)
    assert (np.diff(model.probabilities) >= 0).all()


def test_classifies_held_out_documents_and_scores_edge_cases(spark, either_plan):
    rows = [*ROWS, (300, generate_text(300, 50_000)), *EDGE_CASE_ROWS]
    labels_df = make_labels_df(
        spark, [*LABELS, *LABELS[:9], (3, 0), (200, None), (None, 1), (777, 1)]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "statistics"
    )
    scored_rows = score_quality(docs_df, labels_df).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all((scores[i] >= 0.7) == (i % 6 >= 3) for i in range(180, 240))
    assert scores[9000] == pytest.approx(scores[9001])


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = make_labels_df(spark, [])
    scored_df = score_quality(make_documents_df(spark, ROWS[:2]), empty_labels_df)
    assert collect_sorted_rows(scored_df.select("doc_id", "score")) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert score_quality(make_documents_df(spark, []), empty_labels_df).isEmpty()
