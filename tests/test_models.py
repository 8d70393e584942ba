"""Model tests covering held-out accuracy, temporal data leakage and insufficient training data."""

from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from hourloom.models import attrition, hours, profiles, queries
from hourloom.operators.records import valid_records
from hourloom.schema import MINUTE_METRICS
from hourloom.sources.tables import read_attendance, read_valid_records
from hourloom.sql_specs import render_sql
from tests.builders import make_record, report_of, collect_sorted_rows, make_sheet_df
from tests.comparison import assert_same_table, run_sql

OCTOBER = date(2026, 10, 1)
DECEMBER = date(2026, 12, 1)


def run_reference_sql(sql, data_dir):
    return run_sql(render_sql(sql), data_dir)


def to_pandas_by_member(df):
    return df.toArrow().to_pandas().set_index("member_id").sort_index()


def test_forecast_beats_previous_month_baseline_without_leakage(
    spark, large_sample_dir
):
    forecast_df = queries.forecast_effective_hours(spark, large_sample_dir)
    reference_sql = """
        SELECT member_id,
               sum(effective_hours) FILTER (month(month_start) = 11) AS previous_hours,
               coalesce(sum(effective_hours) FILTER (month(month_start) = 12), 0) AS actual_hours
        FROM year_records GROUP BY member_id HAVING previous_hours IS NOT NULL"""
    assert_same_table(
        forecast_df.drop("predicted_hours"),
        run_reference_sql(reference_sql, large_sample_dir),
    )
    forecast_pdf = to_pandas_by_member(forecast_df)
    clipped_mae = (
        forecast_pdf.sub(forecast_pdf.actual_hours, axis=0).abs().clip(upper=200).mean()
    )
    assert (
        np.isfinite(forecast_pdf.predicted_hours).all()
        and (forecast_pdf.predicted_hours >= 0).all()
    )
    assert clipped_mae.predicted_hours < clipped_mae.previous_hours

    history_df = read_valid_records(spark, large_sample_dir).where(
        F.col("month_start") < DECEMBER
    )
    history_forecast_pdf = to_pandas_by_member(
        hours.forecast_effective_hours(history_df, DECEMBER)
    )
    assert np.allclose(
        history_forecast_pdf.predicted_hours, forecast_pdf.predicted_hours
    )


def test_attrition_risk_meets_auc_threshold_without_leakage(spark, large_sample_dir):
    scores_df = queries.predict_attrition(spark, large_sample_dir)
    reference_sql = """
        SELECT member_id, count(*) FILTER (month_start = '2026-10-01') AS present_days,
               NOT bool_or(month_start = '2026-11-01') AS dropped_out
        FROM present_dates GROUP BY member_id HAVING present_days > 0"""
    assert_same_table(
        scores_df.drop("risk"), run_reference_sql(reference_sql, large_sample_dir)
    )
    scores_pdf = to_pandas_by_member(scores_df)
    dropout_risk = scores_pdf.risk[scores_pdf.dropped_out]
    retained_risk = scores_pdf.risk[~scores_pdf.dropped_out]
    pairwise_diffs = np.subtract.outer(dropout_risk.values, retained_risk.values)
    assert scores_pdf.risk.between(0, 1).all()
    assert np.mean(pairwise_diffs > 0) + np.mean(pairwise_diffs == 0) / 2 >= 0.85

    attendance_df = read_attendance(spark, large_sample_dir)
    no_november_df = attendance_df.drop(
        *(name for name in attendance_df.columns if name.startswith("day_11_"))
    )
    assert np.allclose(
        to_pandas_by_member(attrition.predict_attrition(no_november_df, OCTOBER)).risk,
        scores_pdf.risk,
    )


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    clusters_pdf = to_pandas_by_member(queries.cluster_work_profiles(spark, sample_dir))
    totals_sql = (
        "SELECT member_id, greatest(sum(@minutes), 0) FROM year_records GROUP BY ALL"
    )
    minutes = (
        run_reference_sql(totals_sql, sample_dir)
        .to_pandas()
        .set_index("member_id")
        .sort_index()
    )
    minutes = minutes[minutes.sum(axis=1) > 0]
    shares = minutes.div(minutes.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        shares - shares.groupby(clusters_pdf.cluster_id).transform("mean"), axis=1
    )
    assert set(clusters_pdf.cluster_id) == set(range(5))
    assert np.allclose(clusters_pdf.total_minutes, minutes.sum(axis=1))
    assert np.allclose(clusters_pdf.distance, distances, atol=1e-9)
    assert (distances**2).sum() <= 0.45 * ((shares - shares.mean()) ** 2).values.sum()


def test_role_classifier_is_accurate_on_held_out_months(spark, sample_dir):
    roles_df = queries.infer_resource_type(spark, sample_dir)
    reference_sql = """
        SELECT member_id, month_start, month(month_start) >= 10 AS held_out,
               first(role ORDER BY n DESC, role) FILTER (role <> '') AS stated_type
        FROM (SELECT member_id, month_start, resource_type AS role, count(*) AS n
              FROM year_records GROUP BY ALL)
        GROUP BY ALL"""
    assert_same_table(
        roles_df.drop("predicted_type"), run_reference_sql(reference_sql, sample_dir)
    )
    roles_pdf = to_pandas_by_member(roles_df)
    assert set(roles_pdf.predicted_type) <= set(
        roles_pdf[~roles_pdf.held_out].stated_type.dropna()
    )
    held_out_pdf = roles_pdf[roles_pdf.held_out].dropna()
    assert np.mean(held_out_pdf.predicted_type == held_out_pdf.stated_type) >= 0.7


def test_imputed_hours_match_least_squares_fit(spark, sample_dir):
    records_pdf = run_reference_sql(
        "SELECT typed_hours, @minutes FROM year_records", sample_dir
    ).to_pandas()
    design_matrix = records_pdf[list(MINUTE_METRICS)].assign(intercept=1)
    train_mask = records_pdf.typed_hours.between(0, 24)
    missing_mask = records_pdf.typed_hours.isna()
    weights = np.linalg.lstsq(
        design_matrix[train_mask], records_pdf.typed_hours[train_mask]
    )[0]
    imputed_pdf = to_pandas_by_member(queries.impute_effective_hours(spark, sample_dir))
    expected = (design_matrix[missing_mask] @ weights).clip(0, 24)
    assert np.allclose(
        np.sort(imputed_pdf.estimated_hours), np.sort(expected), atol=1e-6
    )


def test_imputation_handles_collinear_and_infinite_minutes(spark):
    def make_row(minutes, raw_hours):
        return make_record(
            hours=raw_hours, qa_minutes=str(minutes), demo_minutes=str(minutes)
        )

    train_rows = [
        make_row(minutes, str(1 + minutes / 30)) for minutes in (0, 30, 90, 240)
    ]
    excluded_rows = [
        make_row(60, "480"),
        make_row(60, "-1"),
        make_row("inf", "2"),
        make_row("-inf", "2"),
    ]
    rows_to_impute = [
        make_row(60, "1:30"),
        make_row(60, None),
        make_row(-900, ""),
        make_row(9000, "NaN"),
    ]
    imputed_df = hours.impute_effective_hours(
        report_of(spark, *train_rows, *excluded_rows, *rows_to_impute)
    )
    assert np.allclose(
        collect_sorted_rows(imputed_df, "estimated_hours"),
        [[0], [3], [3], [24]],
        atol=1e-3,
    )


def test_imputation_fit_includes_extreme_finite_minutes(spark):
    train_rows = [
        make_record(hours=str(1 + n), qa_minutes=str(30 * n)) for n in range(4)
    ]
    extreme_rows = make_record(hours="11", demo_minutes="1e300"), make_record(
        hours=None, demo_minutes="5e299"
    )
    imputed_df = hours.impute_effective_hours(
        report_of(spark, *train_rows, *extreme_rows)
    )
    assert np.allclose(
        collect_sorted_rows(imputed_df, "estimated_hours"), [[6]], atol=1e-3
    )


def test_role_classifier_predicts_separable_minority_class(spark):
    rows = [
        make_record(f"A{n}", resource_type="Annotator", annotation_minutes="9")
        for n in range(2241)
    ]
    rows += [
        make_record(f"T{n}", resource_type="Trainer", demo_minutes="9")
        for n in range(9)
    ]
    roles_df = profiles.infer_resource_type(valid_records(report_of(spark, *rows)))
    assert collect_sorted_rows(
        roles_df.groupBy("stated_type", "predicted_type").count()
    ) == [
        ("Annotator", "Annotator", 2241),
        ("Trainer", "Trainer", 9),
    ]


def test_role_classifier_distinguishes_hundreds_of_balanced_classes(spark, monkeypatch):
    monkeypatch.setattr(profiles, "_ROLES_PER_BLOCK", 60)
    rows = [
        make_record(
            f"M{n}",
            f"2026-{month}",
            resource_type=f"R{n}",
            **dict.fromkeys(activities, "60"),
        )
        for n, activities in zip(range(250), combinations(MINUTE_METRICS, 4))
        for month in (1, 2, 3, 12)
    ]
    roles_df = profiles.infer_resource_type(valid_records(report_of(spark, *rows)))
    assert roles_df.where("predicted_type = stated_type").count() == 1000


def test_models_handle_empty_training_data(spark):
    report_df = report_of(
        spark,
        make_record(month="2026-11", hours="n/a"),
        make_record("M2", "2026-11", "inf"),
    )
    records_df = valid_records(report_df)
    assert collect_sorted_rows(
        hours.impute_effective_hours(report_df), "estimated_hours"
    ) == [(None,)]
    assert (
        collect_sorted_rows(profiles.infer_resource_type(records_df), "predicted_type")
        == [(None,)] * 2
    )
    assert collect_sorted_rows(profiles.cluster_work_profiles(records_df)) == []
    forecast_pdf = to_pandas_by_member(
        hours.forecast_effective_hours(records_df, DECEMBER)
    )
    assert np.isfinite(forecast_pdf.predicted_hours).all()
    attendance_df = make_sheet_df(
        spark, ["member_id", "day_10_31_2026"], ["M1", "P"], ["M2", ""]
    )
    assert collect_sorted_rows(attrition.predict_attrition(attendance_df, OCTOBER)) == [
        ("M1", 1, True, 0.5)
    ]


def test_models_handle_single_training_example(spark):
    rows = [
        make_record(month=month, qa_minutes="5") for month in ("2026-01", "2026-11")
    ]
    report_df = report_of(
        spark, *rows, make_record("M2", "2026-11", None, demo_minutes="inf")
    )
    records_df = valid_records(report_df)
    assert (
        collect_sorted_rows(profiles.infer_resource_type(records_df), "predicted_type")
        == [("QA",)] * 3
    )
    assert collect_sorted_rows(
        profiles.cluster_work_profiles(records_df), "distance"
    ) == [(0,), (0,)]
    forecast_df = hours.forecast_effective_hours(records_df, DECEMBER)
    assert collect_sorted_rows(forecast_df, "predicted_hours") == [(0,)] * 2
    assert 0 <= hours.impute_effective_hours(report_df).first().estimated_hours <= 24
