"""Tests for approximate aggregations and sampling, validated against exact pandas results."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourloom.analytics import queries
from hourloom.operators.records import valid_records
from hourloom.quality import sampling
from hourloom.schema import METRICS
from hourloom.sources.scratch import materialize
from hourloom.sources.tables import read_valid_records, table_path
from tests.builders import make_record, report_of, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write records with high-cardinality member IDs, a few hot keys, invalid values and duplicates."""
    rng = random.Random(0)
    weighted_ids = ["M0"] * 330 + ["H2"] * 24 + ["H1"] * 7 + [" ", None]
    rows = [
        make_record(
            (
                rng.choice(weighted_ids)
                if rng.random() < 0.363
                else f"M{rng.randrange(30_000)}"
            ),
            rng.choice(["2026-01", "2026-1", "2026-02", "2026-05", "2025-12", "bad"]),
            rng.choice(
                [str(rng.gauss(3, 3)), str(rng.gauss(3, 3)), "8", "0", "1:30", None]
            ),
            qa_minutes=rng.choice(["", "", "30", "45"]),
            project_code=rng.choice(["A"] * 40 + [" A", "B", None]),
            entry_id=rng.choice([n, n, None]),
            work_date=rng.choice([date(2026, 1, 1) + timedelta(n % 28)] * 9 + [None]),
        )
        for n in range(40_000)
    ]
    rows += [make_record("M7", "2026-07", resource_type=None, demo_minutes="-5")] * 3
    output_dir = str(tmp_path_factory.mktemp("crowd"))
    report_of(spark, *rows).write.parquet(table_path(output_dir, "report_raw"))
    return output_dir


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return read_valid_records(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def this_year(records):
    return records[records.month_start >= date(2026, 1, 1)]


def test_distinct_member_estimates_are_within_five_percent(spark, data_dir, records):
    months = pd.to_datetime(records.month_start).dt.to_period("M").dt
    labelled_pdfs = (
        records.assign(label=months.strftime(fmt)) for fmt in ("%Y-%m", "%Y-Q%q", "%Y")
    )
    period_groups = pd.concat(labelled_pdfs).groupby(["project_code", "label"])
    exact_counts = period_groups.member_id.agg(["size", "nunique"])
    actual = collect_sorted_rows(queries.approx_distinct_members(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, size) for key, size in exact_counts["size"].items()
    ]
    for (*_, estimate), member_count in zip(actual, exact_counts["nunique"]):
        assert estimate >= 1 and abs(estimate - member_count) <= max(
            2, 0.05 * member_count
        )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    spark, data_dir, this_year
):
    unpivoted_pdf = this_year.melt("month_start", list(METRICS)).query("value != 0")
    sorted_values = {
        key: np.sort(group.value)
        for key, group in unpivoted_pdf.groupby(["month_start", "variable"])
    }
    actual = collect_sorted_rows(queries.approx_metric_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in sorted_values.items()
    ]
    for month, metric, value_count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(sorted_values[month, metric] == estimate) + 1
            assert (
                np.abs(ranks - quantile * value_count).min() <= 0.005 * value_count + 1
            )


def test_detects_frequent_member_ids_and_excludes_rare_ids(spark, data_dir, this_year):
    exact_counts = Counter(zip(this_year.month_start, this_year.member_id))
    month_totals = Counter(this_year.month_start)
    actual = collect_sorted_rows(queries.approx_shared_logins(spark, data_dir))
    frequent_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * month_totals[key[0]]
    }
    assert frequent_keys <= {row[:2] for row in actual}
    for month, member_id, month_total, estimate in actual:
        assert month_total == month_totals[month]
        assert exact_counts[month, member_id] >= 0.01 * month_total
        assert abs(estimate - exact_counts[month, member_id]) <= 0.005 * month_total


def test_stratified_sample_has_exact_sizes_and_no_date_bias(spark, data_dir, this_year):
    source_df = read_valid_records(spark, data_dir, 2026)
    sample_rows = collect_sorted_rows(sampling.audit_sample(source_df))
    stratum_sizes = Counter(zip(this_year.month_start, this_year.resource_type))
    assert Counter(row[:3] for row in sample_rows) == {
        (*stratum, size): math.ceil(size / 50)
        for stratum, size in stratum_sizes.items()
    }
    record_columns = ("entry_id", "member_id", "work_date", "effective_work_hour")
    population = Counter(
        collect_sorted_rows(source_df, "month_start", "resource_type", *record_columns)
    )
    assert Counter(row[:2] + row[3:] for row in sample_rows) <= population
    in_first_half = [row[5] <= date(2026, 1, 14) for row in sample_rows if row[5]]
    assert np.mean(in_first_half) == pytest.approx(0.5, abs=0.08)

    reordered_df = source_df.repartition(7).sortWithinPartitions(F.rand(3))
    assert collect_sorted_rows(sampling.audit_sample(reordered_df)) == sample_rows
    assert collect_sorted_rows(sampling.audit_sample(source_df, seed=1)) != sample_rows


def test_duplicate_records_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_BLOCK", 300)
    rows = [make_record("pasted")] * 2000 + [make_record(f"M{n}") for n in range(4000)]
    sample_df = sampling.audit_sample(valid_records(report_of(spark, *rows)), one_in=10)
    sample_counts = Counter(
        collect_sorted_rows(sample_df, "member_id", "stratum_records")
    )
    assert sample_counts.total() == 600
    assert sample_counts["pasted", 6000] == pytest.approx(200, abs=40)


def test_sampling_materializes_only_candidates_and_retries_if_too_few(
    spark, monkeypatch, rows_written
):
    rows = [
        make_record(f"M{n * (n % 3 > 0)}", f"2026-{n % 4 + 1}") for n in range(30_000)
    ]
    records_df = materialize(valid_records(report_of(spark, *rows).repartition(4)))
    rows_written.clear()
    sample_rows = collect_sorted_rows(sampling.audit_sample(records_df))
    assert (
        len(sample_rows) == 600
        and sum(row_count for _, row_count in rows_written) < 1500
    )

    baseline_write_count = len(rows_written)
    monkeypatch.setattr(sampling, "_SAFETY_MARGIN", 0.0)
    assert collect_sorted_rows(sampling.audit_sample(records_df)) == sample_rows
    assert len(rows_written) > 2 * baseline_write_count
