"""Tests for bucketed scratch tables."""

from collections import Counter

import pytest

from hourloom.sources import scratch
from hourloom.sources.scratch import (
    BucketSpec,
    discard,
    materialize_buckets,
    union_buckets,
)


@pytest.mark.parametrize("keys", [[], [None, None, 7, *range(20)]])
def test_bucketed_tables_aggregate_without_shuffle_and_are_cleaned_up(
    spark, monkeypatch, tmp_path, keys
):
    shared_dir = tmp_path / "the team's 100% own folder"
    bucket_spec = BucketSpec(5, "key")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(shared_dir))
    tables_before = spark.catalog.listTables()
    df = spark.createDataFrame([(key,) for key in keys], "key long").coalesce(2)
    tables = [materialize_buckets(df, bucket_spec) for _ in range(2)]

    counts_df = union_buckets(tables, bucket_spec).groupBy("key").count()
    assert dict(counts_df.collect()) == Counter(2 * keys)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    discard(*tables)
    assert spark.catalog.listTables() == tables_before and not list(
        shared_dir.iterdir()
    )
