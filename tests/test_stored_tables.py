"""Tests for partitioned tables and scratch storage, including crash recovery."""

from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hourloom.errors import ConfigurationError
from hourloom.sources.files import Location
from hourloom.sources.partitioned import PartitionedTable
from hourloom.sources.scratch import discard, materialize, shared_folder, size_in_bytes
from tests.builders import list_data_files, collect_sorted_rows, table


@pytest.fixture
def stored(spark, tmp_path):
    df = table(
        spark,
        "key string, n long, part long",
        [("a", 1, 1), ("b", 1, 2), ("c", 1, None)],
    )
    target = PartitionedTable(spark, str(tmp_path), df.schema, "part")
    target.replace_all(df)
    return target


def add_one(rows):
    return rows.withColumn("n", F.col("n") + 1)


def test_rewrites_only_selected_partitions(stored, tmp_path):
    files_before = list_data_files(tmp_path / "part=2")
    stored.rewrite(stored.partitions_of(stored.read().filter("key != 'b'")), add_one)
    assert collect_sorted_rows(stored.read(), "key", "n") == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
    ]
    assert list_data_files(tmp_path / "part=2") == files_before


def test_rewritten_table_is_readable_as_plain_parquet(spark, stored):
    stored.rewrite({"1", "2"}, lambda rows: add_one(rows).filter("part = 1"))
    assert collect_sorted_rows(spark.read.parquet(stored.path)) == [
        ("a", 2, 1),
        ("c", 1, None),
    ]


def test_rewrite_can_empty_all_partitions(stored):
    stored.rewrite(stored.partitions(), lambda rows: rows.filter("n < 0"))
    assert stored.read().isEmpty()


@pytest.mark.parametrize("journal_file", ["intent", "cleared", "done"])
def test_rewrite_is_idempotent_after_partial_journal_write(
    stored, monkeypatch, journal_file
):
    original_write_text = Location.write_text

    def fail_mid_write(location, text):
        if location.uri.endswith(journal_file):
            original_write_text(location, text[:3])
            raise InterruptedError
        original_write_text(location, text)

    stored.rewrite({"1"}, add_one, "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", fail_mid_write)
        stored.rewrite({"1", "2"}, add_one, "second")
    for _ in range(2):
        stored.rewrite({"1", "2"}, add_one, "second")
    assert collect_sorted_rows(stored.read(), "key", "n") == [
        ("a", 3),
        ("b", 2),
        ("c", 1),
    ]


@pytest.mark.parametrize("files_moved", [0, 1])
def test_recover_completes_interrupted_partition_replacement(
    stored, monkeypatch, files_moved
):
    original_move_to = Location.move_to
    move_counter = count()

    def fail_mid_commit(source, target):
        if next(move_counter) == files_moved:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_mid_commit)
        stored.rewrite({"1", "2"}, add_one)
    assert ("a", 1) not in collect_sorted_rows(stored.read(), "key", "n")
    stored.recover()
    assert collect_sorted_rows(stored.read(), "key", "n") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_rewrite_rejects_writes_to_unselected_partitions(stored):
    with pytest.raises(ValueError, match="did not read"):
        stored.rewrite({"1"}, lambda rows: rows.withColumn("part", F.lit(2)))
    assert collect_sorted_rows(stored.read(), "key", "part") == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]


def test_materialize_writes_to_shared_folder(spark):
    shared_location = Location(spark, shared_folder(spark))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_location.contains(Location(spark, file)) for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_folder_operations_reject_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).remove_temporary_folder()


def test_materialize_records_size_and_discard_deletes_files(spark):
    df = table(
        spark, "n long, word string, more array<int>", [(1, "äb", [7]), (2, None, None)]
    )
    materialized_df = materialize(df, measure=True)
    file = materialized_df.inputFiles()[0]
    discard(materialized_df)
    assert not Location(spark, file).exists()
    assert size_in_bytes(materialized_df) == size_in_bytes(df) == 2 * 32 + 3 + 3
