"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hourloom.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated dataset with a few hundred members."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a generated dataset large enough to evaluate models and estimates."""
    return _get_sample_dir("sf0.1")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings: dict[str, str] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def rows_written(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, int]]:
    """Record the output path and the row count of the new files for each Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        output_dir = Path(path.removeprefix("file:"))
        existing_files = set(output_dir.rglob("part-*"))
        original_write(writer, path, *args, **kwargs)
        new_files = set(output_dir.rglob("part-*")) - existing_files
        writes.append(
            (path, sum(pq.read_metadata(file).num_rows for file in new_files))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return writes
