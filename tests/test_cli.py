"""Tests for the CLI commands that list and run built-in queries."""

from hourloom import cli
from hourloom.catalog import discover_queries


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_query_prints_results_or_writes_parquet(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["query", "month_coverage", sample_dir]) == 0
    assert "January - 2026" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "headcount_movement", sample_dir, f"--target={tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 12
