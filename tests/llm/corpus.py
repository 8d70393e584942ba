"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null and blank texts, unusual whitespace, non-ASCII characters, duplicate rows and ids, null ids.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "Ünïcode ÜNÏCODE no\xa0break\u2003space 漢字 🙂 \x00 \x1c"),
    (9004, "one"),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
    (9005, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus `extra_cols`."""
    default_cols = (
        "row_key",
        "computed",
        "label",
        "count",
        "digest",
        "shard",
        "block",
        "odd.name",
    )
    return df.withColumns(
        {name: F.lit("theirs") for name in (*default_cols, *extra_cols)}
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies and occasional line breaks."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return "".join(
        _rank_to_word(rank) + rng.choice("         \n") for rank in ranks
    ).strip()


def _rank_to_word(rank: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no su".split()[int(digit)] for digit in str(rank)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. `lower` lowercases only A-Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=repr)


def approx_rows(rows: list[tuple], rel: float) -> list[tuple]:
    """Wrap each float in `rows` in `pytest.approx` with relative tolerance `rel`."""
    return [
        tuple(
            pytest.approx(value, rel) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]
