"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from collections import Counter

import pytest

from hourloom.llm import repeated_passages
from hourloom.llm.repeated_passages import locate_repeats, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def reference_passage_removal(rows, width):
    def extract_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    window_counts = Counter(
        window for _, text in rows for window in extract_windows(split_words(text))
    )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        starts = [
            i
            for i, window in enumerate(extract_windows(words))
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_removal_matches(spark, rows, width):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "removed", "n_words", "spans", "start"
    )
    result_rows = remove_repeated_passages(docs_df, width).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        reference_passage_removal(rows, width)
    )
    assert {(row.spans, row.row_key) for row in result_rows} == {("theirs", "theirs")}


def test_removes_duplicate_passages_within_and_across_documents(spark, either_plan):
    passage = generate_text(0, 120).split()
    excerpts = [
        passage[start : start + size]
        for start, size in ((0, 120), (3, 35), (50, 34), (70, 50))
    ]
    double_spaced = map("  ".join, excerpts)
    texts = [
        f"{generate_text(i + 1, 60)}\n{words} {generate_text(i + 9, 40)}"
        for i, words in enumerate(double_spaced)
    ]
    texts += [
        f"{generate_text(20, 40)} between {generate_text(20, 40)}",
        "x " * 36,
        "y " * 35,
        "p q r " * 400,
    ]
    texts += [
        generate_text(21, 30_000),
        generate_text(21, 900),
        generate_text(22, 50),
        generate_text(22, 50).upper(),
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(50, 40)),
        (50, generate_text(50, 40)),
        *EDGE_CASE_ROWS,
    ]
    assert_removal_matches(spark, rows, 35)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 5000), (4, 30), (12, 3)])
def test_detects_random_repeats_in_dense_shards(spark, monkeypatch, width, vocabulary):
    monkeypatch.setattr(repeated_passages, "_TILE_BYTES", 2000)
    rows = [(i, generate_text(i, 5 * i, vocabulary)) for i in range(40)]
    assert_removal_matches(spark, [*rows, *EDGE_CASE_ROWS], width)


def test_near_duplicates_do_not_inflate_span_count(spark):
    words = generate_text(0, 200).split()
    rows = [
        (i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(200)
    ]
    n_windows = len(rows) * (len(words) - 34)
    assert locate_repeats(make_documents_df(spark, rows)).count() < n_windows / 5
    assert_removal_matches(spark, rows, 35)


def test_handles_shard_skew_from_frequent_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_TILE_BYTES", 2000)
    frequent_phrase = generate_text(0, 33)
    rows = [
        (
            i,
            f"{generate_text(1 + i % 70, 30, 9)} {frequent_phrase} {generate_text(100 + i, 30, 9)}",
        )
        for i in range(90)
    ]
    assert_removal_matches(spark, [*rows, (90, "x " * 5000), *EDGE_CASE_ROWS], 35)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " A\nb\t1 2  3 c\n\nd 1 2 3\n"),
        (2, "1 2 3"),
        (3, " left\talone \n"),
        (4, None),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), width=3)
    assert collect_sorted_rows(result_df.select("doc_id", "text", "removed")) == [
        (1, " A\nb\tc\n\nd", [(2, 5), (7, 10)]),
        (2, "", [(0, 3)]),
        (3, " left\talone \n", []),
        (4, None, []),
    ]


def test_handles_empty_input(spark):
    assert (
        remove_repeated_passages(make_documents_df(spark, []))
        .select("n_removed")
        .isEmpty()
    )
