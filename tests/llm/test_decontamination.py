"""Test the positional index against a brute-force scan of every document."""

import re

import pytest

from hourloom.llm import positional_index
from hourloom.llm.decontamination import drop_contaminated, find_contamination
from hourloom.llm.positional_index import build_index, search
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION = "Which of the seven small moons is closest to the outer ring?"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(rows, items, ngram_size, slop):
    for item_id, item in set(items):
        query_terms = extract_terms(item)
        offsets = range(max(len(query_terms) - ngram_size + 1, 1))
        for phrase in {
            tuple(query_terms[pos : pos + ngram_size]) for pos in offsets
        } - {()}:
            for doc_id, words in (
                (doc_id, extract_terms(text)) for doc_id, text in rows
            ):
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    window = enumerate(
                        words[start : start + len(phrase) + slop], start + 1
                    )
                    ends = [
                        next((pos for pos, w in window if w == word), None)
                        for word in phrase
                    ]
                    if ends[-1]:
                        yield doc_id, item_id, start, ends[-1], ends[-1] - start - len(
                            phrase
                        )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force_scan(spark, monkeypatch, slop):
    monkeypatch.setattr(positional_index, "_QUERY_BLOCK_BYTES", 400)
    rows = [(i, generate_text(i, 150, vocabulary=9)) for i in range(25)] + [
        (30, "ba " * 50),
        *EDGE_CASE_ROWS,
    ]
    items = [(i, generate_text(100 + i, 1 + i, vocabulary=9)) for i in range(10)]
    items += [
        items[5],
        (20, "BA-ba, ba ba ba"),
        (21, "漢字 🙂"),
        (22, "?!"),
        (23, None),
    ]
    matches = search(
        build_index(make_documents_df(spark, rows)),
        make_benchmark_df(spark, items),
        4,
        slop,
    )
    assert collect_sorted_rows(matches.drop("row_key")) == collect_sorted_rows(
        reference_matches(rows, items, 4, slop)
    )


def test_matches_are_merged_and_never_span_documents(spark, either_plan):
    words = QUESTION.split()
    rows = [
        (1, f"Intro. {QUESTION.upper()} Outro, {'-'.join(words[:10])}"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
        (4, f"{generate_text(4, 50_000)} {QUESTION}"),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (10, QUESTION),
            (9, QUESTION),
            (9, "comes twice"),
            (None, "without an"),
            (8, ""),
        ],
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "n_matches", "spans"
    )
    result = find_contamination(docs, benchmark_df)
    assert result.count() == len(rows)
    assert collect_sorted_rows(result.filter("contaminated").drop("contaminated")) == [
        (1, 24, [(1, 13), (14, 24)], 22, [9, 10]),
        (4, 50_012, [(50_000, 50_012)], 12, [9, 10]),
        (9005, 5, [(3, 5)], 2, [9]),
        (9005, 5, [(3, 5)], 2, [9]),
        (None, 5, [(2, 4)], 2, []),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df.select("doc_id")) == collect_sorted_rows(
        result.filter("n_hit = 0").select("doc_id")
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()
    result = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result) == [(1, 12, [], 0, [], False)]
