"""Tests for Kneser-Ney against a pure-Python reference, and quality rules on synthetic data."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourloom.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from hourloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    measure_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    approx_rows,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string"


def extract_ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def build_reference_perplexity(training_texts, order):
    raw_counts = Counter(
        ngram[i:]
        for t in training_texts
        for ngram in extract_ngrams(t, order)
        for i in range(order)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts_by_history = defaultdict(dict)
    for ngram, count in raw_counts.items():
        use_raw_count = len(ngram) == order or ngram[0] == 0xFF
        counts_by_history[ngram[:-1]][ngram[-1]] = (
            count if use_raw_count else continuation_counts[ngram]
        )
    counts_of_counts = Counter(
        (len(h), count)
        for h, counts in counts_by_history.items()
        for count in counts.values()
    )

    def compute_discounts(history_length):
        n1, n2, n3, n4 = (
            counts_of_counts[history_length, count] for count in (1, 2, 3, 4)
        )
        if min(n1, n2, n3, n4):
            y = n1 / (n1 + 2 * n2)
            discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def compute_probability(ngram):
        lower_order_prob = compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        if not (counts := counts_by_history.get(ngram[:-1])):
            return lower_order_prob
        discounts = compute_discounts(len(ngram) - 1)
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(other_count, 3)] for other_count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    history = extract_ngrams(training_texts[0], order)[5][:-1]
    assert sum(
        compute_probability(history + bytes([byte])) for byte in range(255)
    ) == pytest.approx(1)

    def compute_perplexity(text):
        ngram_counts = Counter(extract_ngrams(text, order))
        neg_log_likelihood = -sum(
            math.log(compute_probability(ngram)) * count
            for ngram, count in ngram_counts.items()
        )
        return math.exp(neg_log_likelihood / ngram_counts.total())

    return compute_perplexity


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("order", [2, 4])
def test_counts_and_perplexities_match_reference(spark, either_plan, order):
    training_rows = [(i, generate_text(i, 60)) for i in range(8)] + EDGE_CASE_ROWS[::2]
    special_rows = [
        (20, "a a a a"),
        (21, "x y\n \nx y\n \nx y \nx y\n<b> #1"),
        (22, generate_text(22, 40_000)),
    ]
    rows = [*training_rows[:3], *special_rows, *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "perplexity", "n_words", "lang"
    )
    metrics_df = measure_documents(
        docs_df, fit_kneser_ney(make_documents_df(spark, training_rows), order)
    )
    reference_perplexity = build_reference_perplexity(
        [text for _, text in training_rows], order
    )
    expected = collect_sorted_rows(
        (i, *reference_counts(text), reference_perplexity(text)) for i, text in rows
    )
    actual = collect_sorted_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS, "perplexity")
    )
    assert actual == approx_rows(expected, rel=1e-5)


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = random.Random(0)

    def generate_noise(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(300))

    rows = [(i, generate_text(i, 400), "plain") for i in range(100)]
    rows += [(100 + i, generate_noise("qrtvwxyz"), None) for i in range(30)]
    rows += [
        (200, generate_noise("qrtvwxyz"), "plain"),
        (201, generate_text(201, 400), None),
    ]
    verdicts_df = apply_quality_rules(spark.createDataFrame(rows, SCHEMA))
    rejected_df = verdicts_df.filter(~F.col("kept")).select(
        "doc_id", F.col("perplexity") > F.col("upper")
    )
    assert collect_sorted_rows(rejected_df) == [(200, True), (201, False)]


def test_base_thresholds_are_exact_and_single_document_is_within_perplexity_bounds(
    spark,
):
    def make_text(n_distinct, n_repeated):
        return " ".join(
            [*(f"w{i}" for i in range(n_distinct)), *["again"] * n_repeated]
        )

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(30, 30),
        make_text(30, 31),
        None,
        None,
    ]
    docs_df = spark.createDataFrame(
        [(i, t, f"own {i}") for i, t in enumerate(texts)], SCHEMA
    )
    verdicts_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "kept", "lower")
    )
    assert [row.kept for row in verdicts_df.orderBy("doc_id").collect()] == [
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert verdicts_df.filter(F.col("kept") == F.col("base_failed")).isEmpty()


def test_model_save_and_load_preserves_results(spark, tmp_path):
    model = fit_kneser_ney(
        make_documents_df(spark, [(1, generate_text(1, 500))]), order=3
    )
    model.save(str(tmp_path))
    docs_df = spark.createDataFrame([(2, generate_text(2, 80), "plain")], SCHEMA)
    loaded_model = KneserNeyModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        apply_quality_rules(docs_df, loaded_model)
    ) == collect_sorted_rows(apply_quality_rules(docs_df, model))


def test_handles_empty_input(spark):
    assert (
        apply_quality_rules(spark.createDataFrame([], SCHEMA)).select("kept").isEmpty()
    )
