"""Tests for word-level perplexity against a pure-Python leave-one-out reference model."""

import math
import os
import random
import time
from collections import Counter
from contextlib import suppress

import numpy as np

from hourloom.llm import word_perplexity
from hourloom.llm.arrays import from_varints, argsort_hashes, to_varints
from hourloom.llm.kneser_ney import estimate_discounts
from hourloom.llm.quality_rules import apply_quality_rules
from hourloom.llm.word_perplexity import with_word_perplexity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    approx_rows,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from tests.plan_metrics import collect_stage_metrics


def extract_trigrams(text):
    tokens = ["< s>", "< s>", *split_words(text, lower=True), "< /s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def adjusted_counts(trigram_counts):
    raw_counts = Counter(
        trigram[i:] for trigram in trigram_counts.elements() for i in range(3)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    return Counter(
        {
            g: (
                raw_counts[g]
                if len(g) == 3 or g[0] == "< s>"
                else continuation_counts[g]
            )
            for g in raw_counts
        }
    )


def test_perplexities_match_reference(spark):
    rows = [(i, generate_text(i, 40, 25)) for i in range(8)] + EDGE_CASE_ROWS
    trigram_counts = Counter(
        trigram for _, text in rows for trigram in extract_trigrams(text)
    )
    corpus_counts = adjusted_counts(trigram_counts)
    counts_of_counts = {
        n: Counter(c for ngram, c in corpus_counts.items() if len(ngram) == n)
        for n in (1, 2, 3)
    }

    def compute_surprisal(trigram):
        counts = adjusted_counts(trigram_counts - Counter([trigram]))
        probability = 1 / (vocab_size + 1)
        for n in (1, 2, 3):
            ngram, discounts = trigram[-n:], [
                0,
                *estimate_discounts(counts_of_counts[n]),
            ]
            if successor_counts := [
                count for other, count in counts.items() if other[:-1] == ngram[:-1]
            ]:
                discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
                backoff_mass = sum(
                    discounts[min(count, 3)] for count in successor_counts
                )
                probability = (discounted_count + backoff_mass * probability) / sum(
                    successor_counts
                )
        return -math.log(probability)

    vocab_size = counts_of_counts[1].total()
    doc_trigrams = ((i, extract_trigrams(text)) for i, text in rows)
    expected = collect_sorted_rows(
        (i, math.exp(sum(map(compute_surprisal, trigrams)) / len(trigrams)))
        for i, trigrams in doc_trigrams
    )
    actual_df = with_word_perplexity(make_documents_df(spark, rows)).select(
        "doc_id", "word_perplexity"
    )
    assert collect_sorted_rows(actual_df) == approx_rows(expected, rel=1e-5)


def test_rejects_common_words_in_scrambled_order(spark):
    # The synthetic words share a prefix and suffix, so short byte n-grams cannot detect word order.
    words = [f"the{number:03}one" for number in range(200)]
    texts = [words[i:] + words[:i] for i in range(40)] + [
        random.Random(0).sample(words, 200)
    ]
    rows = [(i, " ".join(text), "plain") for i, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert collect_sorted_rows(
        apply_quality_rules(docs_df).filter("NOT kept").select("doc_id")
    ) == [(40,)]


def file_sizes(directories):
    sizes = {}
    for dirpath, _, filenames in (
        entry for directory in directories for entry in os.walk(directory)
    ):
        for filename in filenames:
            with suppress(FileNotFoundError):
                sizes[dirpath, filename] = os.path.getsize(
                    os.path.join(dirpath, filename)
                )
    return sizes


def test_avoids_shuffling_text_and_handles_empty_batches(spark, monkeypatch):
    # The vocabulary is so small that the texts are much larger than their distinct n-grams.
    n_texts, n_words = 20, 50_000
    docs_df = make_documents_df(
        spark,
        [(i, generate_text(i, n_words, 8)) for i in range(n_texts)] + EDGE_CASE_ROWS,
    )
    results = []

    def collect_scores():
        results.append(
            collect_sorted_rows(
                with_word_perplexity(docs_df).select("doc_id", "word_perplexity")
            )
        )

    shuffle_bytes = sum(
        stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(spark, collect_scores)
    )
    assert shuffle_bytes < n_texts * n_words / 5
    monkeypatch.setattr(word_perplexity, "_BYTES_PER_WAVE", n_texts * n_words)
    collect_scores()
    assert results[1] == results[0] and len(results[0]) == n_texts + len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert with_word_perplexity(make_documents_df(spark, [])).isEmpty()


def test_varint_encoding_round_trips_counts_of_any_size():
    counts = np.array(
        [0, *(2**bits + offset for bits in range(63) for offset in (-1, 0, 1))]
    )
    for values in (counts, counts[::-1], counts[:0]):
        assert from_varints(to_varints(values)[0]).tolist() == values.tolist()


def test_sorts_keys_that_differ_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 0, 2**63 + 1], np.uint64)
    assert argsort_hashes(keys).tolist() == np.argsort(keys, kind="stable").tolist()
