"""Test Katz backoff against an in-memory reference model and check its normalisation."""

import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from hourloom.llm import katz, queries
from hourloom.llm.katz import Discounts, KatzModel, fit_katz, score_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    approx_rows,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.plan_metrics import collect_stage_metrics

START, END = " start", " end"


def tokenize(text):
    return (START, *split_words(text, lower=True), END)


def reference_scores(train_rows, rows, order, min_count):
    counts = Counter(
        tokens[pos : pos + n]
        for tokens in (tokenize(text) for _, text in train_rows)
        for n in range(1, order + 1)
        for pos in range(len(tokens) - n + 1)
    )
    ngrams = {ngram: count for ngram, count in counts.items() if ngram != (START,)}
    unigrams = [ngram for ngram in ngrams if len(ngram) == 1]
    counts[()] = sum(ngrams[ngram] for ngram in unigrams)
    count_of_counts = Counter((len(ngram), count) for ngram, count in ngrams.items())
    discounts = [
        Discounts.estimate([count_of_counts[n, r] for r in range(7)])
        for n in range(order + 1)
    ]
    discounted_probs = {}
    for ngram, count in ngrams.items():
        if len(ngram) == 1 or count >= min_count:
            discounted_count = count - discounts[len(ngram)].amounts[min(count, 6)]
            discounted_probs.setdefault(ngram[:-1], {})[ngram[-1]] = (
                discounted_count / counts[ngram[:-1]]
            )

    @cache
    def probability(history, word):
        seen_probs = discounted_probs.get(history, {})
        if word in seen_probs:
            return seen_probs[word]
        if not history:
            return 1 - sum(seen_probs.values())
        lower_order_mass = sum(probability(history[1:], other) for other in seen_probs)
        return (
            (1 - sum(seen_probs.values()))
            / (1 - lower_order_mass)
            * probability(history[1:], word)
        )

    for doc_id, text in rows:
        tokens = tokenize(text)
        token_counts = [counts[(token,)] for token in tokens[1:]]
        smoothed_total = counts[()] + 0.1 * (len(unigrams) + 1)
        histories = (
            tokens[max(pos - order + 1, 0) : pos] for pos in range(1, len(tokens))
        )
        yield (
            doc_id,
            len(token_counts),
            sum(count > 0 for count in token_counts),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            sum(map(math.log10, map(probability, histories, tokens[1:]))),
        )


def assert_scores_match(spark, order, min_count):
    train_rows = [
        (i, generate_text(i, 300, vocabulary=900)) for i in range(30)
    ] + EDGE_CASE_ROWS[::2]
    rows = [
        *train_rows[:5],
        (50, generate_text(50, 30_000).upper()),
        (51, "de " * 500),
        *EDGE_CASE_ROWS,
    ]
    model = fit_katz(
        with_conflicting_columns(make_documents_df(spark, train_rows)), order, min_count
    )
    actual = collect_sorted_rows(
        model.score(with_conflicting_columns(make_documents_df(spark, rows), "score"))
    )
    expected = collect_sorted_rows(reference_scores(train_rows, rows, order, min_count))
    assert actual == approx_rows(expected, rel=1e-6)


def test_trigram_scores_match_reference_model(spark, either_plan, monkeypatch):
    monkeypatch.setattr(katz, "_TOKENS_IN_ONE_WAVE", 0)
    assert_scores_match(spark, order=3, min_count=2)


@pytest.mark.parametrize("order", [1, 4])
def test_other_orders_match_reference_model_without_pruning(spark, order):
    assert_scores_match(spark, order, min_count=1)


def test_singleton_ngrams_are_not_pruned_by_default(spark, tmp_path):
    rows = [(i, generate_text(i % 25, 100, vocabulary=900)) for i in range(40)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scores = queries.language_model_scores(spark, str(tmp_path))
    held_out_ids = {row.doc_id for row in scores.filter("held_out").collect()}
    train_rows = [row for row in rows if row[0] not in held_out_ids]
    expected = collect_sorted_rows(
        reference_scores(train_rows, rows, order=3, min_count=1)
    )
    assert held_out_ids
    assert collect_sorted_rows(scores.drop("held_out", "train_tokens")) == approx_rows(
        expected, rel=1e-6
    )
    model = fit_katz(make_documents_df(spark, train_rows))
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, rows))
    ) == approx_rows(expected, rel=1e-6)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_corpus_scores_match_reference_model(spark, order):
    rows = [(100 + i, generate_text(i % 27, 300, vocabulary=900)) for i in range(40)]
    rows += [
        (50, generate_text(50, 30_000).upper()),
        (51, "de " * 500),
        (55, "de " * 9),
        *EDGE_CASE_ROWS,
    ]
    train_rows = [(i, text) for i, text in rows if i is not None and i % 5]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "training", "block"
    )
    scores = score_corpus(docs, F.col("doc_id") % 5 != 0, order)
    expected = collect_sorted_rows(
        reference_scores(train_rows, rows, order, min_count=1)
    )
    assert collect_sorted_rows(scores.drop("train_tokens")) == approx_rows(
        expected, rel=1e-9
    )
    assert scores.first().train_tokens == sum(
        len(tokenize(text)) - 1 for _, text in train_rows
    )


def verify_scores_and_measure_shuffle_bytes(spark, rows):
    docs, scores = make_documents_df(spark, rows), []
    stages = collect_stage_metrics(
        spark, lambda: scores.append(score_corpus(docs, F.col("doc_id") % 5 != 0))
    )
    train_rows = [(i, text) for i, text in rows if i is not None and i % 5]
    expected = collect_sorted_rows(
        reference_scores(train_rows, rows, order=3, min_count=1)
    )
    assert collect_sorted_rows(scores[0].drop("train_tokens")) == approx_rows(
        expected, rel=1e-9
    )
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_score_corpus_does_not_shuffle_document_text(spark):
    # The synthetic words are long enough that the text is far larger than its n-gram data.
    rng, word_bytes = random.Random(0), 50_000
    rows = [
        (i, f"{generate_text(i, 20, 30)} {rng.randbytes(word_bytes).hex()}")
        for i in range(30)
    ]
    assert (
        verify_scores_and_measure_shuffle_bytes(spark, rows + EDGE_CASE_ROWS)
        < len(rows) * word_bytes / 5
    )


def test_block_local_trigrams_are_not_shuffled(spark):
    # Bigrams of these random synthetic words rarely repeat, except in the copied passages.
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(4000)) for _ in range(30)
    ]
    rows = [
        (5 * i + 1, f"{text} {text[:200]} {texts[-i][:90]}")
        for i, text in enumerate(texts)
    ]
    rows += [(0, f"{texts[3][:300]} unseen {texts[25][-300:]}"), *EDGE_CASE_ROWS]
    max_shuffle_bytes = 16 * sum(
        len(split_words(text)) for _, text in rows
    )  # Two keys per word.
    assert verify_scores_and_measure_shuffle_bytes(spark, rows) < max_shuffle_bytes


def test_block_without_shared_trigrams_contributes_to_discounts(spark):
    verify_scores_and_measure_shuffle_bytes(
        spark, [(1, generate_text(1, 5000, vocabulary=200))]
    )


def test_score_corpus_without_training_rows(spark):
    assert score_corpus(make_documents_df(spark, []), F.lit(True)).isEmpty()
    scores = score_corpus(
        make_documents_df(spark, [(1, "two words"), (2, None)]), F.lit(False)
    )
    assert collect_sorted_rows(scores) == [
        (1, 3, 0, 0.0, 0.0, 0),
        (2, 1, 0, 0.0, 0.0, 0),
    ]


def test_discounts_follow_good_turing_and_sum_to_singleton_count():
    n = [0, 1000, 300, 140, 80, 50, 35]
    amounts = Discounts.estimate(n).amounts
    assert 1 - amounts[1] == pytest.approx((2 * 300 / 1000 - 0.21) / (1 - 0.21))
    assert sum(n[count] * amounts[count] for count in range(1, 6)) == pytest.approx(
        n[1]
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "", "a", "a", "a", "b", "b", "a b", "a b", "a a"]
    model = fit_katz(make_documents_df(spark, enumerate(train_texts)))
    texts, longest_texts = [""], [""]
    for _ in range(10):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unseen")
        ]
        texts += longest_texts
    scores = model.score(make_documents_df(spark, enumerate(texts)))
    total = scores.selectExpr("sum(pow(10, score))").first()[0]
    assert 0.999 < total < 1 + 1e-6


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 500, vocabulary=50)), (2, generate_text(2, 50))]
    )
    model = fit_katz(docs.filter("doc_id = 1"), order=2)
    model.save(str(tmp_path))
    assert collect_sorted_rows(
        KatzModel.load(spark, str(tmp_path)).score(docs)
    ) == collect_sorted_rows(model.score(docs))


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_katz(empty_df)
    assert model.score(empty_df).isEmpty()
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
