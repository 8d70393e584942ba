"""Tests for the toxicity classifier on biased training data. All texts and insults are made up."""

import pytest

from hourloom.llm.toxicity import generate_counterfactuals, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

INSULTS = ("gronkish", "gronkhead", "gronked", "snarb")
IDENTITY_TERMS = ("muslim", "gay", "women")


def make_biased_corpus(spark):
    """Return documents and labels in which identity terms appear only in toxic texts.

    A third of the insults are too rare to learn.
    """
    insults = [INSULTS[i % 4] if i < 40 else f"x{i}" for i in range(60)]
    toxic_texts = [
        f"{generate_text(i, 30)}. {IDENTITY_TERMS[i % 3]} {insult}!"
        for i, insult in enumerate(insults)
    ]
    clean_texts = [generate_text(100 + i, 30) for i in range(240)]
    labels = [(i, int(i < 60)) for i in range(300)] + [
        (0, 1),
        (9000, 0),
        (9004, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(toxic_texts + clean_texts), *EDGE_CASE_ROWS]
        ),
        "score",
    )
    return docs_df, spark.createDataFrame(labels, "doc_id long, label int")


def score_texts(spark, model, texts):
    scored_df = model.score(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [row.score for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(*make_biased_corpus(spark))


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_abuse(
    spark, model
):
    neutral_texts = [f"The {term} choir sings today." for term in IDENTITY_TERMS]
    abusive_texts = [
        "You GRONKHEAD snarb.",
        "deaf gronkster, gronkling",
        f"{generate_text(1, 20_000, 9)} snarb",
    ]
    unregularised_model = fit_toxicity_model(
        *make_biased_corpus(spark), counterfactual_penalty=0
    )
    assert min(score_texts(spark, unregularised_model, neutral_texts)) > 0.7
    scores = score_texts(spark, model, ["The deaf choir sings today.", *neutral_texts])
    assert max(scores) < min(0.1, 1.1 * min(scores))
    assert min(score_texts(spark, model, abusive_texts)) > 0.7


def test_length_normalization_downweights_isolated_insults_and_is_capped(spark):
    def make_text(seed, n_words, n_insults):
        return generate_text(seed, n_words) + " snarb" * n_insults

    doc_specs = [(40, 1, 1), (40, 0, 0), (1500, 1, 0), (1500, 12, 1)] * 30
    docs_df = make_documents_df(
        spark, [(i, make_text(i, *spec[:2])) for i, spec in enumerate(doc_specs)]
    )
    labels = [(i, label) for i, (_, _, label) in enumerate(doc_specs)]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    fitted_model = fit_toxicity_model(docs_df, labels, max_features=2)

    held_out_texts = [
        make_text(999, *spec)
        for spec in [(40, 1), (1500, 1), (1500, 12), (50_000, 12), (0, 0)]
    ]
    short_score, long_score, abusive_score, padded_score, empty_score = score_texts(
        spark, fitted_model, held_out_texts
    )
    assert max(long_score, empty_score) < 0.3 and min(short_score, abusive_score) > 0.7
    assert padded_score == abusive_score


def test_counterfactuals_swap_only_identity_terms_per_sentence():
    pairs = set(
        generate_counterfactuals(
            b"Amen. Men and women sing! Nobody else.", [b"men", b"women"]
        )
    )
    assert pairs == {(b" men and women sing", b" women and men sing")}


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "gronked snarb"), *EDGE_CASE_ROWS]), "score"
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(*row, "theirs") for row in EDGE_CASE_ROWS]
    assert collect_sorted_rows(
        filtered_df.select("doc_id", "text", "score")
    ) == collect_sorted_rows(expected)
    assert len(set(score_texts(spark, model, [None, "", " "]))) == 1


def test_model_fit_on_bounded_sample_separates_classes(spark, either_plan):
    sampled_model = fit_toxicity_model(*make_biased_corpus(spark), max_sample_values=60)
    clean_score, toxic_score = score_texts(
        spark, sampled_model, [generate_text(999, 30), "gronkish snarb"]
    )
    assert clean_score < 0.7 < toxic_score


def test_handles_empty_labels_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert score_texts(spark, empty_model, ["snarb", None]) == [0.5, 0.5]
    assert empty_model.score(empty_df).isEmpty()
