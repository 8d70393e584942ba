"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import os
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourloom.llm import queries, sql
from hourloom.llm.bpe import DEFAULT_TOKENIZER
from hourloom.sources.tables import read_table
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.passage_removals, sql.PASSAGE_REMOVALS_SQL),
    ],
    ids=["near duplicates", "contamination", "passages"],
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query, statement):
    assert_same_table(query(spark, sample_dir), run_sql(statement, sample_dir))


def test_token_digests_match_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )

    def compute_digests(row):
        ids = tokenizer.encode(row.text).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = map(
        compute_digests, read_table(spark, sample_dir, "documents").collect()
    )
    assert collect_sorted_rows(
        queries.token_digests(spark, sample_dir)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("query", "kind", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_data(
    spark, large_sample_dir, query, kind, least_recall
):
    labels_df = queries.read_labels(spark, large_sample_dir, kind)
    predictions_df = (
        query(spark, large_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("label").avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > least_recall


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    baseline_score, model_score = held_out_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert baseline_score < model_score < 0


def test_perplexity_filter_retains_high_quality_documents(spark, large_sample_dir):
    labels_df = queries.read_labels(spark, large_sample_dir, "quality")
    verdicts_df = queries.quality_verdicts(spark, large_sample_dir).filter(
        "NOT base_failed"
    )
    retention_df = (
        verdicts_df.join(labels_df, "doc_id")
        .groupBy("label")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_rates = dict(retention_df.collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.8


def test_every_page_gets_a_verdict_and_conversations_are_rendered(spark, sample_dir):
    verdict_counts = dict(
        queries.url_verdicts(spark, sample_dir).groupBy("verdict").count().collect()
    )
    assert (
        verdict_counts["allow"] + verdict_counts["block"]
        == read_table(spark, sample_dir, "pages").count()
    )
    texts = [row.text for row in queries.chat_transcripts(spark, sample_dir).collect()]
    assert texts and all(text.startswith("<|im_start|>") for text in texts)
