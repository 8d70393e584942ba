"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.bpe import encode_texts
from hourloom.llm.chat_formatting import format_conversations
from hourloom.llm.decontamination import find_contamination
from hourloom.llm.katz import score_corpus
from hourloom.llm.minhash import MinHashScheme
from hourloom.llm.near_duplicates import find_near_duplicate_groups
from hourloom.llm.quality_classifier import score_quality
from hourloom.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from hourloom.llm.repeated_passages import remove_repeated_passages
from hourloom.llm.toxicity import fit_toxicity_model
from hourloom.llm.url_filter import Rule, filter_urls, looks_like_spam
from hourloom.sources.tables import read_table

DECISION_THRESHOLD = 0.7

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` (`quality` or `toxic`, aliased to `label`) from `labels`."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    held_out = _in_fold(2, of=4)
    train_labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    return _select_predictions(
        score_quality(_documents(spark, data_dir), train_labels), held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(
        _documents(spark, data_dir), MinHashScheme(threshold=0.85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_texts(
        _documents(spark, data_dir), outputs=["packed", "decoded"]
    ).select(
        "doc_id",
        (F.length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the site rules, falling back to its path template."""
    pages = read_table(spark, data_dir, "pages")
    classified = filter_urls(
        pages, looks_like_spam(F.col("url"), F.col("html")), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping any that are a prefix of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Katz model trained on 90% of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    return score_corpus(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_documents(spark, data_dir), benchmark, width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and its language's perplexity band."""
    results = apply_quality_rules(_documents(spark, data_dir))
    perplexity_cols = "perplexity", "lower", "upper", "word_perplexity", "word_upper"
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *perplexity_cols
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return word counts and a digest of each remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_documents(spark, data_dir), width=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the fold count. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
