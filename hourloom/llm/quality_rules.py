"""Quality rules: length and repetition thresholds, and a perplexity band per language.

Under a model trained on the corpus, very high perplexity indicates noise and very low perplexity
indicates boilerplate. The thresholds depend on the language. A word-level Kneser-Ney model scores
word choice and order, and a byte-level one scores spelling.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.hash_tables import LookupCallback, union
from hourloom.llm.kneser_ney import (
    ENTRY_FIELDS,
    KneserNeyModel,
    fit_kneser_ney,
    build_perplexity_lookup,
)
from hourloom.llm.tasks import Columns, extend_schema, row_key, store, text_bytes
from hourloom.llm.text_statistics import compute_text_statistics
from hourloom.llm.word_perplexity import compute_word_perplexities
from hourloom.operators.joins import join_lookup

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bin width of the log-perplexity histogram used to estimate quartiles.
_BIN_WIDTH = 0.001


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_factor: float = 2.0,
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs` (`doc_id`, `text`, `lang`).

    Returns the columns of `measure_documents`, the `lower` and `upper` bounds of the language's
    band, `base_failed` (too few words, or too many repeated words), and `kept` (passes the base
    rules, with a perplexity within the inclusive bounds). Null text has no words and fails. Null
    and empty languages share a band. Duplicate rows are each counted and get identical results.
    Other columns are ignored.

    `kept` also requires a `word_perplexity` of at most the language's `word_upper`. There is no
    lower bound on it, as that would reject good texts that have duplicates. The word-level model is
    always trained on `docs`; the byte-level model is too, unless `model` is provided.
    """
    word_scores = store(compute_word_perplexities(docs), measure=True)
    keyed = docs.select("doc_id", "text", "lang", row_key())
    metrics = measure_documents(keyed, model or fit_kneser_ney(docs), keep=["row_key"])
    # Join the scores to the metrics rather than the documents to avoid shuffling the text.
    scored = join_lookup(metrics, word_scores, ["row_key"], "left")
    metrics = store(
        scored.select("doc_id", "lang", "word_perplexity", *COUNT_COLUMNS, "perplexity")
    )
    metrics = metrics.withColumn(
        "base_failed",
        (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    word_metrics = metrics.select("lang", F.col("word_perplexity").alias("perplexity"))
    word_bounds = compute_perplexity_bands(word_metrics, iqr_factor).select(
        "lang", F.col("upper").alias("word_upper")
    )
    bands = store(
        compute_perplexity_bands(metrics, iqr_factor).join(word_bounds, "lang"),
        measure=True,
    )
    in_band = F.col("perplexity").between(F.col("lower"), F.col("upper"))
    passed = (
        ~F.col("base_failed")
        & in_band
        & (F.col("word_perplexity") <= F.col("word_upper"))
    )
    with_bands = join_lookup(metrics, bands, ["lang"], spread_by=["doc_id"])
    return with_bands.select(
        *metrics.columns, "lower", "upper", "word_upper", passed.alias("kept")
    )


def measure_documents(
    docs: DataFrame, model: KneserNeyModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, `lang`, `keep` columns, `COUNT_COLUMNS` and per-byte `perplexity` per row."""
    order = model.order

    def prepare_lookup(block: pa.RecordBatch) -> tuple[np.ndarray, LookupCallback]:
        texts = block["text"].to_pylist()
        keys, to_perplexities = build_perplexity_lookup(texts, order)

        def compute_metrics(entries: np.ndarray) -> Iterator[Columns]:
            passthrough = {name: block[name] for name in ("doc_id", "lang", *keep)}
            yield {
                **passthrough,
                "perplexity": to_perplexities(entries),
                **compute_text_statistics(texts),
            }

        return keys, compute_metrics

    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    rows = docs.select("doc_id", language, *keep, text_bytes())
    metric_fields = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "perplexity double"]
    )
    schema = extend_schema(rows.drop("text"), metric_fields)
    return union(model.entries.consult(rows, prepare_lookup, ENTRY_FIELDS, schema))


def compute_perplexity_bands(
    metrics: DataFrame, iqr_factor: float = 2.0, min_iqr: float = 0.03
) -> DataFrame:
    """Compute `lower` and `upper` perplexity bounds per `lang`, using Tukey fences in log space.

    The fences lie `iqr_factor` interquartile ranges (IQRs) beyond the quartiles, so very little of
    a clean corpus is rejected. The IQR is floored at `min_iqr` so that a large number of duplicates
    cannot collapse the band.
    """
    log_bin = F.rint(F.log("perplexity") / _BIN_WIDTH) * _BIN_WIDTH
    histogram = metrics.groupBy("lang", log_bin.alias("position")).count()
    q1, q3 = (
        F.percentile("position", quantile, F.col("count")) for quantile in (0.25, 0.75)
    )
    margin = iqr_factor * F.greatest(q3 - q1, F.lit(min_iqr))
    return histogram.groupBy("lang").agg(
        F.exp(q1 - margin).alias("lower"), F.exp(q3 + margin).alias("upper")
    )
