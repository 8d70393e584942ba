"""A toxicity classifier regularised with counterfactual sentences.

Abusive text often mentions the groups it targets, so a naive classifier learns to treat identity
terms as toxic. To reduce this bias, each labelled sentence containing an identity term is paired
with copies that substitute other terms, and training penalises score differences within each pair.
This is counterfactual logit pairing (Garg et al., 2019), applied to sparse logistic regression on
word and prefix features.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.arrays import sizes_to_offsets, factorize_hashes, find_runs
from hourloom.llm.tasks import (
    Columns,
    map_blocks,
    require,
    unique_column_name,
    store,
    text_bytes,
    with_computed_columns,
    with_labels,
)
from hourloom.llm.words import ALPHANUMERIC, TokenizedTexts, hash_spans, split_words
from hourloom.sources.scratch import discard

# Neutral English identity terms covering religion, origin, gender, orientation, disability and age.
IDENTITY_TERMS = tuple("""
    atheist atheists buddhist buddhists catholic catholics christian christians hindu hindus
    jew jewish jews muslim muslims sikh sikhs
    african africans american americans arab arabs asian asians black chinese european europeans
    hispanic immigrant immigrants indian indians latina latino mexican mexicans refugee refugees
    white
    female male man men nonbinary trans transgender woman women
    bisexual gay heterosexual homosexual lesbian lesbians queer straight
    autistic blind deaf disabled elderly teenager teenagers
    """.split())

# Prefix lengths used as features alongside the full word, so that inflections share a weight.
_STEM_BYTES = (4, 6)
_SWAPS_PER_SENTENCE = 4
_SENTENCE_PATTERN = re.compile(rb"[^.!?\n]+")
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")

# A toxic word is a stronger signal in a short text than in a long one, so every text gets a brevity
# feature. Word counts are clipped to this range to limit how much padding can lower a score.
_BREVITY_FEATURE = np.uint64(0)
_SHORT_WORDS = 50
_TYPICAL_WORDS = 200
_LONG_WORDS = 1000

# Critical value of the G-test at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.63
_SWEEPS = 100
_FULL_SWEEP_EVERY = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose logit is `bias` plus a weighted sum over the hashed `features`.

    Word and stem features have the value log(1 + count). Brevity decreases with log text length.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace `column` with the probability that `text` as a whole is toxic.

        The score depends only on the text, so duplicates score the same. Null is treated as empty.
        """

        def predict(block: pa.RecordBatch) -> Columns:
            text_indices, feature_indices, values = _vectorize(
                block["text"].to_pylist(), self.features
            )
            weighted_sums = np.bincount(
                text_indices, values * self.weights[feature_indices], len(block)
            )
            return {column: _sigmoid(self.bias + weighted_sums)}

        return with_computed_columns(docs, predict, f"`{column}` double", text_bytes())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    counterfactual_penalty: float = 10.0,
    sparsity_penalty: float = 0.1,
    max_features: int = 20_000,
    max_sample_values: int = 2_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents that have `labels` (`doc_id`, `label` of 0 or 1).

    Feature selection uses all labelled texts to find the top `max_features` indicators of toxicity.
    Weights are then fitted in memory, downsampling by hash to about `max_sample_values` non-zero
    values if needed. Weights are non-negative, so benign words cannot offset toxic ones.

    Texts are deduplicated and their labels averaged. Null labels and ids are ignored; with no
    labels, every score is 0.5. `identity_terms` must be single words.
    """
    require(
        counterfactual_penalty >= 0 and sparsity_penalty > 0,
        "A penalty is out of range",
    )
    labelled_df = store(
        with_labels(docs.select("doc_id", text_bytes()), labels)
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )
    features = _select_features(labelled_df, max_features)
    training_df = store(_build_training_rows(labelled_df, features, identity_terms))
    sample = _sample_weighted_rows(training_df, max_sample_values)
    discard(labelled_df, training_df)

    *weights, bias = _minimize_loss(
        sample, len(features), counterfactual_penalty, sparsity_penalty
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero], np.array(weights)[nonzero], float(bias))


def generate_counterfactuals(
    text: bytes, identity_terms: Sequence[bytes]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield (original, counterfactual) sentence pairs by swapping identity terms."""
    text = text.lower()
    if (
        set(_WORD_PATTERN.findall(text)).isdisjoint(identity_terms)
        or len(identity_terms) < 2
    ):
        return
    for sentence in _SENTENCE_PATTERN.findall(text):
        if set(_WORD_PATTERN.findall(sentence)).isdisjoint(identity_terms):
            continue
        rng = np.random.default_rng(zlib.crc32(sentence))
        for shift in rng.integers(1, len(identity_terms), _SWAPS_PER_SENTENCE):
            swaps = dict(
                zip(identity_terms, [*identity_terms[shift:], *identity_terms[:shift]])
            )
            yield sentence, _WORD_PATTERN.sub(
                lambda m, mapping=swaps: mapping.get(m[0], m[0]), sentence
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _words(texts: Sequence[bytes]) -> TokenizedTexts:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _extract_feature_occurrences(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem occurrence."""
    text_indices = [words.owners]
    hashes = [words.hashes]
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts > size)
        text_indices.append(words.owners[word_indices])
        hashes.append(
            hash_spans(
                words.data, words.starts[word_indices], np.full(len(word_indices), size)
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes)


def _count_cells(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
    packed_keys = np.sort((rows << 32) + columns)
    run_starts, counts = find_runs(packed_keys)
    return *np.divmod(packed_keys[run_starts], 2**32), counts


def _vectorize(texts: Sequence[bytes], features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a sparse COO matrix as (text index, feature index, value) arrays, sorted by text index."""
    words = _words(texts)
    text_indices, hashes = _extract_feature_occurrences(words)
    text_indices = np.append(text_indices, np.arange(len(texts)))
    hashes = np.append(hashes, np.full(len(texts), _BREVITY_FEATURE))
    feature_indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    rows, columns, counts = _count_cells(
        text_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )
    brevity = np.log(_TYPICAL_WORDS / np.clip(words.counts, _SHORT_WORDS, _LONG_WORDS))
    return (
        rows,
        columns,
        np.where(
            features[columns] == _BREVITY_FEATURE, brevity[rows], np.log1p(counts)
        ),
    )


def _select_features(labelled_df: DataFrame, limit: int) -> np.ndarray:
    """Select brevity plus the features significantly more common in toxic texts, ranked by G-test."""

    def count_features(block: pa.RecordBatch) -> Iterator[Columns]:
        text_indices, hashes = _extract_feature_occurrences(
            _words(block["text"].to_pylist())
        )
        keys, key_indices = factorize_hashes(hashes)
        rows, columns, _ = _count_cells(text_indices, key_indices)
        n_toxic = np.bincount(columns, block["label"].to_numpy()[rows])
        yield {
            "feature": keys.view(np.int64),
            "texts": np.bincount(columns),
            "toxic": n_toxic,
        }

    def g_test_term(observed: Column, rate: float) -> Column:
        return F.zeroifnull(
            2 * observed * F.log(F.try_divide(observed, F.col("texts") * rate))
        )

    base_rate = labelled_df.agg(F.zeroifnull(F.avg("label"))).first()[0]
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    top_features = (
        map_blocks(
            labelled_df, count_features, "feature long, texts long, toxic double"
        )
        .groupBy("feature")
        .agg(F.sum(n_texts).alias("texts"), F.sum(n_toxic).alias("toxic"))
        .withColumn(
            "evidence",
            g_test_term(n_toxic, base_rate)
            + g_test_term(n_texts - n_toxic, 1 - base_rate),
        )
        .filter(
            (n_toxic > n_texts * base_rate)
            & (F.col("evidence") >= _SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
    )
    selected = np.array([row.feature for row in top_features.collect()], np.int64).view(
        np.uint64
    )
    return np.append(_BREVITY_FEATURE, selected)


def _build_training_rows(
    labelled_df: DataFrame, features: np.ndarray, identity_terms: Sequence[str]
) -> DataFrame:
    """Build distinct sparse rows, with a `count`, for texts and unlabelled counterfactual deltas."""
    terms = list(dict.fromkeys(term.encode().lower() for term in identity_terms))

    def to_sparse_rows(
        labels: pa.Array, rows: np.ndarray, *arrays: np.ndarray
    ) -> Columns:
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(labels)))
        feature_indices, values = (
            pa.ListArray.from_arrays(offsets, array) for array in arrays
        )
        return {"label": labels, "features": feature_indices, "values": values}

    def vectorize_block(block: pa.RecordBatch) -> Iterator[Columns]:
        texts = block["text"].to_pylist()
        yield to_sparse_rows(block["label"], *_vectorize(texts, features))
        if pairs := [
            pair for text in texts for pair in generate_counterfactuals(text, terms)
        ]:
            original, swapped = (
                _vectorize(sentences, features) for sentences in zip(*pairs)
            )
            yield to_sparse_rows(
                pa.nulls(len(pairs), pa.float64()), *_subtract_sparse(original, swapped)
            )

    schema = "label double, features array<long>, values array<double>"
    return (
        map_blocks(labelled_df, vectorize_block, schema)
        .groupBy("label", "features", "values")
        .count()
    )


def _sample_weighted_rows(df: DataFrame, max_values: int) -> pa.Table:
    """Sample rows in proportion to `count`, using inverse probability weights for unbiased totals.

    Rows frequent enough to always be included count once against the budget; others share the rest.
    """
    count = F.col("count")
    row_size = F.size("features") + 1
    total_size = df.agg(F.sum(count * row_size)).first()[0] or 1
    is_frequent = count * max_values >= total_size
    frequent_size, other_size = df.agg(
        F.sum(F.when(is_frequent, row_size)),
        F.sum(F.when(~is_frequent, count * row_size)),
    ).first()
    sampling_rate = count * (max_values - (frequent_size or 0)) / (other_size or 1)
    inclusion_prob = F.when(is_frequent, 1.0).otherwise(
        F.least(sampling_rate, F.lit(1.0))
    )
    draw = F.pmod(F.xxhash64("label", "features", "values"), 2**32) / 2**32
    sampled_df = df.filter(draw < inclusion_prob).withColumns(
        {"count": F.col("count") / inclusion_prob, "draw": draw}
    )
    return sampled_df.toArrow().sort_by("draw")


def _subtract_sparse(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the non-zero entries of `left - right` for two sparse COO matrices."""
    packed_keys = [(rows << 32) + columns for rows, columns, _ in (left, right)]
    keys, key_indices = np.unique(np.concatenate(packed_keys), return_inverse=True)
    values = np.bincount(key_indices, np.concatenate([left[2], -right[2]]))
    return *np.divmod(keys[values != 0], 2**32), values[values != 0]


def _minimize_loss(
    sample: pa.Table,
    n_features: int,
    counterfactual_penalty: float,
    sparsity_penalty: float,
) -> np.ndarray:
    """Run coordinate descent with damped Newton steps and return the weights followed by the bias.

    The objective is the log loss on the texts plus two terms scaled by their penalties: each
    sentence's squared logit difference averaged over its swaps, and the L1 norm of the weights.
    """
    labels = sample["label"].to_numpy()
    is_labelled = ~np.isnan(labels)
    pair_weight = 2 * counterfactual_penalty / _SWAPS_PER_SENTENCE
    sample_weights = sample["count"].to_numpy() * np.where(is_labelled, 1, pair_weight)
    columns = [
        *_to_sparse_columns(sample, n_features),
        (np.flatnonzero(is_labelled), np.ones(is_labelled.sum())),
    ]

    weights = np.zeros(n_features + 1)
    logits = np.zeros(len(labels))
    for sweep in range(_SWEEPS):
        is_active = (weights[:-1] > 0) | (sweep % _FULL_SWEEP_EVERY == 0)
        for j in (n_features, *np.flatnonzero(is_active)):
            rows, values = columns[j]
            probs = _sigmoid(logits[rows])
            residuals = np.where(is_labelled[rows], probs - labels[rows], logits[rows])
            row_hessians = np.where(is_labelled[rows], probs * (1 - probs), 1)
            penalty, min_step = (
                (sparsity_penalty, -weights[j]) if j < n_features else (0, -np.inf)
            )
            gradient = (sample_weights[rows] * residuals) @ values + penalty
            hessian = (sample_weights[rows] * row_hessians) @ values**2 + 1e-9
            step = max(np.clip(-gradient / hessian, -1, 1), min_step)
            weights[j] += step
            logits[rows] += step * values
    return weights


def _to_sparse_columns(
    sample: pa.Table, n_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and values of each feature's sparse column."""
    feature_lists = sample["features"].combine_chunks()
    feature_indices = feature_lists.flatten().to_numpy()
    order = np.argsort(feature_indices, kind="stable")
    rows = feature_lists.value_parent_indices().to_numpy()[order]
    values = sample["values"].combine_chunks().flatten().to_numpy()[order]
    offsets = sizes_to_offsets(np.bincount(feature_indices, minlength=n_features))
    return [
        (rows[start:end], values[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
