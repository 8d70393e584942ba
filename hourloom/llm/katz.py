"""Language-model scoring with Katz backoff.

Based on Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text
ends with one end token and is conditioned on a start marker. For a history h,

    P(w | h) = discounted(count(h w)) / count(h)    if the model contains h w,
             = weight(h) * P(w | h without its first token)    otherwise,

where the backoff weight, weight(h), spreads the remaining probability mass over unseen n-grams.
N-grams are keyed by 64-bit hashes and stored in partitioned tables, so no task has to load all
continuations of a history. `score_corpus` returns the same scores without persisting those tables.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    argsort_hashes,
    mix64,
    factorize_hashes,
    concat_ranges,
    find_runs,
)
from hourloom.llm.hash_tables import (
    SHARD_SCHEMA,
    BlockPool,
    LookupCallback,
    HashTable,
    PartialAggregate,
    BlockSums,
    plan_block_buckets,
    partition_records,
    unpack_records,
    make_records,
    estimate_shard_count,
    assign_shards,
    sum_by_key,
    aggregate_shards,
    union,
)
from hourloom.llm.tasks import (
    Columns,
    extend_schema,
    map_blocks,
    require,
    store,
    text_bytes,
)
from hourloom.llm.words import split_words

_START, _END = mix64(np.array([1, 2], np.uint64))

# An n-gram's key is `history * GOLDEN_RATIO_64 + suffix`, using the keys of its first and last
# n - 1 tokens. `shorter` is the lower-order probability of its last token.
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("history", "<u8"), ("count", "<i8")])
_ESTIMATE_DTYPE = np.dtype(
    [*_COUNT_DTYPE.descr, ("probability", "<f8"), ("shorter", "<f8")]
)
# `value` is a count for unigrams and a probability for higher orders. For a history, `held` sums
# the probabilities of its stored continuations and `shorter` sums their lower-order probabilities.
_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("value", "<f4"), ("log_weight", "<f4")])
_MASS_DTYPE = np.dtype(
    [("key", "<u8"), ("value", "<f4"), ("held", "<f8"), ("shorter", "<f8")]
)

# Only held-out texts can back off, so only their n-grams are `needed` as histories.
_OCCURRENCE_DTYPE = np.dtype([("count", "<i8"), ("needed", "?")])
# Sums over a history's continuations: discounts (`freed`) and discounted suffix counts (`shorter`).
_CONTINUATION_DTYPE = np.dtype([("freed", "<f8"), ("shorter", "<f8")])

# Discount for counts above the Good-Turing cutoff, so that no backoff weight is zero.
_MIN_DISCOUNT = 0.01
_BYTES_PER_TOKEN = 5
_TOKENS_IN_ONE_WAVE = 2**23

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts: count `r` is reduced by `amounts[r]`, clipped to the last entry."""

    amounts: Sequence[float]

    @classmethod
    def estimate(cls, n: Sequence[int]) -> "Discounts":
        """Estimate discounts from `n[r]`, the number of n-grams seen `r` times.

        `n` extends to the first reliable count. Falls back to a discount of 0.5 where the counts
        are too sparse or irregular to give a ratio between 0 and 1.
        """
        cutoff = len(n) - 1
        correction = cutoff * n[cutoff] / n[1] if n[1] else 1.0
        amounts = [0.0]
        for count in range(1, cutoff):
            ratio = 0.0
            if n[count] and correction < 1:
                turing_ratio = (count + 1) * n[count + 1] / (count * n[count])
                ratio = (turing_ratio - correction) / (1 - correction)
            amounts.append(count * (1 - ratio) if 0 < ratio < 1 else 0.5)
        return cls((*amounts, _MIN_DISCOUNT))

    def apply(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - np.take(self.amounts, counts.astype(np.int64), mode="clip")


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model that assigns the discounted mass to a single out-of-vocabulary token."""

    n_tokens: int
    n_distinct: int
    discounts: Discounts
    unknown: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the probabilities of tokens with the given counts."""
        known_probs = self.discounts.apply(counts) / max(self.n_tokens, 1)
        return np.where(counts > 0, known_probs, self.unknown)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. It must be saved to outlive the Spark application."""

    order: int
    unigrams: UnigramModel
    entries: HashTable

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.entries.save(folder, {"order": self.order, **asdict(self.unigrams)})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Read a saved model."""
        entries, settings = HashTable.load(spark, folder, _ENTRY_DTYPE)
        order = settings.pop("order")
        discounts = Discounts(**settings.pop("discounts"))
        return cls(order, UnigramModel(discounts=discounts, **settings), entries)

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole
        text and is always finite. `base_score` is the same under a unigram model that adds
        `smoothing` to every count. A null or empty text consists of just the end token. Duplicate
        rows get identical results; other input columns are ignored.
        """
        order, unigrams = self.order, self.unigrams

        def build_lookup(block: pa.RecordBatch) -> tuple[np.ndarray, LookupCallback]:
            tokens, positions = _tokenize(block)
            is_complete = positions >= np.arange(order)[:, None]

            def compute_scores(found: np.ndarray) -> Iterator[Columns]:
                values, log_weights = np.zeros((2, order, len(positions)))
                values[is_complete], log_weights[is_complete] = (
                    found["value"],
                    found["log_weight"],
                )
                log_probs = _compute_log_probabilities(values, log_weights, unigrams)
                scores = _sum_scores_per_text(
                    positions, values[0], log_probs, unigrams, smoothing
                )
                yield {"doc_id": block["doc_id"], **scores}

            return (
                np.stack(_compute_ngram_keys(tokens, order))[is_complete],
                compute_scores,
            )

        schema = extend_schema(docs.select("doc_id"), _SCORE_SCHEMA)
        texts = docs.select("doc_id", text_bytes())
        return union(
            self.entries.consult(texts, build_lookup, ["value", "log_weight"], schema)
        )


def _sum_scores_per_text(
    positions: np.ndarray,
    counts: np.ndarray,
    log_probs: np.ndarray,
    unigrams: UnigramModel,
    smoothing: float,
) -> Columns:
    """Aggregate per-token counts and log probabilities into per-text scores."""
    smoothed_total = unigrams.n_tokens + smoothing * (unigrams.n_distinct + 1)
    is_predicted = positions > 0
    starts = np.flatnonzero(positions == 0)
    per_token = {
        "n_tokens": np.ones(len(positions), np.int64),
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + smoothing) / smoothed_total),
        "score": log_probs,
    }
    return {k: np.add.reduceat(v * is_predicted, starts) for k, v in per_token.items()}


def _compute_log_probabilities(
    values: np.ndarray, log_weights: np.ndarray, unigrams: UnigramModel
) -> np.ndarray:
    """Compute each token's log10 probability by recursive Katz backoff.

    Row `n - 1` of each input array holds the entries of the n-grams ending at each token.
    """
    if len(values) == 1:
        return np.log10(unigrams.probabilities(values[0]))
    lower_log_probs = _compute_log_probabilities(
        values[:-1], log_weights[:-1], unigrams
    )
    log_probs = np.roll(log_weights[-2], 1) + lower_log_probs
    seen = np.flatnonzero(values[-1] > 0)
    log_probs[seen] = np.log10(values[-1][seen])
    return log_probs


def fit_katz(
    docs: DataFrame, order: int = 3, min_count: int = 1, max_discounted: int = 5
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams of up to `order` tokens.

    Counts up to `max_discounted` get Good-Turing discounts. By default the model stores every
    n-gram. N-grams of two or more tokens with counts below `min_count` contribute to the discounts
    and are then treated as unseen. Rows are not deduplicated, and a null text counts as an end
    token. If `docs` is empty, every token has probability 1.
    """
    require(min(order, min_count, max_discounted) >= 1, "Orders and counts start at 1")
    texts = docs.select(text_bytes())
    expected_tokens = _estimate_token_count(texts)
    shards = estimate_shard_count(docs.sparkSession, expected_tokens)
    waves = 2 if expected_tokens > _TOKENS_IN_ONE_WAVE else 1

    count_table, histogram = _count_ngrams(texts, 1, shards, 1, 1, max_discounted)
    unigrams = _estimate_unigrams(histogram)
    lower_table = _with_unigram_probabilities(count_table, unigrams)
    count_table.discard()
    entries = []
    for n in range(2, order + 1):
        count_table, histogram = _count_ngrams(
            texts, n, shards, waves, min_count, max_discounted
        )
        table = _with_probabilities(
            count_table, lower_table, Discounts.estimate(histogram[:-2])
        )
        count_table.discard()
        entries.append(_with_backoff_weights(lower_table, table))
        lower_table.discard()
        lower_table = table
    entries.append(store(_as_records(lower_table, _ENTRY_DTYPE), measure=True))
    lower_table.discard()
    return KatzModel(order, unigrams, HashTable(tuple(entries), _ENTRY_DTYPE, shards))


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    max_discounted: int = 5,
    smoothing: float = 0.1,
) -> DataFrame:
    """Score all rows with an unpruned model trained on the rows where `is_training` is true.

    Equivalent to `fit_katz(docs.where(is_training)).score(docs)`, plus a `train_tokens` column.
    Uses far less disk, because each block receives the global counts of its n-grams during
    aggregation. No model is persisted for scoring other texts.
    """
    require(min(order, max_discounted) >= 1, "Orders and counts start at 1")
    texts = docs.select(
        "doc_id", text_bytes(), is_training.eqNullSafe(True).alias("training")
    )
    spark = docs.sparkSession
    expected_tokens = _estimate_token_count(texts)
    buckets = plan_block_buckets(spark, expected_tokens * _BYTES_PER_TOKEN)
    pool = BlockPool.of(texts, estimate_shard_count(spark, expected_tokens), buckets)

    build_histogram = partial(_build_count_histogram, max_discounted=max_discounted)
    counts: list[BlockSums] = []
    for n in range(1, order + 1):
        emit_counts = partial(_emit_ngram_counts, n, max_discounted)
        counts.append(
            pool.add_up(emit_counts, _OCCURRENCE_DTYPE, counts[1:], build_histogram)
        )
    histograms = [_sum_histograms(sums.rows, max_discounted) for sums in counts]
    unigrams = _estimate_unigrams(histograms[0])
    discounts = [
        Discounts.estimate(counts_of_counts) for *counts_of_counts, _, _ in histograms
    ]
    masses = []
    for n in range(2, order + 1):
        input_counts = counts[1:n] if n > 2 else counts[:2]
        masses.append(
            pool.add_up(
                partial(_emit_continuation_masses, n, discounts),
                _CONTINUATION_DTYPE,
                input_counts,
            )
        )

    def score_block(block: pa.RecordBatch, *found: np.ndarray) -> Iterator[Columns]:
        ngrams = _BlockNgrams(block, order)
        ngram_counts = [
            level.counts.take(level.numbers)
            for level in ngrams.summed(order, found[:order])
        ]
        log_probs = _compute_pooled_log_probabilities(
            ngrams, ngram_counts, found[order:], unigrams, discounts
        )
        scores = _sum_scores_per_text(
            ngrams.depths, ngram_counts[0], log_probs, unigrams, smoothing
        )
        yield {"doc_id": block["doc_id"], **scores}

    scores_df = pool.finish(
        score_block,
        counts + masses,
        extend_schema(docs.select("doc_id"), _SCORE_SCHEMA),
    )
    return scores_df.withColumn("train_tokens", F.lit(unigrams.n_tokens).cast("long"))


class _NgramLevel(NamedTuple):
    """A block's distinct n-grams of one order.

    `numbers` maps each token position to the index of the n-gram ending there. An n-gram is
    `shared` if other blocks may contribute to its count or look it up.
    """

    keys: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    needed: np.ndarray
    shared: np.ndarray


class _BlockNgrams:
    """The n-grams of a block, indexed by the position of their last token."""

    def __init__(self, block: pa.RecordBatch, order: int) -> None:
        tokens, self.depths = _tokenize(block)
        self.keys = _compute_ngram_keys(tokens, order)
        lengths = np.diff(np.flatnonzero(self.depths == 0), append=len(tokens))
        self.training = np.repeat(
            block["training"].to_numpy(zero_copy_only=False), lengths
        )

    def distinct(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Factorize n-grams into distinct keys and per-position codes. Key 0 means no n-gram."""
        return factorize_hashes(self.keys[n - 1] * (self.depths >= n - 1))

    def own(self, n: int, lower: Sequence[_NgramLevel]) -> _NgramLevel:
        """Compute block-local n-gram counts, given the lower-order levels from `summed`.

        An n-gram is shared only if both its history and its suffix are. Bigrams skip this check,
        because few of them contain a word that occurs in only one block.
        """
        keys, codes = self.distinct(n)
        counts = np.bincount(
            codes[self.training & (self.depths >= n - 1)], minlength=len(keys)
        )
        is_needed = np.zeros(len(keys), bool)
        is_shared = np.ones(len(keys), bool)
        is_needed[codes[~self.training]] = True
        if n > 2:
            # Always emit key 0, so there is a partial aggregate to carry the local histogram.
            is_shared = keys == 0
            lower_shared = lower[-1].shared.take(lower[-1].numbers)
            is_shared[codes[lower_shared & np.roll(lower_shared, 1)]] = True
        return _NgramLevel(keys, codes, counts, is_needed, is_shared)

    def summed(self, max_order: int, found: Sequence[np.ndarray]) -> list[_NgramLevel]:
        """Return the levels up to `max_order` with global counts, one per aggregate in `found`."""
        levels: list[_NgramLevel] = []
        for n, sums in enumerate(found, max_order - len(found) + 1):
            keys, codes, counts, is_needed, is_shared = self.own(n, levels)
            shared_idx = np.flatnonzero(is_shared)
            totals = sums["count"]
            is_shared[shared_idx] = (totals > counts[shared_idx]) | (
                sums["needed"] & (totals > 0)
            )
            counts[shared_idx], is_needed[shared_idx] = totals, sums["needed"]
            levels.append(_NgramLevel(keys, codes, counts, is_needed, is_shared))
        return levels

    def backing_off(self, n: int, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Return the positions where an unseen n-gram has a seen history.

        `counts` and `lower` are the per-position counts for orders n and n - 1.
        """
        return np.flatnonzero(
            (self.depths >= n - 1) & (counts == 0) & np.roll(lower > 0, 1)
        )

    def histories(self, n: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Factorize the histories of the n-grams ending at `ends` into distinct keys and codes."""
        return factorize_hashes(self.keys[n - 2].take(ends - 1))


def _emit_ngram_counts(
    n: int, max_discounted: int, block: pa.RecordBatch, *found: np.ndarray
) -> Iterator[PartialAggregate]:
    """Emit partial counts for shared n-grams and a count histogram for the rest.

    Only shared n-grams are shuffled, because the local counts of the others are already final.
    """
    ngrams = _BlockNgrams(block, n)
    keys, _, counts, is_needed, is_shared = ngrams.own(n, ngrams.summed(n - 1, found))
    values = {"count": counts[is_shared], "needed": is_needed[is_shared]}
    histogram = _build_count_histogram(
        keys[~is_shared], {"count": counts[~is_shared]}, max_discounted
    )
    yield PartialAggregate(keys[is_shared], values, asking=True, tally=histogram)


def _emit_continuation_masses(
    n: int, discounts: Sequence[Discounts], block: pa.RecordBatch, *found: np.ndarray
) -> Iterator[PartialAggregate]:
    """Emit partial continuation masses per history and request the totals needed for backoff.

    Each of an n-gram's `c` occurrences contributes `1 / c` of its masses to its history.
    """
    ngrams = _BlockNgrams(block, n)
    lower_level, level = ngrams.summed(n, found)[-2:]
    keys = lower_level.keys
    codes = lower_level.numbers
    lower_counts = lower_level.counts.take(codes)
    counts = level.counts.take(level.numbers)
    is_needed = np.roll(lower_level.needed.take(codes), 1)
    ends = np.flatnonzero(ngrams.training & (counts > 0) & is_needed)
    history_codes = codes.take(ends - 1)
    freqs = counts.take(ends)
    discount_mass = np.bincount(
        history_codes, np.take(discounts[n - 1].amounts, freqs, mode="clip") / freqs
    )
    lower_mass = np.bincount(
        history_codes, discounts[n - 2].apply(lower_counts.take(ends)) / freqs
    )
    nonzero = np.flatnonzero(discount_mass)
    yield PartialAggregate(
        keys[nonzero],
        {"freed": discount_mass[nonzero], "shorter": lower_mass[nonzero]},
        asking=False,
    )
    lookup_keys, _ = ngrams.histories(n, ngrams.backing_off(n, counts, lower_counts))
    yield PartialAggregate(lookup_keys, {}, asking=True)


def _compute_pooled_log_probabilities(
    ngrams: _BlockNgrams,
    counts: Sequence[np.ndarray],
    masses: Sequence[np.ndarray],
    unigrams: UnigramModel,
    discounts: Sequence[Discounts],
) -> np.ndarray:
    """Compute Katz log10 probabilities from each order's per-token counts and requested masses."""
    log_probs = np.log10(unigrams.probabilities(counts[0]))
    totals = np.full(len(log_probs), unigrams.n_tokens)
    for n, (lower_counts, ngram_counts, sums) in enumerate(
        zip(counts, counts[1:], masses), 2
    ):
        lower_totals = totals
        totals = np.roll(lower_counts, 1)
        seen = np.flatnonzero(ngram_counts)
        unseen = ngrams.backing_off(n, ngram_counts, lower_counts)
        mass = sums.take(ngrams.histories(n, unseen)[1])
        remaining_mass = 1 - mass["shorter"] / lower_totals[unseen]
        log_probs[unseen] += np.log10(mass["freed"] / totals[unseen] / remaining_mass)
        log_probs[seen] = np.log10(
            discounts[n - 1].apply(ngram_counts[seen]) / totals[seen]
        )
    return log_probs


def _estimate_token_count(texts: DataFrame) -> float:
    n_bytes, n_texts = texts.agg(
        F.zeroifnull(F.sum(F.length("text"))), F.count("*")
    ).first()
    return n_bytes / _BYTES_PER_TOKEN + n_texts


def _tokenize(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes, including start and end markers, and their positions in each text."""
    words = split_words(block["text"].to_pylist(), lower=True)
    offsets = sizes_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _START
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes
    return tokens, concat_ranges(np.zeros_like(words.counts), words.counts + 2)


def _compute_ngram_keys(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the key of the n-gram ending at each position, for each n up to `order`."""
    keys = [tokens]
    while len(keys) < order:
        keys.append(np.roll(keys[-1], 1) * GOLDEN_RATIO_64 + keys[-1])
    return keys


def _count_ngrams(
    texts: DataFrame,
    n: int,
    shards: int,
    waves: int,
    min_count: int,
    max_discounted: int,
) -> tuple[HashTable, list[int]]:
    """Return the n-grams seen at least `min_count` times and a count histogram of all n-grams.

    The histogram lists the number of n-grams with each count from 0 to `max_discounted + 1`,
    followed by the distinct and total n-gram counts. Each wave processes a subset of the shards.
    """

    def count_block(block: pa.RecordBatch, wave: int) -> Iterator[Columns]:
        tokens, positions = _tokenize(block)
        *_, lower_keys, keys = np.zeros_like(tokens), *_compute_ngram_keys(tokens, n)
        ends = np.flatnonzero(
            (positions >= n - 1) & (assign_shards(keys, shards) % waves == wave)
        )
        ends = ends.take(argsort_hashes(keys.take(ends)))
        sorted_keys = keys.take(ends)
        run_starts, counts = find_runs(sorted_keys)
        histories = lower_keys.take(ends.take(run_starts) - 1)
        records = make_records(
            _COUNT_DTYPE,
            key=sorted_keys.take(run_starts),
            history=histories,
            count=counts,
        )
        yield partition_records(records, shards)

    def finalize_shard(summed: np.ndarray) -> Columns:
        return {
            "records": summed[summed["count"] >= min_count].tobytes(),
            "tally": _build_count_histogram(summed["key"], summed, max_discounted),
        }

    parts = []
    for wave in range(waves):
        sharded_df = map_blocks(
            texts, lambda block, wave=wave: count_block(block, wave), SHARD_SCHEMA
        )
        schema = f"{SHARD_SCHEMA}, tally array<long>"
        parts.append(
            aggregate_shards(
                sharded_df, _COUNT_DTYPE, ["count"], finalize_shard, schema
            )
        )
    return HashTable(tuple(parts), _COUNT_DTYPE, shards), _sum_histograms(
        union(parts), max_discounted
    )


def _build_count_histogram(
    keys: np.ndarray, summed: np.ndarray | Columns, max_discounted: int
) -> list[int]:
    counts = summed["count"][(keys != _START) & (summed["count"] > 0)]
    counts_of_counts = np.bincount(
        counts[counts <= max_discounted + 1], minlength=max_discounted + 2
    )
    return [*counts_of_counts, len(counts), counts.sum()]


def _sum_histograms(rows: DataFrame, max_discounted: int) -> list[int]:
    sums = (F.zeroifnull(F.sum(F.col("tally")[i])) for i in range(max_discounted + 4))
    return list(rows.agg(*sums).first())


def _estimate_unigrams(tally: Sequence[int]) -> UnigramModel:
    *counts_of_counts, n_distinct, n_tokens = tally
    discounts = Discounts.estimate(counts_of_counts)
    bin_sizes = [*counts_of_counts[:-1], n_distinct - sum(counts_of_counts[:-1])]
    discount_mass = float(np.dot(bin_sizes, discounts.amounts))
    return UnigramModel(
        n_tokens, n_distinct, discounts, discount_mass / n_tokens if n_tokens else 1.0
    )


def _with_unigram_probabilities(
    count_table: HashTable, unigrams: UnigramModel
) -> HashTable:
    shards = count_table.shards

    def compute_probabilities(rows: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = unpack_records(rows.sort_by("shard"), _COUNT_DTYPE)
        records = make_records(
            _ESTIMATE_DTYPE, key=ngrams["key"], count=ngrams["count"]
        )
        records["probability"] = unigrams.probabilities(ngrams["count"])
        yield partition_records(records, shards)

    estimates_df = store(
        map_blocks(count_table.rows, compute_probabilities, SHARD_SCHEMA), measure=True
    )
    return HashTable((estimates_df,), _ESTIMATE_DTYPE, shards)


def _with_probabilities(
    count_table: HashTable, lower: HashTable, discounts: Discounts
) -> HashTable:
    """Add the probabilities of each n-gram and its suffix, using the lower-order table."""
    shards = count_table.shards

    def build_lookup(rows: pa.RecordBatch) -> tuple[np.ndarray, LookupCallback]:
        ngrams = unpack_records(rows.sort_by("shard"), _COUNT_DTYPE)

        def compute_probabilities(found: np.ndarray) -> Iterator[Columns]:
            histories, suffixes = np.split(found, 2)
            records = make_records(
                _ESTIMATE_DTYPE, **{name: ngrams[name] for name in _COUNT_DTYPE.names}
            )
            records["probability"] = (
                discounts.apply(ngrams["count"]) / histories["count"]
            )
            records["shorter"] = suffixes["probability"]
            yield partition_records(records, shards)

        return (
            np.concatenate(
                [ngrams["history"], ngrams["key"] - ngrams["history"] * GOLDEN_RATIO_64]
            ),
            compute_probabilities,
        )

    parts = lower.consult(
        count_table.rows, build_lookup, ["count", "probability"], SHARD_SCHEMA, waves=1
    )
    return HashTable(tuple(parts), _ESTIMATE_DTYPE, shards)


def _as_records(table: HashTable, dtype: np.dtype) -> DataFrame:
    """Convert a table's n-grams to `dtype` records, populating only `key` and `value`."""
    shards = table.shards

    def convert(rows: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = unpack_records(rows.sort_by("shard"), _ESTIMATE_DTYPE)
        values = np.where(
            ngrams["history"] == 0, ngrams["count"], ngrams["probability"]
        )
        yield partition_records(
            make_records(dtype, key=ngrams["key"], value=values), shards
        )

    return map_blocks(table.rows, convert, SHARD_SCHEMA)


def _with_backoff_weights(histories: HashTable, continuations: HashTable) -> DataFrame:
    """Build the model entries for one order, adding the backoff weight of each history."""
    shards = histories.shards

    def sum_masses(rows: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = unpack_records(rows, _ESTIMATE_DTYPE)
        masses = make_records(
            _MASS_DTYPE,
            key=ngrams["history"],
            held=ngrams["probability"],
            shorter=ngrams["shorter"],
        )
        yield partition_records(sum_by_key(masses, "held", "shorter"), shards)

    def compute_weights(summed: np.ndarray) -> Columns:
        entries = make_records(_ENTRY_DTYPE, key=summed["key"], value=summed["value"])
        entries["log_weight"] = np.log10((1 - summed["held"]) / (1 - summed["shorter"]))
        return {"records": entries.tobytes()}

    masses_df = map_blocks(continuations.rows, sum_masses, SHARD_SCHEMA)
    sharded_df = _as_records(histories, _MASS_DTYPE).union(masses_df)
    return aggregate_shards(
        sharded_df, _MASS_DTYPE, ["value", "held", "shorter"], compute_weights
    )
