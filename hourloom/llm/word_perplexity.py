"""Perplexity under an interpolated modified Kneser-Ney model of all word n-grams in a corpus.

Such a model memorizes its training texts, so scoring is leave-one-out: each token's own occurrence
is excluded from the counts. Nothing is pruned. N-grams are keyed by 64-bit hashes, and each block
of texts receives the aggregated counts for its own n-grams as they are computed.

The hashes are several times larger than the texts, so they are materialized one wave at a time.
Each block stores its words as small integer IDs and its aggregates as mostly-zero integers.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    downcast_counts,
    factorize_hashes,
    concat_ranges,
    find_runs,
)
from hourloom.llm.hash_tables import (
    LOW_BITS,
    Counts,
    BlockState,
    WavePool,
    plan_block_buckets,
    compress,
    decompress,
    decode_response,
    estimate_shard_count,
    union,
    clear_count_field,
)
from hourloom.llm.kneser_ney import estimate_discounts
from hourloom.llm.tasks import Columns, require, row_key, text_bytes, join_on_row_key
from hourloom.llm.words import split_words

_START, _END = np.uint64(1), np.uint64(2)
_BYTES_PER_TOKEN = 6
_BYTES_PER_WAVE = 32 * 2**20
_MAX_WAVES = 8
_BYTES_PER_TASK = 64 * 2**20
_TOKENS_IN_CACHE = 2**15

# An n-gram's aggregates are stored as deltas from a singleton (an n-gram that occurs once):
# `others`: its raw count minus one.
# `merged`: its raw count minus the adjusted count that Kneser-Ney uses.
# `silent`: 1 in every block except the one that propagates it to the lower orders.
_HIGHEST_ORDER_FIELDS = ("others", "merged", "silent")
# As a history, an n-gram also tracks its continuations: their total `merged`, how many have an
# adjusted count of exactly two and of more than two, and the total excess of those counts over three.
_LOWER_ORDER_FIELDS = (
    *_HIGHEST_ORDER_FIELDS,
    "merged_after",
    "twice",
    "often",
    "excess",
)

# A repeated n-gram that a block propagates: its delta-encoded end position and its counts.
_REPEAT_DTYPE = np.dtype([("gap", "<i4"), ("others", "<i8"), ("merged", "<i8")])

# Last bin of the adjusted-count histogram, which also holds all larger counts.
_MAX_HISTOGRAM_COUNT = 5


def with_word_perplexity(docs: DataFrame, order: int = 3) -> DataFrame:
    """Add or replace `word_perplexity`, computed over ASCII-lowercased words plus an end token."""
    return join_on_row_key(docs, compute_word_perplexities(docs, order))


def compute_word_perplexities(docs: DataFrame, order: int = 3) -> DataFrame:
    """Return the `word_perplexity` for each `row_key` in `docs`."""
    require(order >= 1, "order must be positive")
    spark = docs.sparkSession
    texts = docs.select(row_key(), text_bytes())
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    n_waves = min(1 + n_bytes // _BYTES_PER_WAVE, _MAX_WAVES)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, n_bytes // n_waves // _BYTES_PER_TASK
    )

    def plan_exchange(n: int) -> tuple[int, int]:
        """Return the shard and wave counts for order `n`.

        Unigrams need fewer waves because blocks have few distinct words. The highest order needs
        fewer because no aggregates are stored yet.
        """
        estimated_keys = n_bytes / _BYTES_PER_TOKEN / (4 if n == 1 else 1)
        wave_fraction = 1 / 4 if n == 1 else 3 / 8 if n == order else 3 / 4
        return estimate_shard_count(spark, estimated_keys), math.ceil(
            n_waves * wave_fraction
        )

    texts = texts.coalesce(max(n_tasks, n_bytes // _BYTES_PER_TASK))
    pool = WavePool.of(
        texts,
        _build_block_vocabulary,
        n_waves,
        n_tasks,
        plan_block_buckets(spark, n_bytes / n_waves),
    )
    ranks = pool.exchange(_emit_word_keys, _rank_words, ["rank"], *plan_exchange(1))
    pool = pool.update(_compact_word_keys, ranks)

    discounts: dict[int, np.ndarray] = {}
    for n in range(order, 0, -1):
        fields = _HIGHEST_ORDER_FIELDS if n == order else _LOWER_ORDER_FIELDS
        mapper = partial(_emit_ngram_counts, n)
        reducer = partial(_aggregate_ngram_counts, n)
        sums = pool.exchange(
            mapper, reducer, fields, *plan_exchange(n), tallies=_MAX_HISTOGRAM_COUNT + 2
        )
        *histogram, total = sums.tally
        discounts[n] = np.array([0, *estimate_discounts(dict(enumerate(histogram)))])
        if n > 1:
            pool = pool.update(partial(_store_ngram_sums, n), sums)
    unigram_backoff_mass = (
        discounts[1].take(range(len(histogram)), mode="clip") @ histogram
    )
    vocab_size = sum(histogram[1:])

    def score_block(state: BlockState, answers: pa.BinaryScalar) -> Iterator[Columns]:
        tokens = _BlockTokens(state)
        stats_by_order = {}
        histories = {}
        for n in range(1, order + 1):
            ngram_sums = decode_response(state[f"sums {n}"] if n > 1 else answers)
            _, ngram_ids = tokens.grams(n)
            stats_by_order[n] = (
                ngram_ids,
                tokens.at_start(n),
                _compute_adjusted_counts(ngram_sums),
                ngram_sums["others"] == 0,
            )
            if n < order:
                histories[n + 1] = ngram_ids, _compute_history_totals(
                    ngram_sums, discounts[n + 1]
                )

        def compute_surprisal(positions: np.ndarray) -> np.ndarray:
            probability, weight, is_singleton = 0.0, 1.0, True
            for n in range(order, 0, -1):
                ngram_ids, at_start, adjusted_counts, singleton_mask = stats_by_order[n]
                target_ids = ngram_ids.take(positions)
                held_out = is_singleton | at_start.take(positions)
                counts = adjusted_counts.take(target_ids)
                is_singleton = singleton_mask.take(target_ids)
                history_total = total
                backoff_mass = unigram_backoff_mass
                if n > 1:
                    lower_order_ids, history_stats = histories[n]
                    history_ids = lower_order_ids.take(positions - 1)
                    history_total, backoff_mass = (
                        stat.take(history_ids) for stat in history_stats
                    )
                discount = discounts[n].take(counts - held_out, mode="clip")
                backoff_mass = (
                    backoff_mass - discounts[n].take(counts, mode="clip") + discount
                )
                denominator = history_total - held_out
                probability += (
                    weight * (counts - held_out - discount) / np.maximum(denominator, 1)
                )
                weight *= np.where(
                    denominator > 0, backoff_mass / np.maximum(denominator, 1), 1
                )
            return -np.log(probability + weight / (vocab_size + 1))

        lengths = tokens.lengths - 1
        positions = concat_ranges(tokens.starts + 1, lengths)
        batches = np.array_split(positions, 1 + len(positions) // _TOKENS_IN_CACHE)
        token_surprisal = np.concatenate(
            [compute_surprisal(batch) for batch in batches]
        )
        doc_surprisal = np.add.reduceat(token_surprisal, sizes_to_offsets(lengths)[:-1])
        row_keys = decompress(state["row_keys"], "V16").tolist()
        yield {"row_key": row_keys, "value": np.exp(doc_surprisal / lengths)}

    scores = union(pool.finish(score_block, sums, "row_key binary, value double"))
    return scores.groupBy("row_key").agg(F.min("value").alias("word_perplexity"))


class _BlockTokens:
    """A block's tokenized texts, each consisting of a start token, its words and an end token."""

    def __init__(self, state: BlockState) -> None:
        self.lengths = decompress(state["lengths"], "<i8")
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self._words = decompress(state["words"], "<u8")
        self._tokens = decompress(state["tokens"], "<i4").astype(np.intp)

    def at_start(self, n: int) -> np.ndarray:
        """Return whether the n-gram ending at each token begins with a start token."""
        mask = np.zeros(len(self._tokens), bool)
        mask[concat_ranges(self.starts, np.minimum(self.lengths, n))] = True
        return mask

    def grams(
        self, n: int, least: int = 0, greatest: int = 2**64 - 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys in a range and the index of the one ending at each token.

        N-grams outside `[least, greatest]` get a sentinel index one past the last key.
        """
        keys = self._words
        if n > 1:
            keys = token_hashes = mix64(self._words).take(self._tokens)
            for _ in range(n - 1):
                prefix_keys, keys = keys, np.empty_like(keys)
                np.multiply(prefix_keys[:-1], GOLDEN_RATIO_64, out=keys[1:])
                keys[self.starts] = 0
                keys += token_hashes
        if greatest - least == 2**64 - 1:
            unique_keys, ngram_ids = factorize_hashes(keys)
        else:
            in_range = np.flatnonzero((keys >= least) & (keys <= greatest))
            unique_keys, in_range_ids = factorize_hashes(keys.take(in_range))
            ngram_ids = np.full(len(keys), len(unique_keys), np.int32)
            ngram_ids[in_range] = in_range_ids
        return unique_keys, ngram_ids if n > 1 else ngram_ids.take(self._tokens)


def _hash_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes, including start and end tokens, and the token count per text."""
    words = split_words(block["text"].to_pylist(), lower=True)
    offsets = sizes_to_offsets(words.counts + 2)
    hashes = np.full(offsets[-1], _START)
    hashes[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes
    hashes[offsets[1:] - 1] = _END
    return hashes, np.diff(offsets)


def _build_block_vocabulary(block: pa.Table) -> BlockState:
    """Build a block's vocabulary, most frequent word first, and dictionary-encode its tokens."""
    hashes, lengths = map(np.concatenate, zip(*map(_hash_tokens, block.to_batches())))
    unique_hashes, word_ids = factorize_hashes(hashes)
    by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
    ranks = np.empty(len(unique_hashes), np.int32)
    ranks[by_frequency] = np.arange(len(unique_hashes))
    return {
        "row_keys": compress(
            np.frombuffer(b"".join(block["row_key"].to_pylist()), "V16")
        ),
        "lengths": compress(lengths),
        "words": compress(unique_hashes.take(by_frequency)),
        "tokens": compress(ranks.take(word_ids)),
    }


def _emit_word_keys(
    state: BlockState, least: int, greatest: int
) -> tuple[np.ndarray, Counts]:
    words = decompress(state["words"], "<u8")
    keys = np.sort(words[(words >= least) & (words <= greatest)])
    return keys, {"rank": np.zeros(len(keys), np.int64)}


def _rank_words(
    keys: np.ndarray, numbers: np.ndarray, _: Counts
) -> tuple[Counts, list[int]]:
    """Rank each word among the words whose hashes share the same high bits."""
    starts, sizes = find_runs(keys >> LOW_BITS)
    return {"rank": concat_ranges(np.zeros_like(starts), sizes).take(numbers)}, []


def _compact_word_keys(state: BlockState, answers: pa.BinaryScalar) -> BlockState:
    """Replace each word hash's low bits with its rank, keeping keys distinct in less space."""
    words = decompress(state["words"], "<u8")
    ranks = decode_response(answers)["rank"].take(factorize_hashes(words)[1])
    return {"words": compress(words >> LOW_BITS << LOW_BITS | ranks.astype(np.uint64))}


def _emit_ngram_counts(
    n: int, state: BlockState, least: int, greatest: int
) -> tuple[np.ndarray, Counts]:
    """Return a block's partial n-gram aggregates. Higher-order singletons contribute nothing."""
    tokens = _BlockTokens(state)
    keys, ngram_ids = tokens.grams(n, least, greatest)

    def sum_by_ngram(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, weights, len(keys) + 1)[:-1].astype(
            np.int64, copy=False
        )

    counts = {"others": sum_by_ngram(ngram_ids.compress(ngram_ids < len(keys))) - 1}
    # A start token only occurs as a history, so its adjusted count is zero.
    counts["merged"] = sum_by_ngram(ngram_ids.take(tokens.starts))
    if "repeats" in state:
        repeats = decompress(state["repeats"], _REPEAT_DTYPE)
        positions = np.cumsum(repeats["gap"])
        adjusted_counts = _compute_adjusted_counts(repeats)
        suffix_ids = ngram_ids.take(positions)
        history_ids = ngram_ids.take(positions - 1)
        counts["merged"] += sum_by_ngram(
            suffix_ids, repeats["others"] * ~tokens.at_start(n).take(positions)
        )
        counts["merged_after"] = sum_by_ngram(history_ids, repeats["merged"])
        counts["twice"] = sum_by_ngram(history_ids, adjusted_counts == 2)
        counts["often"] = sum_by_ngram(history_ids, adjusted_counts > 2)
        counts["excess"] = sum_by_ngram(history_ids, np.maximum(adjusted_counts - 3, 0))
    return keys, {**counts, "silent": np.zeros(len(keys), np.uint8)}


def _aggregate_ngram_counts(
    n: int, keys: np.ndarray, numbers: np.ndarray, offered: Counts
) -> tuple[Counts, list[int]]:
    """Return the aggregates for each input entry, plus the histogram and sum of adjusted counts."""
    numbers = numbers.astype(np.intp)

    def sum_field(name: str) -> np.ndarray:
        values = (
            np.bincount(numbers) - 1
            if name == "others"
            else np.zeros(len(keys), np.int64)
        )
        np.add.at(values, numbers, offered[name].astype(np.int64))
        return downcast_counts(values)

    sums = {name: sum_field(name) for name in offered if name != "silent"}
    skip_propagation = np.full(len(numbers), n > 1, np.uint8)
    if n > 1:
        owner_indices = np.empty(len(keys), np.intp)
        owner_indices[numbers] = np.arange(len(numbers))
        skip_propagation[owner_indices] = 0
    elif "merged_after" in sums:
        # For unigrams, scoring needs only the differences between these three fields.
        baseline = np.minimum(sums["merged"], sums["merged_after"])
        for name in ("others", "merged", "merged_after"):
            sums[name] -= baseline
    adjusted_counts = _compute_adjusted_counts(sums)
    histogram = np.bincount(
        np.minimum(adjusted_counts, _MAX_HISTOGRAM_COUNT),
        minlength=_MAX_HISTOGRAM_COUNT + 1,
    )
    response = {name: values.take(numbers) for name, values in sums.items()}
    return {**response, "silent": skip_propagation}, [
        *histogram.tolist(),
        int(adjusted_counts.sum()),
    ]


def _store_ngram_sums(
    n: int, state: BlockState, answers: pa.BinaryScalar
) -> BlockState:
    """Store a block's n-gram aggregates and one position for each n-gram it must propagate."""
    sums, (keys, ngram_ids) = decode_response(answers), _BlockTokens(state).grams(n)
    positions = np.empty(len(keys), np.int32)
    positions[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
    positions = np.sort(
        positions[
            (sums["others"] > 0)
            & (sums["silent"] == 0)
            & (_compute_adjusted_counts(sums) > 0)
        ]
    )
    repeats = np.empty(len(positions), _REPEAT_DTYPE)
    repeats["gap"] = np.diff(positions, prepend=0)
    for name in ("others", "merged"):
        repeats[name] = sums[name].take(ngram_ids.take(positions))
    return {
        f"sums {n}": clear_count_field(answers, "silent"),
        "repeats": compress(repeats),
    }


def _compute_adjusted_counts(sums: Counts | np.ndarray) -> np.ndarray:
    return 1 + sums["others"] - sums["merged"]


def _compute_history_totals(
    sums: Counts, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total adjusted count and backoff mass of each n-gram's continuations."""
    total = 1 + sums["others"] - sums["merged_after"]
    n_singletons = total - 2 * sums["twice"] - 3 * sums["often"] - sums["excess"]
    backoff_mass = (
        discounts[1] * n_singletons
        + discounts[2] * sums["twice"]
        + discounts[3] * sums["often"]
    )
    return total, backoff_mass.astype(np.float32)
