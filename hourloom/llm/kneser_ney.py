"""An interpolated modified Kneser-Ney model of byte n-grams (Chen and Goodman, 1998).

A byte-level model is suitable for scoring its own training corpus: it cannot memorise a document,
so duplicates score no better than originals, and it needs no language-specific tokenization. Each
n-gram is packed into one integer with a leading 1 bit, so its history is `gram >> 8`, and a history
has at most 256 continuations. The model captures spelling only; `word_perplexity` models word order.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.llm.arrays import sizes_to_offsets, mix64
from hourloom.llm.hash_tables import (
    SHARD_SCHEMA,
    HashTable,
    partition_records,
    make_records,
    estimate_shard_count,
    sum_by_key,
    aggregate_shards,
)
from hourloom.llm.tasks import Columns, map_blocks, require, store, text_bytes
from hourloom.sources.scratch import discard

# Neither byte occurs in UTF-8.
_START, _END = b"\xff", b"\xfe"
_BYTE_VOCAB_SIZE = 255

# `share` is the n-gram's discounted probability, and `log_weight` is its log interpolation weight
# when used as a history.
_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("share", "<f4"), ("log_weight", "<f4")])
ENTRY_FIELDS = ("share", "log_weight")


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model. It must be saved to outlive the Spark application."""

    order: int
    entries: HashTable

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.entries.save(folder, {"order": self.order})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Read a saved model."""
        entries, settings = HashTable.load(spark, folder, _ENTRY_DTYPE)
        return cls(settings["order"], entries)


def fit_kneser_ney(docs: DataFrame, order: int = 4) -> KneserNeyModel:
    """Fit a model on all byte n-grams in `docs` and store it in sorted hash arrays."""
    require(1 <= order <= 7, "order must be between 1 and 7")
    adjusted_df = store(_compute_adjusted_counts(_count_ngrams(docs, order), order))
    histogram = (
        adjusted_df.groupBy("n", F.least("count", F.lit(5)).alias("times"))
        .count()
        .collect()
    )
    discounts = [
        estimate_discounts(
            {count: n_ngrams for n, count, n_ngrams in histogram if n == level}
        )
        for level in range(1, order + 1)
    ]
    shards = estimate_shard_count(
        docs.sparkSession, sum(n_ngrams for *_, n_ngrams in histogram)
    )

    def hash_entries(block: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = block["gram"].to_numpy().view(np.uint64)
        has_weight = block["log_weight"].is_valid().to_numpy(zero_copy_only=False)
        weights = block["log_weight"].drop_null()
        predictions = make_records(
            _ENTRY_DTYPE, key=mix64(ngrams), share=block["share"]
        )
        histories = make_records(
            _ENTRY_DTYPE, key=mix64(ngrams[has_weight] >> 8), log_weight=weights
        )
        yield partition_records(
            sum_by_key(np.concatenate([predictions, histories]), *ENTRY_FIELDS), shards
        )

    sharded_df = map_blocks(
        _estimate_probabilities(adjusted_df, discounts), hash_entries, SHARD_SCHEMA
    )
    entries_df = aggregate_shards(sharded_df, _ENTRY_DTYPE, ENTRY_FIELDS)
    discard(adjusted_df)
    return KneserNeyModel(order, HashTable((entries_df,), _ENTRY_DTYPE, shards))


def build_perplexity_lookup(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the lookup keys for a block and a callback that computes each text's perplexity.

    The callback takes the `ENTRY_FIELDS` of those keys. Perplexity is per byte, counting the end
    marker as one extra byte.
    """
    encoded = pa.array(_extract_ngrams(texts, order)).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    suffixes = [
        ngrams % np.uint64(256**n) + np.uint64(256**n) for n in range(1, order + 1)
    ]

    def compute_perplexity(entries: np.ndarray) -> np.ndarray:
        probability = np.full(len(ngrams), 1 / _BYTE_VOCAB_SIZE)
        for prediction, history in entries.reshape(order, 2, -1):
            probability = (
                prediction["share"] + np.exp(history["log_weight"]) * probability
            )
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        neg_log_probs = -np.log(probability).take(encoded.indices.to_numpy())
        return np.exp(np.add.reduceat(neg_log_probs, offsets[:-1]) / np.diff(offsets))

    return (
        mix64(
            np.concatenate([key for ngram in suffixes for key in (ngram, ngram >> 8)])
        ),
        compute_perplexity,
    )


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return the packed `order`-byte n-gram ending at each text byte and each end marker."""
    data = b"".join([*(_START * (order - 1) + text + _END for text in texts), bytes(8)])
    ngrams = np.ndarray(len(data) - 8, ">u8", data, strides=(1,)) >> np.uint64(
        64 - 8 * order
    )
    within_one_text = np.ones(len(ngrams), bool)
    ends = sizes_to_offsets([len(text) + order for text in texts])[1:]
    within_one_text[ends[:, None] - np.arange(1, order)] = False
    return ngrams[within_one_text]


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> Iterator[Columns]:
        counts = pa.array(
            _extract_ngrams(block["text"].to_pylist(), order).view(np.int64)
        ).value_counts()
        yield {"gram": counts.field("values"), "count": counts.field("counts")}

    partial_counts_df = map_blocks(
        docs.select(text_bytes()), count_block, "gram long, count long"
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))


def _compute_adjusted_counts(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Compute the Kneser-Ney adjusted `count` for the n-grams of every order `n`.

    This is the continuation count, the number of distinct preceding bytes. Highest-order n-grams
    and those at the start of a text keep their raw counts.
    """
    leading_bit = F.expr("shiftleft(1L, 8 * n)")
    suffixes_df = highest_order_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(order)))
    ).select(
        "n",
        (F.col("gram") % leading_bit + leading_bit).alias("gram"),
        F.expr("shiftright(gram, 8 * n) % 256").alias("before"),
        "count",
    )
    at_start = F.expr("shiftright(gram, 8 * n - 8) % 256") == _START[0]
    grouped_df = suffixes_df.groupBy("n", "gram").agg(
        F.sum("count").alias("occurrences"),
        F.count_distinct("before").alias("contexts"),
    )
    count = F.when((F.col("n") == order) | at_start, F.col("occurrences"))
    return grouped_df.select(
        "n", "gram", count.otherwise(F.col("contexts")).alias("count")
    )


def estimate_discounts(n: Mapping[int, int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+, where `n[r]` n-grams were seen `r` times.

    Falls back to 0.5, 1.0 and 1.5 if the estimate is undefined or out of range.
    """
    if all(n.get(count) for count in (1, 2, 3, 4)):
        scale = n[1] / (n[1] + 2 * n[2])
        discounts = [
            count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return [0.5, 1.0, 1.5]


def _estimate_probabilities(
    adjusted_df: DataFrame, discounts: list[list[float]]
) -> DataFrame:
    """Compute discounted probabilities (`share`), setting `log_weight` on one row per history."""
    history_window = Window.partitionBy(F.shiftright("gram", 8))
    discount = F.lit(discounts)[F.col("n") - 1][F.least("count", F.lit(3)) - 1]
    total = F.sum("count").over(history_window)
    log_weight = F.log(F.sum(discount).over(history_window) / total)
    return adjusted_df.select(
        "gram",
        ((F.col("count") - discount) / total).alias("share"),
        F.when(F.col("gram") == F.min("gram").over(history_window), log_weight).alias(
            "log_weight"
        ),
    )
