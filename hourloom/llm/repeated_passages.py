"""Remove duplicate passages from a corpus using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. Its anchor (minimizer) is the minimum hash of the
n-grams it contains, so identical windows share an anchor and adjacent windows usually do too. A
segment is a run of consecutive windows with the same anchor.

1. Count anchors across the corpus. Only segments with a repeated anchor can contain duplicates.
2. Shard those candidate segments by anchor. This is the only time they are shuffled.
3. In each shard, confirm repeated passages and build an automaton from one occurrence of each.
4. Scan the shard's segments with the automaton to find every occurrence.

Hot anchors, which have too much text for one shard, are flagged as `crowded`. Their passages are
confirmed up front by counting windows and can then be sent to any shard. The total work stays
linear regardless of skew.
"""

import math
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    argsort_hashes,
    mix64,
    factorize_hashes,
    reduce_windows,
    concat_ranges,
    find_runs,
    window_hashes,
)
from hourloom.llm.hash_tables import (
    BlockPool,
    PartialAggregate,
    estimate_shard_count,
    union,
)
from hourloom.llm.tasks import (
    Columns,
    merge_spans,
    require,
    row_key,
    store,
    text_bytes,
    with_computed_columns,
    join_on_row_key,
)
from hourloom.llm.words import TokenizedTexts, split_words
from hourloom.sources.scratch import discard

# Per-anchor occurrence count (capped at two per block) and total segment size in bytes.
_ANCHOR_DTYPE = np.dtype([("count", "<u4"), ("bytes", "<f4")])
_BYTES_PER_ANCHOR = 32
_WINDOW_DTYPE = np.dtype([("count", "<u4")])
_BYTES_PER_WINDOW = 16

_SEGMENT_SCHEMA = (
    "row_key binary, start long, anchor long, crowded boolean, words binary"
)

# Maximum windows per segment. Only periodic text produces longer runs of the same anchor.
_SEGMENT_WINDOWS = 64

# Target segment bytes per shard. An anchor exceeding a quarter of this is considered hot.
_TILE_BYTES = 2**20


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove from `text` every word covered by a `width`-word window that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within one text and across duplicate rows. Adds or replaces `removed`
    (word ranges [`start`, `end`)), `n_words` (the count before removal) and `n_removed`. Remaining
    text keeps its formatting. Null texts and texts without repeats are unchanged.
    """

    def remove_passages(block: pa.RecordBatch) -> Columns:
        texts = block["text"].to_pylist()
        spans = block["removed"].to_pylist()
        return {
            "n_words": split_words(texts).counts,
            "n_removed": [
                sum(span["end"] - span["start"] for span in doc_spans)
                for doc_spans in spans
            ],
            "text": [
                (
                    None
                    if is_null
                    else _remove_spans(text, doc_spans).decode(errors="replace")
                )
                for text, doc_spans, is_null in zip(
                    texts, spans, block["missing"].to_pylist()
                )
            ],
        }

    spans = merge_spans(locate_repeats(docs, width)).withColumnRenamed(
        "spans", "removed"
    )
    joined_df = join_on_row_key(docs, spans).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    inputs = text_bytes(), F.col("removed"), F.col("text").isNull().alias("missing")
    return with_computed_columns(
        joined_df, remove_passages, "n_words long, n_removed long, text string", *inputs
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    if not spans:
        return text
    starts = [*split_words([text]).starts - 1, len(text)]
    offsets = [
        0,
        *(starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining.rstrip() if offsets[-2] == len(text) else remaining


def locate_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Return each occurrence of a repeated passage as `row_key` and word range [`start`, `end`)."""
    require(width >= 1, "width must be positive")
    segments, total_bytes, hot_bytes = _find_candidate_segments(
        docs.select(row_key(), text_bytes()), width
    )
    confirmed_dfs = []
    if hot_bytes:
        confirmed_dfs.append(
            _filter_hot_anchor_segments(segments.filter("crowded"), hot_bytes, width)
        )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.xxhash64(F.spark_partition_id(), "row_key", "start")
    shard_key = F.when(F.col("crowded"), salt).otherwise(F.col("anchor"))
    occurrences = store(
        union([segments.filter(~F.col("crowded")), *confirmed_dfs])
        .withColumn(
            "shard", F.pmod(shard_key, max(total_bytes // _TILE_BYTES, n_partitions))
        )
        .drop("anchor")
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _search_segments(rows, width),
            "row_key binary, start long, end long",
        )
    )
    discard(segments, *confirmed_dfs)
    return occurrences


class _WindowAnchors:
    """Anchor hashes (`anchors`) and starting word indices (`starts`) of a block's windows."""

    def __init__(self, words: TokenizedTexts, width: int) -> None:
        # N-grams a third of a window long are selective but still shared by many adjacent windows.
        ngram_size = math.ceil(width / 3)
        self._phrases = window_hashes(words.hashes, ngram_size)
        self._per_window = width - ngram_size + 1
        self._words, self._width = words, width
        self.starts = words.window_starts(width)
        self._minima = reduce_windows(self._phrases, self._per_window, np.minimum)[
            self.starts
        ]
        # Rehash the minima, whose small values would skew a hash table towards its first shards.
        self.anchors = mix64(self._minima)

    def occurrences(self) -> np.ndarray:
        """Return one anchor for each n-gram position that holds a window's minimum hash."""
        padded = np.zeros(self._per_window - 1 + len(self._phrases), np.uint64)
        padded[self._per_window - 1 + self.starts] = self._minima
        is_anchor = self._phrases == reduce_windows(
            padded, self._per_window, np.maximum
        )
        return mix64(self._phrases[is_anchor])

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, first word index and last word index of each segment."""
        is_boundary = np.zeros(len(self.starts), bool)
        is_boundary[find_runs(self._words.owners[self.starts])[0]] = True
        is_boundary[find_runs(self.anchors)[0]] = True
        offsets = np.flatnonzero(is_boundary)
        n_chunks = -(-np.diff(offsets, append=len(is_boundary)) // _SEGMENT_WINDOWS)
        offsets = offsets.repeat(n_chunks) + _SEGMENT_WINDOWS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        first = self.starts[offsets]
        n_windows = np.diff(offsets, append=len(is_boundary))
        return self.anchors[offsets], first, first + n_windows + self._width - 2


def _find_candidate_segments(rows: DataFrame, width: int) -> tuple[DataFrame, int, int]:
    """Return materialized segments with repeated anchors, their total bytes and hot-anchor bytes."""
    total_bytes = rows.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    pool = BlockPool.of(
        rows,
        estimate_shard_count(
            rows.sparkSession, total_bytes / min(width, _BYTES_PER_ANCHOR)
        ),
    )
    hot_threshold = _TILE_BYTES // 4

    def count_anchors(block: pa.RecordBatch) -> Iterator[PartialAggregate]:
        words = split_words(block["text"].to_pylist())
        window_anchors = _WindowAnchors(words, width)
        anchors, first, last = window_anchors.segments()
        keys, key_indices = factorize_hashes(anchors)
        _, counts = find_runs(np.sort(window_anchors.occurrences()))
        sizes = np.bincount(key_indices, words.ends[last] - words.starts[first])
        yield PartialAggregate(
            keys, {"count": np.minimum(counts, 2), "bytes": sizes}, asking=True
        )

    def sum_candidate_bytes(_: np.ndarray, sums: np.ndarray) -> list[int]:
        sizes = sums["bytes"][sums["count"] > 1]
        return [int(sizes.sum()), int(sizes[sizes > hot_threshold].sum())]

    def select_candidates(block: pa.RecordBatch, sums: np.ndarray) -> Iterator[Columns]:
        words = split_words(block["text"].to_pylist())
        anchors, first, last = _WindowAnchors(words, width).segments()
        anchor_stats = sums.take(factorize_hashes(anchors)[1])
        is_candidate = anchor_stats["count"] > 1
        first = first[is_candidate]
        last = last[is_candidate]
        row_indices = words.owners[first]
        yield {
            "row_key": block["row_key"].take(row_indices),
            "start": first - words.bounds[row_indices],
            "anchor": anchors[is_candidate].view(np.int64),
            "crowded": anchor_stats["bytes"][is_candidate] > hot_threshold,
            "words": _extract_excerpts(words, first, last),
        }

    anchor_counts = pool.add_up(count_anchors, _ANCHOR_DTYPE, tally=sum_candidate_bytes)
    totals = anchor_counts.rows.agg(
        *(F.zeroifnull(F.sum(F.col("tally")[i])) for i in (0, 1))
    ).first()
    return pool.finish(select_candidates, [anchor_counts], _SEGMENT_SCHEMA), *totals


def _extract_excerpts(
    words: TokenizedTexts, first: np.ndarray, last: np.ndarray
) -> list[bytes]:
    byte_ranges = zip(words.starts[first].tolist(), words.ends[last].tolist())
    return [words.data[start:end] for start, end in byte_ranges]


def _filter_hot_anchor_segments(
    segments: DataFrame, size: int, width: int
) -> DataFrame:
    """Count windows by hash and trim each segment to its runs of repeated windows."""
    pool = BlockPool.of(
        segments, estimate_shard_count(segments.sparkSession, size / _BYTES_PER_WINDOW)
    )

    def factorize_windows(
        block: pa.RecordBatch,
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(block["words"].to_pylist())
        starts = words.window_starts(width)
        return (
            words,
            starts,
            *factorize_hashes(window_hashes(words.hashes, width)[starts]),
        )

    def count_windows(block: pa.RecordBatch) -> Iterator[PartialAggregate]:
        *_, keys, key_indices = factorize_windows(block)
        yield PartialAggregate(
            keys, {"count": np.minimum(np.bincount(key_indices), 2)}, asking=True
        )

    def trim_segments(block: pa.RecordBatch, sums: np.ndarray) -> Iterator[Columns]:
        words, starts, _, key_indices = factorize_windows(block)
        repeat_starts = starts[sums["count"][key_indices] > 1]
        run_starts, n_windows = find_runs(
            repeat_starts + words.owners[repeat_starts] - np.arange(len(repeat_starts))
        )
        first = repeat_starts[run_starts]
        row_indices = words.owners[first]
        yield {
            **{
                name: block[name].take(row_indices)
                for name in ("row_key", "anchor", "crowded")
            },
            "start": block["start"].to_numpy()[row_indices]
            + first
            - words.bounds[row_indices],
            "words": _extract_excerpts(words, first, first + n_windows + width - 2),
        }

    return pool.finish(
        trim_segments, [pool.add_up(count_windows, _WINDOW_DTYPE)], _SEGMENT_SCHEMA
    )


def _search_segments(segments: pa.Table, width: int) -> pa.Table:
    """Build a word-level automaton from a shard's repeated passages and scan its segments.

    Identical segments are scanned once, and their matches are mapped back to every copy.
    """
    encoded = segments["words"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    words = split_words(encoded.dictionary.to_pylist())
    is_repeated = np.bincount(segment_ids) > 1
    is_repeated[segment_ids[segments["crowded"].to_numpy()]] = True
    codes = _encode_words(words)
    encoded_text = codes.tobytes().decode("utf-32-le", "surrogatepass")

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, end in _confirm_passages(words, codes, is_repeated, width):
        automaton.add_word(encoded_text[start:end])
    automaton.make_automaton()
    matches = automaton.iter(encoded_text) if len(automaton) else ()
    last, lengths = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    span_segment_ids, starts, ends = _merge_matches(words, last + 1 - lengths, last)

    n_spans = np.bincount(span_segment_ids, minlength=len(is_repeated))
    span_indices = concat_ranges(
        sizes_to_offsets(n_spans)[segment_ids], n_spans[segment_ids]
    )
    row_indices = np.arange(len(segment_ids)).repeat(n_spans[segment_ids])
    offsets = segments["start"].to_numpy()[row_indices]
    keys = segments["row_key"].take(row_indices)
    return pa.table(
        {
            "row_key": keys,
            "start": offsets + starts[span_indices],
            "end": offsets + ends[span_indices],
        }
    )


def _encode_words(words: TokenizedTexts) -> np.ndarray:
    """Encode each word as a code point. A shard's vocabulary fits within the Unicode range."""
    offsets = np.stack([words.starts, words.ends], axis=1).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    encoded = words_and_gaps.take(np.arange(0, len(offsets), 2)).dictionary_encode()
    return encoded.indices.to_numpy().astype("<u4") + 1


def _confirm_passages(
    words: TokenizedTexts, codes: np.ndarray, is_repeated: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield word ranges whose occurrences cover exactly the repeated windows of distinct segments.

    Segments flagged in `is_repeated` are fully repeated and yielded as is. Other segments may still
    share individual windows. A window extends a passage only if its positions are exactly those of
    the previous window plus one, so the full passage occurs wherever any of its windows does.
    Position sets are compared by the XOR of their hashes.
    """
    yield from zip(
        words.bounds[:-1][is_repeated].tolist(), words.bounds[1:][is_repeated].tolist()
    )

    starts = words.window_starts(width)
    hashes = window_hashes(mix64(codes * GOLDEN_RATIO_64), width)[starts]
    order = argsort_hashes(hashes)
    positions, (group_starts, counts) = starts[order], find_runs(hashes[order])
    is_covered = np.logical_and.reduceat(
        is_repeated[words.owners[positions]], group_starts
    )
    candidates = np.flatnonzero((counts > 1) & ~is_covered)
    candidates = candidates[np.argsort(positions[group_starts[candidates]])]
    fingerprints, shifted_fingerprints = (
        np.bitwise_xor.reduceat(
            mix64((positions + shift).view(np.uint64) * GOLDEN_RATIO_64), group_starts
        )[candidates]
        for shift in (1, 2)
    )
    is_boundary = np.ones(len(candidates), bool)
    window_starts = positions[group_starts[candidates]]
    is_boundary[1:] = fingerprints[1:] != shifted_fingerprints[:-1]
    # With single-word windows, the next position may belong to a different segment.
    is_boundary |= np.logical_or.reduceat(
        positions == words.bounds[words.owners[positions]], group_starts
    )[candidates]
    run_starts, n_windows = find_runs(np.cumsum(is_boundary))
    yield from zip(
        window_starts[run_starts].tolist(),
        (window_starts[run_starts] + n_windows + width - 1).tolist(),
    )


def _merge_matches(
    words: TokenizedTexts, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping matches, presorted by `last`, into text indices and relative word ranges."""
    within_one_text = words.owners[first] == words.owners[last]
    first = first[within_one_text]
    last = last[within_one_text]
    min_starts = np.minimum.accumulate(first[::-1])[::-1]
    run_starts, run_lengths = find_runs(
        np.cumsum(min_starts > np.append(-1, last)[:-1])
    )
    text_indices = words.owners[last[run_starts]]
    offsets = words.bounds[text_indices]
    return (
        text_indices,
        min_starts[run_starts] - offsets,
        last[run_starts + run_lengths - 1] + 1 - offsets,
    )
