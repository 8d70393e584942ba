"""A distributed positional inverted index, with phrase and proximity search.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes
of text. Even the most frequent term's posting list is therefore distributed as evenly as the texts,
and searching needs no shuffle. A word is a run of ASCII alphanumeric or non-ASCII characters, with
A-Z lowercased, and is identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    argsort_hashes,
    factorize_hashes,
    find_sorted_indices,
    concat_ranges,
    find_runs,
)
from hourloom.llm.hash_tables import union
from hourloom.llm.tasks import Columns, map_blocks, require, row_key, store, text_bytes
from hourloom.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from hourloom.sources.scratch import size_in_bytes

# Query texts are broadcast one block at a time, in blocks of roughly this size.
_QUERY_BLOCK_BYTES = 2 * 2**20
_CANDIDATE_BATCH_SIZE = 2**20


def build_index(docs: DataFrame) -> DataFrame:
    """Build index segments for `docs`. To persist them, write with `tasks.WRITE_OPTIONS`.

    A segment holds its documents (`row_keys`, `doc_ids`, `lengths` in words), its sorted `terms`,
    their `frequencies`, and their `positions` in the segment, ordered by term and then position.
    """

    def build_segment(block: pa.RecordBatch) -> Iterator[Columns]:
        words = _words(block["text"].to_pylist())
        positions = argsort_hashes(words.hashes)
        sorted_hashes = words.hashes[positions]
        run_starts, frequencies = find_runs(sorted_hashes)
        yield {
            "row_keys": [block["row_key"].to_pylist()],
            "doc_ids": [block["doc_id"].to_pylist()],
            "lengths": [words.counts],
            "terms": [sorted_hashes[run_starts].tobytes()],
            "frequencies": [frequencies.astype("<u4").tobytes()],
            "positions": [positions.astype("<u4").tobytes()],
        }

    rows = docs.select(row_key(), "doc_id", text_bytes())
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_blocks(
        rows,
        build_segment,
        f"row_keys array<binary>, doc_ids array<{id_type}>, lengths array<long>,"
        " terms binary, frequencies binary, positions binary",
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return `row_key`, `doc_id` and `n_words` for every indexed row."""
    exploded = index.select(F.inline(F.arrays_zip("row_keys", "doc_ids", "lengths")))
    return exploded.toDF("row_key", "doc_id", "n_words")


def search(index: DataFrame, items: DataFrame, width: int, slop: int = 0) -> DataFrame:
    """Find every occurrence of `width` consecutive words from an item (`item_id`, `text`).

    Shorter items are searched as a single phrase. Items with null text or no words match nothing.
    `slop` is the maximum total number of extra words allowed between a phrase's words. Each match
    has `row_key`, `doc_id`, `item_id`, its word range [`start`, `end`) in the document, and the
    number of `extra` words in that range (0 for an exact match). Duplicate items are searched once.
    """
    require(
        width >= 1 and slop >= 0,
        "width must be positive, and slop must not be negative",
    )
    items = store(items.select("item_id", text_bytes()).distinct(), measure=True)
    n_blocks = max(math.ceil(size_in_bytes(items) / _QUERY_BLOCK_BYTES), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return union(
        _search_block(index, items.filter(block_id == i), width, slop)
        for i in range(n_blocks)
    )


def _search_block(
    index: DataFrame, items: DataFrame, width: int, slop: int
) -> DataFrame:
    queries = items.toArrow()
    phrases = _Phrases.of(queries["text"].to_pylist(), width)
    broadcast_queries = index.sparkSession.sparkContext.broadcast(
        (queries["item_id"], phrases)
    )

    def search_segments(segments: pa.RecordBatch) -> Iterator[Columns]:
        item_ids, query_phrases = broadcast_queries.value
        for segment in segments.to_struct_array():
            postings = _Postings(segment)
            for phrase_idx, doc_idx, start, end in postings.find(query_phrases, slop):
                yield {
                    "row_key": segment["row_keys"].values.take(doc_idx),
                    "doc_id": segment["doc_ids"].values.take(doc_idx),
                    "item_id": item_ids.take(
                        query_phrases.items[phrase_idx]
                    ).combine_chunks(),
                    "start": start,
                    "end": end,
                    "extra": end - start - query_phrases.lengths[phrase_idx],
                }

    schema = (
        f"row_key binary, doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()},"
        f" item_id {items.schema['item_id'].dataType.simpleString()},"
        " start long, end long, extra long"
    )
    matches = store(map_blocks(index, search_segments, schema))
    broadcast_queries.destroy()
    return matches


def _words(texts: Sequence[bytes]) -> TokenizedTexts:
    return split_words(texts, ALPHANUMERIC, lower=True)


@dataclass(frozen=True)
class _Phrases:
    """Encoded query phrases. Phrase `p`, from item `items[p]`, is `terms[words[p, :lengths[p]]]`."""

    terms: np.ndarray
    items: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> "_Phrases":
        """Build phrases from the distinct sliding windows of each text."""
        words = _words(texts)
        terms, codes = factorize_hashes(words.hashes)
        n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        items = words.owners[starts]
        lengths = np.minimum(words.counts[items], width)
        windows = codes[
            starts[:, None] + np.minimum(np.arange(width), lengths[:, None] - 1)
        ]
        rows = np.unique(
            np.column_stack([items, lengths, windows]).astype(np.int32), axis=0
        )
        return cls(terms, rows[:, 0], rows[:, 1], rows[:, 2:])


class _Postings:
    """An in-memory segment, with postings encoded as ascending `term * 2**32 + position` values."""

    def __init__(self, segment: pa.StructScalar) -> None:
        self._documents = sizes_to_offsets(segment["lengths"].values.to_numpy())
        self._terms = np.frombuffer(segment["terms"].as_py(), "<u8")
        self._frequencies = np.frombuffer(segment["frequencies"].as_py(), "<u4").astype(
            np.int64
        )
        self._firsts = sizes_to_offsets(self._frequencies)
        self._positions = np.frombuffer(segment["positions"].as_py(), "<u4")
        term_prefixes = np.repeat(np.arange(len(self._terms)) << 32, self._frequencies)
        self._postings = np.append(
            term_prefixes + self._positions, np.iinfo(np.int64).max
        )

    def find(self, phrases: _Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield match batches as (phrase index, document index, start word, exclusive end word)."""
        terms = find_sorted_indices(self._terms, phrases.terms)[phrases.words]
        candidates = np.flatnonzero((terms >= 0).all(axis=1))
        terms = terms[candidates]
        lengths = phrases.lengths[candidates]
        frequencies = self._frequencies[terms]
        # Word offsets within each phrase, rarest term first. Padding maps to the last word.
        by_rarity = np.minimum(np.argsort(frequencies, axis=1), lengths[:, None] - 1)
        for batch in bounded_slices(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start = self._intersect(terms[batch], by_rarity[batch], slop)
            phrase_idx += batch.start
            end = self._walk(terms[phrase_idx], lengths[phrase_idx], start, slop)
            doc_idx = np.searchsorted(self._documents, start, "right") - 1
            doc_start = self._documents[doc_idx]
            doc_end = self._documents[doc_idx + 1]
            is_match = (end <= doc_end) & (end - start <= lengths[phrase_idx] + slop)
            columns = (
                candidates[phrase_idx],
                doc_idx,
                start - doc_start,
                end - doc_start,
            )
            yield tuple(column[is_match] for column in columns)

    def _distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence (2**31 if none)."""
        keys = (terms << 32) + positions
        return np.minimum(
            self._postings[np.searchsorted(self._postings, keys)] - keys, 2**31
        )

    def _intersect(
        self, terms: np.ndarray, by_rarity: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (phrase index, start) pairs where each word is at most `slop` past its offset."""
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        phrase_idx = np.repeat(np.arange(len(terms)), self._frequencies[rarest])
        positions = self._positions[
            concat_ranges(self._firsts[rarest], self._frequencies[rarest])
        ]
        starts = (positions - by_rarity[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        candidates = np.sort(((phrase_idx[:, None] << 32) + starts)[starts >= 0])
        phrase_idx, start = np.divmod(candidates[find_runs(candidates)[0]], 2**32)
        for rank in range(terms.shape[1]):
            offset = by_rarity[phrase_idx, rank]
            within_slop = self._distance(
                terms[phrase_idx, offset], start + offset
            ) <= slop * (offset > 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _walk(
        self, terms: np.ndarray, lengths: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return each phrase's earliest end position, matching its words in order from `start`."""
        if not slop:
            return start + lengths
        end = start.copy()
        for offset in range(terms.shape[1]):
            active = (offset < lengths) & (end - start <= lengths + slop)
            end[active] += self._distance(terms[active, offset], end[active]) + 1
        return end
