"""Tokenize a block of UTF-8 texts into words without allocating an object per word."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from hourloom.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64, concat_ranges

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are.
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_VECTORIZED_BYTES = 32
_SPAN_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a block of texts, indexed consecutively across the block.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has the words `bounds[t]` to `bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans over each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


def split_words(
    texts: Sequence[bytes], word_bytes: bytes = NON_WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split each text into maximal runs of `word_bytes`. `lower` lowercases ASCII letters only."""
    data = b" ".join([b"", *texts, b" " * 8])
    if lower:
        data = data.lower()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of `data`, eight bytes at a time. At least seven bytes must follow each span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def update_hash(
        state: np.ndarray, offsets: np.ndarray, remaining: np.ndarray, rounds: int
    ) -> np.ndarray:
        state = mix64(
            state
            ^ (uint64_view[offsets] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip"))
        )
        pending = np.flatnonzero(remaining > 8)
        if rounds > 1 and len(pending):
            state[pending] = update_hash(
                state[pending], offsets[pending] + 8, remaining[pending] - 8, rounds - 1
            )
        return state

    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    for batch_start in range(0, len(hashes), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        hashes[batch] = update_hash(
            hashes[batch], starts[batch], lengths[batch], _VECTORIZED_BYTES // 8
        )
    for span in np.flatnonzero(lengths > _VECTORIZED_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
