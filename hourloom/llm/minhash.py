"""Shingle sets, MinHash signatures and the sequential Bayesian test that runs inside tasks.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared in batches,
and a candidate pair is pruned once the posterior probability that it meets the similarity threshold
falls below the configured miss probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from hourloom.llm.arrays import (
    sizes_to_offsets,
    distinct_hashes,
    concat_ranges,
    window_hashes,
)
from hourloom.llm.tasks import require
from hourloom.llm.words import split_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashScheme:
    """What makes two texts near duplicates, and how surely they are found.

    Texts are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `threshold`. A pair exactly at the threshold shares no band with probability at most
    `miss_probability`, which is also the posterior bound for pruning; closer pairs are far safer.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_size: int = 64
    batches: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        require(0 < self.threshold <= 1, "threshold must be above 0 and at most 1")
        require(
            0 < self.miss_probability < 1, "miss_probability must be between 0 and 1"
        )
        sizes = (self.shingle_words, self.band_rows, self.batch_size, self.batches)
        require(min(sizes) >= 1, "Sizes must be at least 1")

    @cached_property
    def bands(self) -> int:
        """Minimum number of LSH bands needed to stay within `miss_probability`."""
        if self.threshold == 1:
            return 1
        log_band_miss_prob = math.log1p(-(self.threshold**self.band_rows))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_prob)

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs after each batch to avoid pruning."""
        hash_counts = range(
            self.batch_size, self.batch_size * self.batches + 1, self.batch_size
        )
        return [
            int(np.argmax(self.posterior(n) >= self.miss_probability))
            for n in hash_counts
        ]

    def posterior(self, n_hashes: int) -> np.ndarray:
        """Return P(similarity >= threshold) under a uniform prior, for 0 to `n_hashes` matches.

        The tail of Beta(m + 1, n - m + 1) equals the binomial CDF at m successes in n + 1 trials.
        """
        pmf = np.ones(1)
        for _ in range(n_hashes + 1):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return np.cumsum(pmf[:-1])

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random odd multipliers for the band hashes, the signature hashes and the band keys."""
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(2**32, size=self.bands * self.band_rows, dtype=np.uint32) | 1,
            rng.integers(2**32, size=self.batches * self.batch_size, dtype=np.uint32)
            | 1,
            rng.integers(2**64, size=(self.bands, self.band_rows), dtype=np.uint64) | 1,
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than `shingle_words` is padded to one shingle, unless it has no words.
        """
        words = split_words(texts, lower=True)
        width = self.shingle_words
        offsets = sizes_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
        shingles = window_hashes(padded, width)
        sizes = np.where(words.counts > 0, np.diff(offsets) - width + 1, 0)
        return [
            distinct_hashes(shingles[start : start + size])
            for start, size in zip(offsets, sizes)
        ]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the shingle set's LSH bucket key for each band."""
        multipliers, _, key_weights = self._multipliers
        minhashes = _minima(shingles, multipliers).reshape(key_weights.shape)
        return (minhashes * key_weights).sum(axis=1).view(np.int64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature used for pruning, with one byte per hash.

        These hashes are independent of the band hashes, so the test is unbiased. Truncated hashes
        collide with probability 1/256, which only makes pruning more conservative.
        """
        return (_minima(shingles, self._multipliers[1]) >> 1).astype(np.uint8)

    def survivors(
        self, query: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` (row indices in `signatures`) that pass the test against `query`."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch_slice = slice(batch * self.batch_size, (batch + 1) * self.batch_size)
            matches += (signatures[candidates, batch_slice] == query[batch_slice]).sum(
                axis=1
            )
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using integers to avoid rounding."""
        return (
            intersection_size * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash value for each permutation `x * multiplier` of the odd 32-bit integers."""
    values = shingles.astype(np.uint32) | 1
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            multipliers, values[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
    return minhashes
