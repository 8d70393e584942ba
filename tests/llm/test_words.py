"""Tests for the array helpers against pure-Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hourloom.llm.arrays import (
    bounded_slices,
    argsort_hashes,
    factorize_hashes,
    reduce_windows,
)
from hourloom.llm.words import split_words

property_settings = settings(deadline=None, database=None)
texts_strategy = st.lists(
    st.text(st.sampled_from("aAb \n\x0b\x00é"), max_size=60).map(str.encode)
)
hashes = st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(np.uint64)


@property_settings
@given(texts_strategy)
def test_split_words_matches_python_split(texts):
    words = split_words(texts, lower=True)
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == [word for text in texts for word in text.lower().split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_every_byte_of_a_long_word_changes_its_hash():
    variants = [b"x" * i + b"y" + b"x" * (n - i) for n in range(70) for i in range(n)]
    assert len(set(split_words(variants).hashes)) == len(variants)


@property_settings
@given(hashes)
def test_hashes_are_stably_sorted_and_factorized(values):
    assert argsort_hashes(values).tolist() == np.argsort(values, kind="stable").tolist()
    uniques, codes = factorize_hashes(values)
    assert uniques.tolist() == sorted(set(values.tolist()))
    assert uniques[codes].tolist() == values.tolist()


@property_settings
@given(hashes, st.integers(1, 12))
def test_reduce_windows_matches_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert reduce_windows(values, width, np.minimum).tolist() == expected


@property_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_are_bounded_and_cover_all_input(sizes):
    batches = [sizes[batch_slice] for batch_slice in bounded_slices(sizes, 20)]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 20 for batch in batches)
