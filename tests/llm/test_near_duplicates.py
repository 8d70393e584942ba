"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hourloom.llm import near_duplicates
from hourloom.llm.minhash import MinHashScheme
from hourloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

SCHEME = MinHashScheme(threshold=0.85)


def reference_clusters(rows):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
            - {()}
        )
    groups = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 85 * len(left | right):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            i for (i, _), other in zip(rows, groups) if other == group and i is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_groups_match_all_pairs_comparison(spark, either_plan, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 8000)
    base_text = generate_text(0, 150)
    variants = [apply_random_edits(base_text, i, i % 5) for i in range(120)]
    # Each of these is a near-duplicate of one heavily edited variant and of no other text.
    outlier_variants = [
        apply_random_edits(text, 500 + i, 1) for i, text in enumerate(variants[4::5])
    ]
    chain = [make_numbered_words(1000 + 5 * i, 1100 + 5 * i) for i in range(20)]
    at_threshold = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(200, 304),
        make_numbered_words(200, 288),
    ]
    short_texts = [
        "Few  words",
        "few\nwords",
        "few words more",
        "ÄÖ",
        "äö",
        "a text without an id",
    ]
    long_texts = [
        generate_text(1, 20_000),
        apply_random_edits(generate_text(1, 20_000), 1, 20),
    ]
    texts = [
        *variants,
        *outlier_variants,
        *chain,
        *at_threshold,
        *short_texts,
        *long_texts,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "node", "buckets"
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs, SCHEME)
    ) == collect_sorted_rows(reference_clusters(rows))


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    row_counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    rows = [(i, f"{make_numbered_words(0, 100)} end{i % 1500}") for i in range(3000)]
    groups = find_near_duplicate_groups(make_documents_df(spark, rows), SCHEME)
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [(0, 3000)]
    assert row_counts[0] < 5 * 1500 and row_counts[1] == 0


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(200_000) + 0.5) / 200_000
    density = similarity**50 * (1 - similarity) ** 14
    expected = density[similarity >= 0.85].sum() / density.sum()
    assert SCHEME.posterior(64)[50] == pytest.approx(expected, rel=1e-4)


def test_bayesian_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    for start in range(0, 100_000, 500):
        texts = [
            make_numbered_words(start, start + size + 4).encode()
            for size in (200, 170, 120)
        ]
        signature, *candidates = map(SCHEME.signature, SCHEME.shingle_sets(texts))
        assert SCHEME.survivors(
            signature, np.array(candidates), np.arange(2)
        ).tolist() == [0]


def test_keeps_exactly_one_row_per_group(spark, either_plan):
    text = make_numbered_words(0, 100)
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (None, text),
        (3, f"{text} more"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "fate")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(*row, "theirs") for row in {(2, text), *EDGE_CASE_ROWS}]
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "fate")
    ) == collect_sorted_rows(expected)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(make_documents_df(spark, []))
        .select("component_id")
        .isEmpty()
    )
