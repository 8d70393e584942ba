"""Test tree concatenation of BPE chunks against whole-text encoding with `tokenizers`."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourloom.errors import ConfigurationError
from hourloom.llm.bpe import DEFAULT_TOKENIZER, Encoder, decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Fragments that affect pre-tokenization: whitespace, contractions, full and partial special tokens.
FRAGMENTS = [
    *"aZ9.'é漢🙂 \n\t\x1c\x85\xa0\u180e\u2003\u200b\u3000",
    *(
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|end",
        "  ",
        "a" * 70,
        "=" * 200,
        " " * 90,
    ),
]
EDGE_CASE_TEXTS = [
    "a" * 3001,
    "-" * 20_001,
    " " * 700 + "x",
    "漢字🙂" * 300,
    "1234567890" * 150,
    "it's <|endoftext|>  we'll\n\n" * 60,
    generate_text(1, 600).replace(" ", ""),
    generate_text(2, 20_000),
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1),
    st.integers(1, 40),
    st.integers(5, 400),
)
def test_concatenated_chunks_match_whole_text_encoding(
    library, encoder, fragments, repeats, chunk_size
):
    text = "".join(fragments) * repeats
    chunks = [
        text[pos : pos + chunk_size].encode() for pos in range(0, len(text), chunk_size)
    ]
    encoded_chunks = [ids.values.to_numpy() for ids in encoder.encode_block(chunks)]
    assert encoder.concatenate(encoded_chunks).tolist() == library.encode(text).ids


@pytest.mark.parametrize("leaf_bytes", [150, 2**15])
def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, library, leaf_bytes
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, EDGE_CASE_TEXTS[7]),
        (None, EDGE_CASE_TEXTS[7]),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "decoded", "leaf"
    )
    result = decode_ids(encode_texts(docs, leaf_bytes=leaf_bytes))
    expected = [
        (i, library.encode(text or "").ids, text or "", "theirs") for i, text in rows
    ]
    assert collect_sorted_rows(
        result.select("doc_id", "ids", "decoded", "digest")
    ) == collect_sorted_rows(expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    id_lists = [list(range(start, 50_257, 50)) for start in range(50)] + [
        [160],
        [64, 99_999, 65],
        [],
    ]
    rows = [*enumerate(id_lists), (100, None), (101, [64, None, -1, 65])]
    decoded = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    expected = [
        (i, library.decode(ids, skip_special_tokens=False))
        for i, ids in enumerate(id_lists)
    ]
    assert collect_sorted_rows(decoded.drop("ids")) == collect_sorted_rows(
        [*expected, (100, ""), (101, "ab")]
    )


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    empty_df = make_documents_df(spark, [])
    assert decode_ids(encode_texts(empty_df)).select("decoded").isEmpty()
    with pytest.raises(ConfigurationError, match="byte-level"):
        encode_texts(
            empty_df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
