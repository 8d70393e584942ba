"""Byte-level BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is recursively split in half, ignoring token boundaries, and the leaves are encoded in
parallel. Adjacent results are then merged bottom-up: a window around each boundary is re-encoded
and expanded until it matches the tokens on both sides. The ids are identical to those that the
`tokenizers` library produces for the whole text.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourloom.llm.arrays import bounded_slices, sizes_to_offsets
from hourloom.llm.tasks import (
    Columns,
    map_blocks,
    require,
    unique_column_name,
    text_bytes,
    with_computed_columns,
)
from hourloom.llm.words import NON_WHITESPACE
from hourloom.operators.joins import join_aggregate

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_OUTPUTS = {"ids": "array<int>", "packed": "binary", "decoded": "string"}
_IDS = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 16 * 2**20
_BYTES_PER_CALL = 2**13

# Splitting a text affects pre-tokenization for at most this many bytes, plus the length of a
# special token.
_SPLIT_CONTEXT_SIZE = 16


class Encoder:
    """Executor-side tokenizer wrapper. Token ids are int32 arrays."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_bytes = _token_bytes(self._tokenizer)
        self._spellings = pa.array(vocab_bytes, pa.binary())
        self._lengths = np.array([len(token) for token in vocab_bytes])
        self._starts_character = np.array(
            [not b"\x80" <= token < b"\xc0" for token in vocab_bytes]
        )
        special_token_lengths = self._lengths[
            list(self._tokenizer.get_added_tokens_decoder())
        ]
        self._margin = _SPLIT_CONTEXT_SIZE + int(special_token_lengths.max(initial=0))
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], _IDS)

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text in one tokenizer call."""
        return self._encode_apart([text])

    def encode_block(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode a batch of texts, storing each distinct piece's ids in a size-bounded cache."""
        while self._pieces.nbytes + self._piece_ids.nbytes > _MAX_CACHE_BYTES:
            first_half = slice(len(self._pieces) // 2)
            self._pieces, self._piece_ids = (
                self._pieces[first_half],
                self._piece_ids[first_half],
            )
        pieces, text_offsets = _split_on_whitespace(
            [t.decode(errors="replace").encode() for t in texts]
        )
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        new_piece_ids = self._encode_pieces(dict_encoded.dictionary[n_cached:])
        self._piece_ids = pa.concat_arrays([self._piece_ids, *new_piece_ids])
        self._pieces = dict_encoded.dictionary
        ids = self._piece_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_pieces(self, pieces: pa.Array) -> Iterator[pa.ListArray]:
        sizes = pc.binary_length(pieces).to_numpy()
        for chunk in bounded_slices(sizes, _BYTES_PER_CALL):
            ids = self._encode_apart(
                pieces[chunk].cast(pa.string()).to_numpy(False).tolist()
            )
            offsets = np.searchsorted(
                sizes_to_offsets(self._lengths[ids]), sizes_to_offsets(sizes[chunk])
            )
            yield pa.ListArray.from_arrays(offsets, ids)

    def _encode_apart(self, texts: list[str]) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        values = ids.values
        in_vocab = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_vocab, values, None)).fill_null(b"")
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the ids of consecutive parts into the encoding of the full text."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self._join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode around the boundary and splice the result in at a matching token on each side.

        A token sequence is the correct encoding of its text if every adjacent pair is. Each pair in
        the result comes from `left`, `right` or the re-encoded window, away from its split points.
        """
        ids = np.concatenate([left, right])
        radius = self._margin + 1
        while True:
            start = max(len(left) - 2 * radius, 0)
            end = min(len(left) + 2 * radius, len(ids))
            while start > 0 and not self._starts_character[ids[start]]:
                start -= 1
            while end < len(ids) and not self._starts_character[ids[end]]:
                end += 1
            old_ids = ids[start:end]
            new_ids = self.encode(
                b"".join(self._spellings.take(old_ids).to_pylist()).decode()
            )
            head_end = len(left) - radius
            tail_start = len(left) + radius
            new_start = (
                self._same_token(old_ids, head_end - start, new_ids) if start > 0 else 0
            )
            new_end = (
                self._same_token(old_ids, tail_start - start, new_ids)
                if end < len(ids)
                else len(new_ids)
            )
            if new_start is not None and new_end is not None:
                head = ids[:head_end] if start > 0 else ids[:0]
                tail = ids[tail_start:] if end < len(ids) else ids[:0]
                return np.concatenate([head, new_ids[new_start:new_end], tail])
            radius *= 2

    def _same_token(
        self, old_ids: np.ndarray, index: int, new_ids: np.ndarray
    ) -> int | None:
        """Return the index in `new_ids` with the same byte span as `old_ids[index]`, or None."""
        offset = self._lengths[old_ids[:index]].sum()
        new_offsets = sizes_to_offsets(self._lengths[new_ids])
        position = int(np.searchsorted(new_offsets, offset))
        return (
            position
            if new_offsets[position] == offset and new_ids[position] == old_ids[index]
            else None
        )


def _split_on_whitespace(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins. Return the pieces and each text's offset into them.

    No token spans these boundaries. A character with UTF-8 lead byte C2 or E1 to E3 may itself be
    whitespace, so the text is not split after it.
    """
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    codes = np.frombuffer(data, np.uint8)
    non_space = np.frombuffer(data.translate(NON_WHITESPACE), bool)
    ends = np.flatnonzero(non_space[:-1] & ~non_space[1:]) + 1
    is_safe_split = (codes[ends - 2] != 0xC2) & ~np.isin(
        codes[ends - 3], (0xE1, 0xE2, 0xE3)
    )
    piece_offsets = np.sort(
        np.concatenate([ends[is_safe_split], text_offsets]), kind="stable"
    )
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, piece_offsets.searchsorted(text_offsets)


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    The vocabulary maps visible Latin-1 bytes to themselves, and the remaining bytes, in order, to
    code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    added_tokens = tokenizer.get_added_tokens_decoder()
    bytes_by_id = {
        token_id: token.content.encode() for token_id, token in added_tokens.items()
    }
    for token, token_id in tokenizer.get_vocab().items():
        if token_id not in added_tokens:
            bytes_by_id[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate and broadcast a tokenizer file. Its size is proportional to the vocabulary."""
    if path is None:
        require(
            "TOKENIZER_DIR" in os.environ,
            "Give a tokenizer's path or set TOKENIZER_DIR",
        )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    require(
        config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and not config["model"].get("ignore_merges")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
        "The tokenizer must be plain byte-level BPE that leaves the text as it is",
    )
    return spark.sparkContext.broadcast(definition)


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    outputs: Sequence[str] = ("ids",),
    leaf_bytes: int = 2**15,
) -> DataFrame:
    """Tokenize `text`, without added special tokens, truncation or padding. `outputs` are any of:

    - `ids`: the token ids as an array
    - `packed`: the ids as little-endian uint32 bytes, suitable for memory mapping
    - `decoded`: the ids decoded back to text, for a round-trip check without a second pass

    Texts larger than `leaf_bytes` are deduplicated and split across tasks. Null and empty texts
    produce no tokens. All rows are preserved, and input columns with the same name as an output
    are overwritten. The default tokenizer is `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.
    """
    require(leaf_bytes >= 4, "A leaf must have room for one character")
    require(
        set() < set(outputs) <= set(_OUTPUTS),
        f"outputs must be among {', '.join(_OUTPUTS)}",
    )
    definition = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def build_outputs(ids: pa.ListArray) -> Columns:
        converters = {
            "packed": _pack_ids,
            "decoded": _get_encoder(definition.value).decode,
        }
        return {
            name: converters[name](ids) if name in converters else ids
            for name in outputs
        }

    def encode(batch: pa.RecordBatch) -> Columns:
        return build_outputs(
            _get_encoder(definition.value).encode_block(batch["text"].to_pylist())
        )

    def merge_leaves(batch: pa.RecordBatch) -> Columns:
        rows = batch["leaves"].to_pylist()
        leaf_ids = ([np.frombuffer(leaf, "<i4") for leaf in leaves] for leaves in rows)
        return build_outputs(
            pa.array(map(_get_encoder(definition.value).concatenate, leaf_ids), _IDS)
        )

    docs, join_key = docs.drop(*outputs), unique_column_name(docs, "digest")
    schema = ", ".join(f"{name} {_OUTPUTS[name]}" for name in outputs)
    is_long = F.length(text_bytes()) > leaf_bytes
    short_df = with_computed_columns(
        docs.filter(~is_long), encode, schema, text_bytes()
    )
    long_df = docs.filter(is_long).withColumn(join_key, F.sha2(text_bytes(), 256))
    leaves_df = _encode_leaves(
        long_df.select(join_key, text_bytes()), definition, leaf_bytes
    )
    merged_df = with_computed_columns(
        leaves_df.toDF(join_key, "leaves"), merge_leaves, schema, F.col("leaves")
    )
    return short_df.union(
        join_aggregate(long_df, merged_df.drop("leaves"), [join_key]).drop(join_key)
    )


def _encode_leaves(
    texts: DataFrame, definition: Broadcast, leaf_bytes: int
) -> DataFrame:
    """Encode (digest, text) rows, returning the packed ids of each leaf per distinct digest."""

    def split_texts(batch: pa.RecordBatch) -> Iterator[Columns]:
        for digest, text in zip(*(column.to_pylist() for column in batch.columns)):
            leaves = list(_split_into_leaves(text.decode(errors="replace"), leaf_bytes))
            yield {
                "digest": [digest] * len(leaves),
                "leaf": range(len(leaves)),
                "text": leaves,
            }

    def encode(batch: pa.RecordBatch) -> Columns:
        return {
            "ids": _pack_ids(
                _get_encoder(definition.value).encode_block(batch["text"].to_pylist())
            )
        }

    leaves_df = map_blocks(
        texts, split_texts, "digest string, leaf int, text binary"
    ).distinct()
    return (
        with_computed_columns(leaves_df, encode, "ids binary", F.col("text"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"])
    )


def _pack_ids(ids: pa.ListArray) -> list[bytes]:
    values = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_pylist()
    return [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


def _split_into_leaves(text: str, max_bytes: int) -> Iterator[bytes]:
    if len(text) <= max_bytes and len(data := text.encode()) <= max_bytes:
        yield data
    else:
        yield from _split_into_leaves(text[: len(text) // 2], max_bytes)
        yield from _split_into_leaves(text[len(text) // 2 :], max_bytes)


def decode_ids(encoded_docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode the `ids` column, including special tokens, adding or overwriting `decoded`.

    Null and out-of-vocabulary ids are skipped, a null list decodes to an empty string, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_tokenizer(encoded_docs.sparkSession, tokenizer_path)
    return with_computed_columns(
        encoded_docs,
        lambda batch: {"decoded": _get_encoder(definition.value).decode(batch["ids"])},
        "decoded string",
        F.col("ids"),
    )
