"""Character, word and line statistics for each text in a block."""

import string
from collections.abc import Sequence

import numpy as np

from hourloom.llm.arrays import GOLDEN_RATIO_64, factorize_hashes, window_hashes
from hourloom.llm.words import TokenizedTexts, split_words

# Byte values in each character class. Multi-byte characters are counted by their UTF-8 lead byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
    "n_beyond_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()]
)

_REPEAT_WIDTH = 3
_SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Return a mapping from statistic name to an integer array with one value per text.

    Includes character class counts, `n_words`, `n_short_words`, `n_single_words` (words occurring
    once in the text), `n_repeat_words` (words covered by a trigram repeated within the text),
    `n_lines` (non-blank lines) and `n_dup_lines` (non-blank lines that duplicate an earlier line).
    """
    words = split_words(texts)
    class_counts = np.zeros((len(_BYTE_CLASSES), len(texts)), np.int64)
    n_lines, n_distinct_lines = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts):
        class_counts[:, i] = _BYTE_CLASS_MASKS @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        n_lines[i], n_distinct_lines[i] = len(lines), len(set(lines))
    return {
        **dict(zip(_BYTE_CLASSES, class_counts)),
        "n_words": words.counts,
        "n_short_words": words.totals(words.ends - words.starts <= _SHORT_WORD_BYTES),
        "n_single_words": words.counts - words.totals(_repeated_window_mask(words, 1)),
        "n_repeat_words": words.totals(_repeated_window_mask(words, _REPEAT_WIDTH)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }


def _repeated_window_mask(words: TokenizedTexts, width: int) -> np.ndarray:
    starts = words.window_starts(width)
    text_salt = words.owners[starts].view(np.uint64) * GOLDEN_RATIO_64
    _, key_indices = factorize_hashes(
        window_hashes(words.hashes, width)[starts] + text_salt
    )
    repeat_starts = starts[np.bincount(key_indices)[key_indices] > 1]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(width):
        mask[repeat_starts + offset] = True
    return mask
