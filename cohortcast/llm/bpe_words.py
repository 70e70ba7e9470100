r"""Pre-tokenizer for byte-level BPE: splits texts into words, which merges never cross.

The words are the matches of the split pattern that these vocabularies are trained with,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are found by comparing the classes of adjacent characters, vectorised across many texts.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Regex, normalizers

from cohortcast.llm.text import (
    N_CODE_POINTS,
    all_characters,
    code_points,
    concat_ranges,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def build_char_class_table() -> np.ndarray:
    """Map every code point to its character class, using the ``tokenizers`` Unicode version."""
    class_table = np.full(N_CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        class_table[code_points(class_filter.normalize_str(all_characters()))] = (
            char_class
        )
    return class_table


def word_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    spans: np.ndarray,
    class_table: np.ndarray,
) -> np.ndarray:
    """Return the start byte offset of each word in the texts, plus the final end offset.

    ``spans`` holds the start and end of ranges that are kept as single words regardless of content.
    The text on either side of a span is split independently.
    """
    characters = code_points(str(data.data, "utf-8"))
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    spans = np.searchsorted(byte_offsets, spans)
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[spans] = True

    char_classes = class_table.take(characters)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, prefix the next word.
    is_space = char_classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_word_start[:-2] |= is_last_space
    is_word_start[1:-1] &= ~(is_last_space & (characters[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (characters == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[characters[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_word_start[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    return byte_offsets[is_word_start]
