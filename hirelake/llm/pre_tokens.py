"""Pre-tokenization for byte-level vocabularies."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from hirelake.llm.batches import lengths_to_offsets, to_python_list

# Pre-tokenization pattern used by GPT-2 and related vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Suffixes that the pattern matches together with a leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SYMBOL, _LETTER, _NUMBER, _WHITE = range(4)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of `pattern` in each text. `texts` must not contain nulls.

    Whether a `SPLIT_PATTERN` match starts at a character depends only on neighbouring characters,
    so that pattern uses a vectorized path that avoids creating a Python string per match.
    """
    strings = to_python_list(texts)
    if pattern != SPLIT_PATTERN:
        return pa.array(
            [regex.findall(pattern, text) for text in strings], pa.list_(pa.string())
        )

    joined = "".join(strings)
    text_offsets = lengths_to_offsets(map(len, strings))
    starts = _find_match_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = joined.encode() + b"\0"
    character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
    byte_offsets = pa.py_buffer(character_starts[starts].astype(np.int32))
    matches = pa.StringArray.from_buffers(
        len(starts) - 1, byte_offsets, pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), matches)


def _find_match_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each match, followed by the end index of the last one.

    `code_points` holds the concatenated texts, and `text_offsets` marks their boundaries.
    """
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    char_classes = _build_character_classes()[code_points]
    is_whitespace = char_classes == _WHITE

    # Each run of one character class is a match. The last whitespace character before another class
    # is its own match, unless it is a plain space, which starts the next match instead.
    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, 1):
            candidates = candidates[~is_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_start[candidates + 1], is_start[candidates + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, as defined by `SPLIT_PATTERN`."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _SYMBOL, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _WHITE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
