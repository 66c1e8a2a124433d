r"""Vectorized pre-tokenization for byte-level BPE.

The *pre-tokens* are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A pre-token boundary depends on at most ``CONTEXT_CHARS`` characters on either side. All boundaries
can therefore be found with array comparisons, and a scan from an arbitrary offset quickly
resynchronizes with a scan from the start of the text.
"""

import sys

import numpy as np
import tiktoken

CONTEXT_CHARS = 4
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes() -> np.ndarray:
    """Return the character class of every code point, according to tiktoken's Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), np.s_[0xD800:0xE000])
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        encoding = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[to_code_points(bytes(encoding.encode_ordinary(all_chars)))] = char_class
    return classes


def to_code_points(utf8: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def pretoken_starts(
    chars: np.ndarray, text_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the pre-token start offsets for the texts concatenated in ``chars``."""
    char_classes = class_lookup[chars]
    is_space = char_classes == SPACE
    is_text_start = np.zeros(len(chars) + 1, bool)
    is_text_start[text_offsets] = True
    starts = is_text_start.copy()
    # A run of one character class forms a pre-token, including one optional leading space.
    starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (chars[:-1] != ord(" "))
    # The last character of a whitespace run starts a new pre-token, unless it ends the text.
    starts[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    apostrophes = np.flatnonzero((chars == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return np.flatnonzero(starts[:-1])
