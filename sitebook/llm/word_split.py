"""GPT-2-style pre-tokenization: splits texts into words whose boundaries BPE merges never cross.

The words are the matches of ``SPLIT_PATTERN``. A word boundary depends only on a few surrounding
characters, so all boundaries in a batch of texts are found with vectorized array comparisons.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitebook.llm.blocks import lengths_to_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Arrow treats these separators as whitespace, but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)


def split_words(texts: list[str]) -> pa.ListArray:
    """Split each text into UTF-8 encoded words. Concatenating them reproduces the text."""
    joined = "".join(texts)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_word_start = _word_start_mask(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_starts
    )
    word_starts = np.flatnonzero(is_word_start)

    data = joined.encode()
    is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    offsets = np.flatnonzero(is_char_start)[word_starts].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_starts, text_starts), words)


def _word_start_mask(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word, plus a true entry marking the end."""
    classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_starts] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in contraction:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_word_start[ends - len(contraction)], is_word_start[ends] = False, True
    return is_word_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    class_cache = _get_char_class_cache()
    uncached = np.unique(code_points[class_cache[code_points] == _UNSEEN])
    characters = pa.array(map(chr, uncached), pa.string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    is_letter, is_number, is_space = (
        np.asarray(predicate(characters)) for predicate in predicates
    )
    is_space &= ~np.isin(uncached, list(map(ord, _SEPARATORS)))
    class_cache[uncached] = np.select(
        [is_letter, is_number, is_space], [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return class_cache[code_points]


@cache
def _get_char_class_cache() -> np.ndarray:
    """Return the per-worker lookup table from code point to character class, populated lazily."""
    return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
