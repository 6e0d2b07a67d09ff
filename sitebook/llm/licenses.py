"""Detect license texts and notices in documents.

Templates and documents are normalized to letters and digits and fingerprinted by winnowing
(Schleimer, Wilkerson and Aiken, 2003). An inverted index of the templates' fingerprints turns each
hit into a vote for a template at some offset. For offsets with enough votes, a banded alignment of
the template and document words gives the coverage and span of the match.

The index depends only on the templates and is shipped in the UDF closure, so no shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sitebook.llm.blocks import (
    as_strings,
    map_characters,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from sitebook.llm.expressions import null_to_empty
from sitebook.llm.license_texts import Template, standard_templates

MIN_COVERAGE = 0.7

# One fingerprint per window of hashed 8-grams, so any common 11-character substring is detected.
_NGRAM_SIZE = 8
_WINNOWING_WINDOW = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SLOTS = 2**20

# Minimum fraction of a template's fingerprints that a candidate must match.
_MIN_VOTE_SHARE = 0.3

# A match may drift from its offset by one word per this many template words.
_WORDS_PER_DRIFT = 8

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_BLOCK_BYTES = 256 * 1024


class Match(NamedTuple):
    start: int
    end: int
    license: str
    coverage: float
    score: int


def find_licenses(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Scan each text in full and return an array of license matches, ordered by position.

    Each match has a ``start`` and an exclusive ``end`` in code points, the ``license``, its
    ``coverage`` (the fraction of template words matched) and the alignment ``score``. Case,
    punctuation and line breaks are ignored. Overlapping matches are resolved by highest score,
    then highest coverage, then license name. Null or empty text has no matches. The result does
    not depend on any other row or column.
    """
    index = TemplateIndex(standard_templates() if templates is None else templates)
    field_types = (pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.int32())
    result_type = pa.list_(pa.struct(zip(Match._fields, field_types)))

    @arrow_udf(
        "array<struct<start int, end int, license string, coverage double, score int>>"
    )
    def scan_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pa.array(
                index.scan(list(as_strings(texts)), min_coverage), result_type
            )

    return scan_licenses(null_to_empty(text))


class _TokenizedTexts:
    """The words of a batch of texts, concatenated into a buffer with one byte per character."""

    def __init__(self, texts: list[str]):
        symbols, self.text_starts = map_characters(texts, _encode_character, np.uint8)
        is_in_word = symbols != 0
        boundaries = np.flatnonzero(is_in_word[1:] != is_in_word[:-1])
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_of_text = np.searchsorted(self.starts, self.text_starts)
        self._letters = symbols[is_in_word].tobytes()
        self._offsets = lengths_to_offsets(self.ends - self.starts)

    def between(self, start: int, end: int) -> list[bytes]:
        offsets = self._offsets[start : end + 1].tolist()
        return [self._letters[a:b] for a, b in zip(offsets, offsets[1:])]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes that are the minimum of at least one window, and their positions."""
        num_ngrams = max(len(self._letters) - _NGRAM_SIZE + 1, 0)
        ngrams = np.ndarray(num_ngrams, "<u8", self._letters, strides=1)
        hashes = (ngrams * _HASH_MULTIPLIER >> 32).astype(np.uint32)
        num_windows = max(num_ngrams - _WINNOWING_WINDOW + 1, 0)
        minima = np.minimum.reduce(
            [hashes[shift : shift + num_windows] for shift in range(_WINNOWING_WINDOW)]
        )
        is_selected = np.zeros(num_ngrams, bool)
        for shift in range(_WINNOWING_WINDOW):
            is_selected[shift : shift + num_windows] |= (
                hashes[shift : shift + num_windows] == minima
            )
        positions = np.flatnonzero(is_selected)
        return hashes[positions], positions


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template]):
        self._licenses = [template.license for template in templates]
        self._words, self._required, postings = [], [], []
        for template_id, template in enumerate(templates):
            words = _TokenizedTexts([template.text])
            hashes, positions = words.fingerprints()
            if not len(hashes):
                raise ValueError(
                    f"the template {template.text!r} is too short to be found"
                )
            bracket_spans = (
                match.span() for match in re.finditer(r"\[[^]]*]", template.text)
            )
            required = (
                range(*np.searchsorted(words.starts, span)) for span in bracket_spans
            )
            self._required.append(set().union(*required))
            self._words.append(words.between(0, len(words.starts)))
            postings += zip(
                hashes.tolist(),
                [template_id] * len(hashes),
                words.at(positions).tolist(),
            )
        self._hash, self._template, self._word = (
            np.array(sorted(postings), int).reshape(-1, 3).T
        )
        self._least_votes = _MIN_VOTE_SHARE * np.bincount(self._template)
        self._drift = np.array(
            [len(words) // _WORDS_PER_DRIFT + 1 for words in self._words], int
        )
        self._may_be_listed = np.zeros(_FILTER_SLOTS, bool)
        self._may_be_listed[self._hash % _FILTER_SLOTS] = True

    def scan(self, texts: list[str], min_coverage: float) -> list[list[Match]]:
        words = _TokenizedTexts(texts)
        matches = [set() for _ in texts]
        for text_id, template_id, stripe in self._candidates(words).tolist():
            match = self._aligned(words, text_id, template_id, stripe)
            if match and match.coverage >= min_coverage:
                matches[text_id].add(match)
        return [
            _select_non_overlapping(hits, len(text))
            for hits, text in zip(matches, texts)
        ]

    def _aligned(
        self, words: _TokenizedTexts, text_id: int, template_id: int, stripe: int
    ) -> Match | None:
        """Align a template around a stripe and return the match if it has all required words."""
        template_words = self._words[template_id]
        drift = int(self._drift[template_id])
        min_offset = (stripe - 1) * drift
        max_offset = (stripe + 3) * drift - 1
        first = max(min_offset, int(words.first_of_text[text_id]))
        last = min(max_offset + len(template_words), words.first_of_text[text_id + 1])
        score, pairs = align(
            template_words,
            words.between(first, last),
            min_offset - first,
            max_offset - first,
        )
        if not (pairs and self._required[template_id] <= pairs.keys()):
            return None
        start = int(
            words.starts[first + min(pairs.values())] - words.text_starts[text_id]
        )
        end = int(words.ends[first + max(pairs.values())] - words.text_starts[text_id])
        return Match(
            start,
            end,
            self._licenses[template_id],
            len(pairs) / len(template_words),
            score,
        )

    def _candidates(self, words: _TokenizedTexts) -> np.ndarray:
        """Return the (text, template, stripe) rows that have enough votes.

        A stripe is a bucket of offsets: stripe s covers ``s * drift`` up to ``(s + 2) * drift``.
        """
        hashes, positions = words.fingerprints()
        passes_filter = self._may_be_listed[hashes & (_FILTER_SLOTS - 1)]
        hashes = hashes[passes_filter]
        positions = positions[passes_filter]
        starts = np.searchsorted(self._hash, hashes)
        counts = np.searchsorted(self._hash, hashes, "right") - starts
        postings = concat_ranges(starts, counts)
        word_indices = np.repeat(words.at(positions), counts)

        template_ids = self._template[postings]
        text_ids = np.searchsorted(words.first_of_text, word_indices, "right") - 1
        stripes = (word_indices - self._word[postings]) // self._drift[template_ids]
        votes = pa.concat_tables(
            pa.table(
                {
                    "text": text_ids,
                    "template": template_ids,
                    "stripe": stripe,
                    "posting": postings,
                }
            )
            for stripe in (stripes, stripes - 1)
        )
        keys = ["text", "template", "stripe"]
        vote_counts = votes.group_by(keys, use_threads=False).aggregate(
            [("posting", "count_distinct")]
        )
        candidates = np.column_stack([vote_counts[key] for key in keys])
        has_min_votes = (
            vote_counts["posting_count_distinct"].to_numpy()
            >= self._least_votes[candidates[:, 1]]
        )
        return candidates[has_min_votes]


def align(
    template: Sequence, text: Sequence, min_offset: int, max_offset: int
) -> tuple[int, dict]:
    """Find the best local alignment using banded Smith-Waterman.

    The band limits text position minus template position to ``[min_offset, max_offset]``.
    Returns the score and a mapping from each matched template position to its text position.
    """
    # Each cell holds a score and a linked list of matches; rows are keyed by text position.
    best = empty = (0, None)
    prev_row = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(text))):
            score, path = prev_row.get(j - 1, empty)
            if word == text[j]:
                cell = (score + _MATCH, (i, j, path))
            else:
                cell = (score + _MISMATCH, path)
            for score, path in (prev_row.get(j, empty), row.get(j - 1, empty)):
                if score + _GAP > cell[0]:
                    cell = (score + _GAP, path)
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row

    pairs, path = {}, best[1]
    while path:
        i, pairs[i], path = path
    return best[0], pairs


def _select_non_overlapping(matches: set[Match], text_length: int) -> list[Match]:
    is_covered = np.zeros(text_length, bool)
    selected = []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, m.license, m)):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected)


def _encode_character(character: str) -> int:
    """Lowercase a character and encode it as a byte: 0 for separators, 128-255 for non-ASCII."""
    code_point = ord(character.lower()[0]) if character.isalnum() else 0
    return code_point if code_point < 128 else 128 + code_point % 128
