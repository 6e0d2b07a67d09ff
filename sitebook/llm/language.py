"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters within words, including
word boundaries. Each document is assigned the language with the smallest out-of-place distance
(Cavnar and Trenkle, "N-gram-based text categorization", 1994).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from sitebook.llm.blocks import (
    as_strings,
    map_characters,
    concat_ranges,
    iter_text_blocks,
)
from sitebook.llm.expressions import null_to_empty
from sitebook.operators.rows import first_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 1000

# All profiles are serialized with every task. Exceeding this limit raises instead of truncating.
_MAX_PROFILE_ROWS = 2_000_000

_BLOCK_BYTES = 1024 * 1024
_WORD_BOUNDARY = ord(" ")
_CODE_POINT_BITS = 21


def learn_profiles(
    documents: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    size: int = PROFILE_SIZE,
) -> DataFrame:
    """Return the ``size`` most frequent n-grams per ``lang``, with ``count`` and 1-based ``rank``.

    ``gram`` packs up to three 21-bit code points, and ties are broken by the smaller value.
    Every labelled row is counted in full, including duplicates.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = as_strings(batch["lang"])
            for block in iter_text_blocks([batch["text"]], _BLOCK_BYTES):
                texts_by_language = defaultdict(list)
                for doc_text, language in zip(as_strings(block), languages):
                    texts_by_language[language].append(doc_text)
                for language, texts in texts_by_language.items():
                    ngrams, counts = _count_ngrams(
                        map_characters(texts, _letter_or_boundary, np.int64)[0]
                    )
                    labels = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"lang": labels, "gram": ngrams, "count": counts}
                    )

    labelled = documents.select(
        col(lang_col).cast("string").alias("lang"),
        null_to_empty(text_col).alias("text"),
    ).dropna(subset="lang")
    partial_counts = labelled.mapInArrow(
        count_per_block, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return first_per_group(counts, ["lang"], [desc("count"), "gram"], size, "rank")


def detect_language(text: Column | str, profiles: DataFrame) -> Column:
    """Predict the language of each full text, returning ``lang`` and a ``score`` from 0 to 1.

    The score is one minus the normalized out-of-place distance. Ties are broken by language name
    in code point order. The result is ``und`` with score 0 if the text is null or has no letters,
    or if there are no profiles. Predictions do not depend on other rows or columns.
    """
    entries = (
        profiles.select("lang", "gram", "rank").limit(_MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(entries) > _MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have more than {_MAX_PROFILE_ROWS} n-grams in all"
        )
    profile_index = _ProfileIndex(entries.sort_by("gram"))

    @arrow_udf("lang string, score double")
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            texts = list(as_strings(block))
            code_points, offsets = map_characters(texts, _letter_or_boundary, np.int64)
            predictions = [
                (
                    profile_index.nearest(code_points[start : end + 1])
                    if profile_index.languages and any(map(str.isalpha, doc_text))
                    else (UNDETERMINED, 0.0)
                )
                for doc_text, start, end in zip(texts, offsets, offsets[1:])
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

    return nearest_language(null_to_empty(text))


class _ProfileIndex:
    """Inverted index from each n-gram to its entries in the language profiles."""

    def __init__(self, entries: pa.Table):
        labels, self._language = np.unique(
            entries["lang"].to_numpy(), return_inverse=True
        )
        self.languages = labels.tolist()
        self._rank = entries["rank"].to_numpy() - 1
        self._size = int(self._rank.max(initial=0)) + 1
        ngrams = np.append(entries["gram"].to_numpy(), np.iinfo(np.int64).max)
        self._grams, self._first, self._entries = np.unique(
            ngrams, return_index=True, return_counts=True
        )

    def nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(code_points)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        positions = np.searchsorted(self._grams, profile)
        doc_ranks = np.flatnonzero(self._grams[positions] == profile)
        starts = self._first[positions[doc_ranks]]
        lengths = self._entries[positions[doc_ranks]]
        entries = concat_ranges(starts, lengths)

        # An n-gram missing from a language's profile incurs the maximum penalty: the profile size.
        rank_distances = np.abs(self._rank[entries] - np.repeat(doc_ranks, lengths))
        scores = np.bincount(
            self._language[entries], self._size - rank_distances, len(self.languages)
        )
        best_index = scores.argmax()
        return self.languages[best_index], scores[best_index] / (
            self._size * len(profile)
        )


def _letter_or_boundary(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_word_char else _WORD_BOUNDARY


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams and their counts. The input must start and end with a word boundary."""
    positions = np.flatnonzero(code_points != _WORD_BOUNDARY)
    before = code_points[positions - 1]
    letter = code_points[positions]
    after = code_points[positions + 1]
    bigrams = before << _CODE_POINT_BITS | letter
    word_ends = letter[after == _WORD_BOUNDARY] << _CODE_POINT_BITS | _WORD_BOUNDARY
    ngrams = np.concatenate(
        (letter, bigrams, word_ends, bigrams << _CODE_POINT_BITS | after)
    )
    return np.unique(ngrams, return_counts=True)
