"""Computes each text's set of word shingles as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sitebook.llm.blocks import (
    lengths_to_offsets,
    run_starts,
    splitmix64,
    iter_text_blocks,
)
from sitebook.llm.expressions import null_to_empty

_BLOCK_BYTES = 2 * 1024 * 1024


def shingle_set(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return the distinct ``width``-word shingles, ASCII-lowercased, as an array of hashes.

    A shorter text yields one shingle, and a text without words yields none. A ``sample_fraction``
    below 1 keeps only the shingles in that fraction of the hash space, consistently across texts.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            sets = [
                hashes[hashes <= max_hash]
                for hashes in _sorted_shingle_sets(texts, width)
            ]
            offsets = lengths_to_offsets([len(hashes) for hashes in sets])
            yield pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    return compute_shingles(null_to_empty(text))


def shingle_summary(text: Column | str, width: int) -> Column:
    """Return the ``size`` of a text's shingle set and a 128-bit ``digest`` shared by equal sets."""

    @arrow_udf("size long, digest binary")
    def summarize_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            rows = [
                (len(hashes), xxhash.xxh3_128_digest(hashes))
                for hashes in _sorted_shingle_sets(texts, width)
            ]
            yield pa.array(rows, pa.struct({"size": pa.int64(), "digest": pa.binary()}))

    return summarize_shingles(null_to_empty(text))


def _sorted_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    word_hashes, offsets = _hash_words(texts)
    # ngram_hashes[n - 1][i] is the hash of the n-gram starting at word i.
    ngram_hashes = [word_hashes]
    for shift in range(1, width):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
    for start, end in zip(offsets, offsets[1:]):
        length = max(min(width, end - start), 1)
        sorted_hashes = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        yield sorted_hashes[run_starts(sorted_hashes)]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of word hashes and the offsets that delimit each text's words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.values.cast(pa.large_binary())
    nonempty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    offsets = np.searchsorted(nonempty_indices, token_lists.offsets.to_numpy())
    return hashes[encoded.indices.to_numpy()[nonempty_indices]], offsets.tolist()
