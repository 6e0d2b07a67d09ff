"""Byte-level BPE encoding and decoding, with merges applied to deduplicated words.

Texts are encoded in blocks. Each task collects the distinct words in a block of its partition,
applies the vocabulary's merges to all of them at once (see ``merge_replay``), and assembles each
text from its words' tokens. There is no shuffle, so duplicates and frequent words cause no skew.
Pre-tokenization follows the GPT-2 family of vocabularies (see ``word_split``).
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sitebook.llm.blocks import as_strings, lengths_to_offsets, iter_text_blocks
from sitebook.llm.expressions import null_to_empty
from sitebook.llm.merge_replay import MergeTable, apply_merges
from sitebook.llm.word_split import split_words

# Bytes of text per merge pass. A pass needs about eight times this much memory.
BLOCK_BYTES = 8 * 1024 * 1024

# Pre-tokenization uses smaller blocks because it needs several bytes per character.
_SPLIT_BYTES = 256 * 1024

# Rows per batch when assembling or decoding token sequences.
_BATCH_ROWS = 128


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self.merges = MergeTable(ranks)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            map(tokens_by_id.get, range(self.merges.none)), pa.binary()
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file. The file only needs to exist on the driver."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    text: Column | str, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Encode each text as an array of token ids, without truncation.

    Special token strings are treated as ordinary text. Null or empty text yields no tokens, and
    identical texts get the same ids regardless of partitioning. No other column is read.
    """
    merges = vocabulary.merges

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_blocks(iter_text_blocks(batches, block_bytes), merges)

    return bpe_encode(null_to_empty(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or any id is null or unknown."""
    token_bytes = vocabulary.spellings

    @arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield _decode_sequences(batch[start : start + _BATCH_ROWS], token_bytes)

    return bpe_decode(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return token ``ids`` and ``decoded`` bytes using one Python worker per task instead of two."""

    @arrow_udf("ids array<int>, decoded binary")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_blocks(
            iter_text_blocks(batches, BLOCK_BYTES), vocabulary.merges
        ):
            decoded = _decode_sequences(ids, vocabulary.spellings)
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return bpe_round_trip(null_to_empty(text))


def _encode_blocks(
    blocks: Iterator[pa.Array], merges: MergeTable
) -> Iterator[pa.Array]:
    for texts in blocks:
        word_bytes, byte_offsets, word_indices, text_offsets = _distinct_words(texts)
        # Release unused Arrow buffers to free memory for the merge pass.
        pa.default_memory_pool().release_unused()
        tokens, token_offsets = apply_merges(merges, word_bytes, byte_offsets)
        word_tokens = pa.ListArray.from_arrays(token_offsets, tokens)
        for start in range(0, len(texts), _BATCH_ROWS):
            offsets = text_offsets[start : start + _BATCH_ROWS + 1]
            batch_tokens = word_tokens.take(word_indices[offsets[0] : offsets[-1]])
            yield pa.ListArray.from_arrays(
                batch_tokens.offsets.take(offsets - offsets[0]), batch_tokens.values
            )


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct words' bytes and the texts' word indices, each with their offsets."""
    parts = [
        split_words(list(as_strings(part)))
        for part in iter_text_blocks([texts], _SPLIT_BYTES)
    ]
    dict_encoded = pa.concat_arrays([part.values for part in parts]).dictionary_encode()
    byte_offsets = lengths_to_offsets(
        pc.binary_length(dict_encoded.dictionary).to_numpy()
    )
    word_bytes = np.frombuffer(
        dict_encoded.dictionary.buffers()[2], np.uint8, byte_offsets[-1]
    )
    text_offsets = lengths_to_offsets(
        np.concatenate([part.value_lengths() for part in parts])
    )
    return word_bytes, byte_offsets, dict_encoded.indices.to_numpy(), text_offsets


def _decode_sequences(sequences: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = sequences.flatten()
    is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    pieces = token_bytes.take(pc.if_else(is_in_range, ids, None))
    offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=sequences.is_null()), b""
    )
