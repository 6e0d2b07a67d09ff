"""Executor-side helpers for processing texts in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each row's text size so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.Array]:
    """Rebatch texts into blocks of about ``block_bytes`` bytes without splitting any text."""
    parts, remaining_bytes = [], block_bytes
    for texts in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(texts):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(texts),
            )
            parts.append(texts[start:end])
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_arrays(parts)
                parts, remaining_bytes = [], block_bytes
    if parts:
        yield pa.concat_arrays(parts)
    # The Python worker outlives the task and would otherwise retain Arrow buffers while idle.
    pa.default_memory_pool().release_unused()


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )


def map_characters(
    texts: list[str], map_fn: Callable[[str], int], dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``map_fn`` to each character, with newlines added before, between and after the texts.

    Returns the mapped values and the offsets of the added newlines.
    """
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_code_points[-1] + 1, dtype)
    lookup[distinct_code_points] = [
        map_fn(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], lengths_to_offsets([len(text) + 1 for text in texts])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
