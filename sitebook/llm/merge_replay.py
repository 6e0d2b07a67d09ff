"""Apply byte-pair encoding (BPE) merges to a batch of words in rank order.

The words are concatenated into one linked list of tokens. An inverted index maps the rank of each
merged token to the positions of the pairs that produce it. Each merge visits only those positions
and indexes the new pairs formed with its left and right neighbours.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from sitebook.llm.blocks import run_starts

# Index the initial pairs in batches to keep temporary arrays small.
_INDEX_BATCH_SIZE = 2**17


class MergeTable:
    """Maps a token pair to the token for its concatenated bytes, covering every valid split."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # Sentinel for "no merge", also used as the separator token between words.
        self.none = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ranks = zip(*merges, (np.iinfo(np.int64).max, self.none))
        self._pairs = np.array(pairs)
        self._made = np.array(merged_ranks, np.int32)

    def merged(self, left, right) -> np.ndarray:
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._made[indices], self.none)


class _PairIndex:
    """Priority queue of pair start positions, grouped by merge rank. Entries may be stale."""

    def __init__(self, sentinel: int):
        self._none = sentinel
        self._positions: dict[int, bytearray] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def file(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = ranks != self._none
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32).data
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = bytearray()
                heapq.heappush(self._ranks, rank)
            self._positions[rank] += positions[start:end]

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.sort(np.frombuffer(self._positions.pop(rank), np.int32))


def apply_merges(
    table: MergeTable, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the words in ``data``, split at byte ``offsets``; return tokens and token offsets.

    Equivalent to repeatedly merging the lowest-ranked pair in each word, taking the leftmost pair
    on ties.
    """
    separators = offsets + np.arange(len(offsets))
    tokens = np.insert(table.of_byte[data], offsets, table.none)
    prev_pos = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    next_pos = prev_pos + 2
    pair_ranks = np.full_like(tokens, table.none)
    index = _PairIndex(table.none)
    for start in range(0, len(tokens) - 1, _INDEX_BATCH_SIZE):
        positions = np.arange(start, min(start + _INDEX_BATCH_SIZE, len(tokens) - 1))
        pair_ranks[positions] = table.merged(tokens[positions], tokens[positions + 1])
        index.file(pair_ranks[positions], positions)

    while index:
        rank, candidates = index.pop_lowest()
        candidates = candidates[pair_ranks[candidates] == rank]
        positions = _drop_overlapping_pairs(candidates, next_pos)
        if not len(positions):
            continue
        left = prev_pos[positions]
        right = next_pos[next_pos[positions]]
        left_tokens = tokens[left]
        adjacent = np.flatnonzero(right[:-1] == positions[1:])
        left[adjacent + 1], left_tokens[adjacent + 1] = positions[adjacent], rank
        left_ranks = table.merged(left_tokens, rank)
        right_ranks = table.merged(rank, tokens[right])

        # A newly formed pair with a lower rank takes priority, so defer later merges in that word.
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            is_deferred = _follows_marked_in_word(
                creates_lower_rank, np.searchsorted(separators, positions)
            )
            index.file(pair_ranks[candidates], candidates)
            positions = positions[~is_deferred]
            left = left[~is_deferred]
            right = right[~is_deferred]
            left_ranks = left_ranks[~is_deferred]
            right_ranks = right_ranks[~is_deferred]

        removed = next_pos[positions]
        tokens[removed] = pair_ranks[removed] = table.none
        tokens[positions], next_pos[positions], prev_pos[right] = rank, right, positions
        pair_ranks[positions] = right_ranks
        pair_ranks[left] = left_ranks
        index.file(
            np.concatenate((left_ranks, right_ranks)), np.concatenate((left, positions))
        )

    remaining = np.flatnonzero(tokens != table.none)
    return tokens[remaining], np.searchsorted(remaining, separators)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def _follows_marked_in_word(is_marked: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    marked_before = np.cumsum(is_marked) - is_marked
    return marked_before > marked_before[np.searchsorted(word_ids, word_ids)]
