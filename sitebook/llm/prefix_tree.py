"""Jaccard similarity join over a bounded number of ordered sets, using a prefix tree.

The indexed sets are paths in a compressed trie. All probe sets traverse it together, so their
overlap with a common prefix is computed once per subtree. A probe is pruned from a subtree as
soon as either side's suffix is too short to reach the threshold, and a subtree with no remaining
probes is skipped.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from sitebook.llm.blocks import lengths_to_offsets


class OrderedSets:
    """Sets of weighted items, with the items numbered from 0 in a global order.

    Args:
        set_ids, items: one entry per item of a set, sorted by set and then by item.
        weights: the number of elements each item represents.
        sizes: each set's number of elements, including those that are not among its items.
    """

    def __init__(
        self,
        set_ids: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ):
        self.weights, self.sizes = weights, sizes
        self._offsets = np.searchsorted(set_ids, np.arange(len(sizes) + 1))
        self.paths = np.split(items, self._offsets[1:-1])
        self.holds = np.zeros((len(weights), len(sizes)), bool)
        self.holds[items, set_ids] = True
        self._entries = set_ids * len(weights) + items
        self._weight_before = lengths_to_offsets(weights[items])

    def weight_after(self, set_ids: np.ndarray, item: int) -> np.ndarray:
        """Return the total weight of the items after ``item`` in each of the given sets."""
        suffix_starts = np.searchsorted(
            self._entries, set_ids * len(self.weights) + item, "right"
        )
        return (
            self._weight_before[self._offsets[set_ids + 1]]
            - self._weight_before[suffix_starts]
        )


def find_similar_sets(
    sets: OrderedSets,
    indexed: np.ndarray,
    probes: np.ndarray,
    first_item_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets, each with the probes whose similarity to it is at least ``threshold``.

    A pair is reported only if ``first_item_mask`` is true for its first common item.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(
        overlap: np.ndarray, probes: np.ndarray, size: int
    ) -> np.ndarray:
        return (numerator + denominator) * overlap >= numerator * (
            sets.sizes[probes] + size
        )

    zero_overlap = np.zeros(len(probes), np.int64)
    stack = [
        (subtree, 0, probes, zero_overlap)
        for subtree in _split_node(sets, indexed, 0)[1]
    ]
    while stack:
        subtree, depth, probes, overlap = stack.pop()
        edge = _common_prefix(sets, subtree, depth)
        membership = sets.holds[edge][:, probes]
        edge_overlap = sets.weights[edge] @ membership
        is_excluded = (
            (overlap == 0)
            & (edge_overlap > 0)
            & ~first_item_mask[edge[membership.argmax(axis=0)]]
        )
        overlap = overlap + edge_overlap

        max_suffix_weight = sets.weight_after(subtree, edge[-1]).max()
        upper_bound = overlap + np.minimum(
            sets.weight_after(probes, edge[-1]), max_suffix_weight
        )
        is_candidate = (
            meets_threshold(upper_bound, probes, sets.sizes[subtree].min())
            & ~is_excluded
        )
        if not is_candidate.any():
            continue
        probes, overlap, depth = (
            probes[is_candidate],
            overlap[is_candidate],
            depth + len(edge),
        )
        terminal_ids, branches = _split_node(sets, subtree, depth)
        for set_id in terminal_ids:
            yield set_id, probes[meets_threshold(overlap, probes, sets.sizes[set_id])]
        stack.extend((branch, depth, probes, overlap) for branch in branches)


def _split_node(
    sets: OrderedSets, subtree: np.ndarray, depth: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return the sets that end at a node and the sets under each child. Nodes are split lazily."""
    terminal_ids, children = [], defaultdict(list)
    for set_id in subtree.tolist():
        path = sets.paths[set_id]
        (terminal_ids if len(path) == depth else children[path[depth]]).append(set_id)
    return terminal_ids, [np.array(child) for child in children.values()]


def _common_prefix(sets: OrderedSets, subtree: np.ndarray, depth: int) -> np.ndarray:
    """Return the paths' longest common prefix starting at ``depth``, which is one trie edge."""
    prefix = sets.paths[subtree[0]][depth:]
    for set_id in subtree[1:]:
        other = sets.paths[set_id][depth : depth + len(prefix)]
        prefix = prefix[: np.append(prefix[: len(other)] != other, True).argmax()]
        if len(prefix) == 1:
            break
    return prefix
