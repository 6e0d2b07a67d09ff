"""Partition-local neighbour search over spatial index leaves of bounded size.

Input rows are sorted by leaf: first the leaf's indexed points, then its probes (query points),
which are the rows with a search radius in ``reach``. The points are arranged in a k-d tree that
all probes traverse together, one level per vectorized operation. A probe with a ``mark`` excludes
points with the same mark; only the nearest-neighbour search supports this.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-task memory limits: Arrow batches buffered in addition to one leaf, and boxes expanded at once.
_CHUNK_BATCHES = 10
_MAX_OPEN_BOXES = 2048

_FAN_OUT = 4

# Indices of the bounding box dimensions.
_X, _Y, _LEAF, _MARK = range(4)

Batches = Iterator[pa.RecordBatch]


def sum_weights_within_radius(batches: Batches, leaf: Sequence[str]) -> Batches:
    """Yield each probe's ``id`` and the total ``weight`` of its leaf's points in range, if any."""
    for chunk in _iter_chunks(batches, leaf):
        yield from chunk.weights().to_batches()


def find_nearest_within_radius(
    batches: Batches, leaf: Sequence[str], slack: float
) -> Batches:
    """Yield ``id``, ``label`` and ``distance`` for each probe's nearest-neighbour candidates.

    The candidates include at least the points within ``slack`` of the minimum distance.
    """
    for chunk in _iter_chunks(batches, leaf):
        yield from chunk.nearest(slack).to_batches()


def _iter_chunks(batches: Batches, leaf: Sequence[str]) -> Iterator["_Chunk"]:
    """Yield chunks of batches, carrying over the last leaf's points in case more probes follow."""
    carryover = []
    while new_batches := list(islice(batches, _CHUNK_BATCHES)):
        table = pa.Table.from_batches(carryover + new_batches)
        key_changes = [
            pc.not_equal(table[name][1:], table[name][:-1]).to_numpy() for name in leaf
        ]
        leaf_ids = np.cumsum(np.append(False, np.any(key_changes, axis=0)))
        is_point = pc.is_null(table["reach"]).to_numpy()
        carryover = table.filter(is_point & (leaf_ids == leaf_ids[-1])).to_batches()
        if is_point.any() and not is_point.all():
            yield _Chunk(table, leaf_ids, is_point)


class _Chunk:
    """A k-d tree over the points of multiple leaves. Each box bounds x, y, leaf id and mark."""

    def __init__(self, table: pa.Table, leaf_ids: np.ndarray, is_point: np.ndarray):
        mark_codes = (
            table["mark"].combine_chunks().dictionary_encode().indices.fill_null(-1)
        )
        self.rows = table
        self.values = np.array(
            [table["x"], table["y"], leaf_ids, mark_codes], dtype=float
        )
        self.reach = np.array(table["reach"])
        self.probes = np.flatnonzero(~is_point)
        self.spots = self._in_tree_order(np.flatnonzero(is_point))

        low = high = _group_boxes_by_parent(self.values[:, self.spots])
        self.levels = [(low, high)]
        while low.shape[2] > 1:
            low = _group_boxes_by_parent(np.fmin.reduce(low, 1))
            high = _group_boxes_by_parent(np.fmax.reduce(high, 1))
            self.levels.append((low, high))

    def weights(self) -> pa.Table:
        prefix_sums = np.append(0, np.cumsum(self.rows["weight"].take(self.spots)))
        totals = np.zeros(len(self.rows), prefix_sums.dtype)
        has_match = np.zeros(len(self.rows), bool)

        def sum_contained_boxes(level, probe, box, max_distance):
            is_contained = max_distance <= self.reach[probe]
            size = _FAN_OUT**level
            matched_probes = probe[is_contained]
            start = box[is_contained] * size
            np.add.at(
                totals,
                matched_probes,
                prefix_sums.take(start + size, mode="clip") - prefix_sums[start],
            )
            has_match[matched_probes] = True
            return ~is_contained

        self._descend(sum_contained_boxes)
        return pa.table(
            {"id": self.rows["id"].filter(has_match), "weight": totals[has_match]}
        )

    def nearest(self, slack: float) -> pa.Table:
        candidates = [(self.probes[:0], self.spots[:0], self.reach[:0])]

        def tighten_radius(level, probe, box, max_distance):
            np.fmin.at(self.reach, probe, max_distance + slack)
            if level == 0:
                in_range = max_distance <= self.reach[probe]
                candidates.append(
                    (probe[in_range], self.spots[box[in_range]], max_distance[in_range])
                )
            return True

        self._descend(tighten_radius)
        probe, point, distance = map(np.concatenate, zip(*candidates))
        ids = self.rows["id"].take(probe)
        labels = self.rows["label"].take(point)
        return pa.table({"id": ids, "label": labels, "distance": distance})

    def _in_tree_order(self, points: np.ndarray) -> np.ndarray:
        """Sort progressively shorter segments alternately by x and y, keeping leaves separate."""
        x, y, leaf_ids, _ = self.values[:, points]
        ranks = np.argsort(np.lexsort((y, x))), np.argsort(np.lexsort((x, y)))
        order = positions = np.arange(len(points))
        for bits in range(len(points).bit_length(), 2, -1):
            segment_ids = (positions >> bits) + leaf_ids.astype(int)
            order = order[
                np.argsort(segment_ids * len(points) + ranks[bits % 2][order])
            ]
        return points[order]

    def _descend(self, should_expand: Callable) -> None:
        """Traverse the tree, calling ``should_expand`` on the boxes within each probe's radius.

        The callback also receives the maximum distance to each box, which is NaN if the box
        includes points from another leaf.
        """
        stack = [(len(self.levels) - 1, self.probes, np.zeros_like(self.probes))]
        while stack:
            level, probe, parent = stack.pop()
            if len(probe) > _MAX_OPEN_BOXES:
                stack.append((level, probe[_MAX_OPEN_BOXES:], parent[_MAX_OPEN_BOXES:]))
            probe, parent = probe[:_MAX_OPEN_BOXES], parent[:_MAX_OPEN_BOXES]

            # Signed offsets to each child box's bounds, indexed by (dimension, child, probe).
            probe_values = self.values.take(probe, 1)[:, None]
            low, high = (ends.take(parent, 2) for ends in self.levels[level])
            low_offset = np.subtract(low, probe_values, out=low)
            high_offset = np.subtract(probe_values, high, out=high)
            near_offset = np.maximum(low_offset[:_MARK], high_offset[:_MARK])
            far_offset = np.minimum(low_offset, high_offset, out=low)
            min_distance = _euclidean_norm(np.maximum(near_offset[:_LEAF], 0))
            has_other_marks = (far_offset[_MARK] != 0) | (probe_values[_MARK] < 0)
            is_candidate = (
                (min_distance <= self.reach[probe])
                & (near_offset[_LEAF] <= 0)
                & has_other_marks
            )

            # Keep each probe's boxes contiguous so they all tighten its radius in the same step.
            probe_index, child = np.divmod(np.flatnonzero(is_candidate.T), _FAN_OUT)
            flat_index = child * len(probe) + probe_index
            max_distance = np.where(
                far_offset[_LEAF] == 0, _euclidean_norm(far_offset), np.nan
            ).take(flat_index)
            probe = probe[probe_index]
            box = parent[probe_index] * _FAN_OUT + child
            expand_mask = should_expand(level, probe, box, max_distance) & (
                min_distance.take(flat_index) <= self.reach[probe]
            )
            if level > 0:
                stack.append((level - 1, probe[expand_mask], box[expand_mask]))


def _group_boxes_by_parent(ends: np.ndarray) -> np.ndarray:
    """Reshape bounds to (dimension, child, parent), padding with NaN, which is never in range."""
    padded = np.pad(
        ends, [(0, 0), (0, -ends.shape[1] % _FAN_OUT)], constant_values=np.nan
    )
    return padded.reshape(len(ends), -1, _FAN_OUT).transpose(0, 2, 1).copy()


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(offsets[_X] ** 2 + offsets[_Y] ** 2)
