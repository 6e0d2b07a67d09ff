"""Partition-local step of density-based clustering, run on tiles of bounded size.

Each task receives its tiles sequentially and clusters them independently, vectorized across many
tiles at a time. Identical coordinates within a tile are deduplicated into one weighted point.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from sitebook.operators.leaf_search import Batches, find_nearest_within_radius

# Cell side length as a fraction of the radius. The diagonal is just under one radius, and
# neighbours are at most two cells apart.
CELL_RADII = 0.7

# Offsets to half of the surrounding cells, so that each pair of cells is visited once.
FORWARD_CELL_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]

# Per-task memory bounds on top of one tile: Arrow batches and (approximately) candidate pairs.
_CHUNK_BATCHES = 5
_CHUNK_PAIRS = 500_000


def cluster_tile_batches(batches: Batches, radius: float, min_points: int) -> Batches:
    """Add ``is_core`` and cluster memberships (``clusters``) to rows sorted by tile."""
    for table, tile_ids in _iter_complete_tiles(batches):
        grid = _Grid(tile_ids, table["x"].to_numpy(), table["y"].to_numpy(), radius)
        is_core = grid.cores(min_points)
        points, cluster_ids = grid.memberships(is_core)
        offsets = np.searchsorted(points, np.arange(len(is_core) + 1))

        is_core_row = is_core[grid.spot_of_row]
        core_cluster_ids = cluster_ids[offsets[grid.spot_of_row[is_core_row]]]
        core_members = pa.table(
            {"cluster": core_cluster_ids, "id": table["id"].filter(is_core_row)}
        )
        min_ids = core_members.group_by("cluster", use_threads=False).aggregate(
            [("id", "min")]
        )
        min_ids = min_ids.sort_by("cluster")
        labels = min_ids["id_min"].take(
            np.searchsorted(min_ids["cluster"].to_numpy(), cluster_ids)
        )
        clusters = pa.ListArray.from_arrays(offsets, labels.combine_chunks()).take(
            grid.spot_of_row
        )
        table = table.append_column("is_core", pa.array(is_core_row))
        yield from table.append_column("clusters", clusters).to_batches()


def _iter_complete_tiles(batches: Batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield rows with their tile IDs, buffering each chunk's last tile until it is complete."""
    buffered = []
    while new_batches := list(islice(batches, _CHUNK_BATCHES)):
        table = pa.Table.from_batches(buffered + new_batches)
        tile_ids = np.cumsum(
            _run_start_mask(table["tile_x"].to_numpy(), table["tile_y"].to_numpy())
        )
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield table[:last_tile_start], tile_ids[:last_tile_start]
        buffered = table[last_tile_start:].to_batches()
    if buffered:
        yield table[last_tile_start:], tile_ids[last_tile_start:]


class _Grid:
    """Grid index over the distinct points of multiple tiles, sorted by column-major cell ID.

    ``spot_of_row`` maps each input row to the index of its deduplicated point.
    """

    def __init__(
        self, tile_ids: np.ndarray, x: np.ndarray, y: np.ndarray, radius: float
    ):
        column, row = (
            _compress_cell_indices(np.rint(axis / (CELL_RADII * radius)))
            for axis in (x, y)
        )
        self.radius, self.height = radius, row.max() + 3
        cell_ids = (
            _compress_cell_indices(tile_ids * (column.max() + 3) + column) * self.height
            + row
        )

        order = np.lexsort((y, x, cell_ids))
        is_new_point = _run_start_mask(cell_ids[order], x[order], y[order])
        self.cell, self.x, self.y = (
            values[order[is_new_point]] for values in (cell_ids, x, y)
        )
        self.spot_of_row = np.empty_like(order)
        self.spot_of_row[order] = np.cumsum(is_new_point) - 1

    def cores(self, min_points: int) -> np.ndarray:
        """Return a mask of core points. Only points in sparse cells need a neighbour count."""
        weights = np.bincount(self.spot_of_row)
        cell_idx = np.cumsum(_run_start_mask(self.cell))
        is_dense = np.bincount(cell_idx, weights)[cell_idx] >= min_points
        neighbour_counts = np.zeros(len(weights))
        for points, neighbours in self._neighbours(
            np.flatnonzero(~is_dense), np.arange(len(weights))
        ):
            neighbour_counts += np.bincount(points, weights[neighbours], len(weights))
        return is_dense | (neighbour_counts >= min_points)

    def memberships(self, is_core: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct (point, cluster) memberships as two arrays, sorted by point."""
        core_points = np.flatnonzero(is_core)
        num_points = len(is_core)
        cluster_ids = self._core_clusters(core_points)
        encoded_pairs = [core_points * num_points + cluster_ids[core_points]]
        for points, core_neighbours in self._neighbours(
            np.flatnonzero(~is_core), core_points
        ):
            encoded_pairs.append(
                np.unique(points * num_points + cluster_ids[core_neighbours])
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), num_points)

    def _core_clusters(self, core_points: np.ndarray) -> np.ndarray:
        """Map each core point to the root point of its cluster.

        The first core point in a cell is its representative. Most connected cells are merged
        through their representatives, so only the remaining pairs are searched point by point.
        """
        cell_ids, starts, counts = np.unique(
            self.cell[core_points], return_index=True, return_counts=True
        )
        representatives = core_points[starts]
        roots = np.arange(len(self.cell))
        roots[core_points] = np.repeat(representatives, counts)

        forward_cells = cell_ids + np.array(
            [[dx * self.height + dy] for dx, dy in FORWARD_CELL_OFFSETS]
        )
        positions = np.searchsorted(cell_ids, forward_cells)
        has_core = np.append(cell_ids, -1)[positions] == forward_cells
        src = np.nonzero(has_core)[1]
        dst = positions[has_core]
        in_radius = self._in_reach(representatives[src], representatives[dst])
        roots = _union_roots(
            roots, representatives[src[in_radius]], representatives[dst[in_radius]]
        )

        is_unmerged = roots[representatives[src]] != roots[representatives[dst]]
        src, dst, target_cells = (
            src[is_unmerged],
            dst[is_unmerged],
            np.unique(dst[is_unmerged]),
        )
        entry_cells = np.append(target_cells, src)
        leaf_ids = np.append(target_cells, dst)
        entry_idx, core_idx = _expand_ranges(starts[entry_cells], counts[entry_cells])
        points = core_points[core_idx]
        is_probe = entry_idx >= len(target_cells)
        batch = pa.record_batch(
            {
                "leaf": leaf_ids[entry_idx],
                "x": self.x[points],
                "y": self.y[points],
                "id": points,
                "label": points,
                "mark": pa.nulls(len(points), pa.int64()),
                "reach": pa.array(
                    np.full(len(points), self.radius, float), mask=~is_probe
                ),
            }
        ).take(np.argsort(leaf_ids[entry_idx], kind="stable"))
        for matches in find_nearest_within_radius(
            iter([batch] if len(batch) else []), ["leaf"], slack=0.0
        ):
            roots = _union_roots(
                roots, matches["id"].to_numpy(), matches["label"].to_numpy()
            )
        return roots

    def _neighbours(
        self, query_points: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple]:
        """Yield chunks of (query point, candidate) pairs that are within the radius."""
        candidate_cells = self.cell[candidates]
        for dx in range(-2, 3):
            centre_cells = self.cell[query_points] + dx * self.height
            starts = np.searchsorted(candidate_cells, centre_cells - 2)
            counts = np.searchsorted(candidate_cells, centre_cells + 3) - starts
            chunk_bounds = (
                np.flatnonzero(np.diff(np.cumsum(counts) // _CHUNK_PAIRS)) + 1
            )
            for chunk in np.split(np.arange(len(query_points)), chunk_bounds):
                query_idx, candidate_idx = _expand_ranges(starts[chunk], counts[chunk])
                src = query_points[chunk][query_idx]
                dst = candidates[candidate_idx]
                in_radius = self._in_reach(src, dst)
                yield src[in_radius], dst[in_radius]

    def _in_reach(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            dx = self.x[src] - self.x[dst]
            dy = self.y[src] - self.y[dst]
            return np.sqrt(dx * dx + dy * dy) <= self.radius


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    return np.append(
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )


def _compress_cell_indices(indices: np.ndarray) -> np.ndarray:
    """Renumber cells along an axis, capping gaps at three (just beyond neighbour range)."""
    distinct, inverse = np.unique(indices, return_inverse=True)
    return np.append(0, np.cumsum(np.minimum(np.diff(distinct), 3).astype(np.int64)))[
        inverse
    ]


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, length) ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + counts - np.cumsum(counts))[range_idx],
    )


def _union_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the endpoints of each edge under the smaller root, with path compression."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
