"""Exact neighbour searches between two large sets of 2D points.

Pairwise comparison within grid cells does not scale on skewed data, such as a letterbox address,
a dense centre, or a search with no radius. The index merges coincident points and recursively
splits dense cells into smaller bounding boxes. A search traverses this tree with joins. It uses
the precomputed total of any box fully within the radius and prunes boxes that cannot affect the
result. Boxes that need no splitting are the leaves, and each is searched in a task with a
bounded shard of its probes (query points).
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    rint,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from sitebook.functions.geometry import length, slice_number
from sitebook.operators import leaf_search
from sitebook.operators.joins import skew_aware_join, get_shuffle_partitions
from sitebook.storage import materialize

# Pickle leaf_search by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(leaf_search)

MAX_LEAF_POINTS = 32_768

# If no tile has more distinct points than this, a plain join is faster than searching leaves.
SPARSE_POINTS = 256

# Maximum number of subdivisions per axis when splitting an oversized box.
_MAX_SPLITS = 12

# Tile width as a multiple of the radius, chosen so most search circles fit in a single tile.
_TILE_RADII = 8

# Larger distances overflow when squared.
_MAX_RADIUS = 1e154


def grid_index(coordinate: Column, cell_size: float) -> Column:
    """Return the grid cell index along one axis, as a double to avoid integer overflow."""
    return rint(coordinate / cell_size) + 0.0


def with_tile(points_df: DataFrame, tile_size: float) -> DataFrame:
    """Add ``tile_x`` and ``tile_y``, identifying the tile that contains each point."""
    return points_df.withColumns(
        {f"tile_{axis}": grid_index(col(axis), tile_size) for axis in "xy"}
    )


def explode_to_overlapping_tiles(
    points_df: DataFrame, tile_size: float, radius: float
) -> DataFrame:
    """Replicate each point to the one to four tiles that its search circle overlaps.

    ``tile_size`` must be more than twice the radius.
    """
    margin = 1.001 * radius
    for axis in "xy":
        edge_tiles = (
            grid_index(col(axis) + offset, tile_size) for offset in (-margin, margin)
        )
        points_df = points_df.withColumn(
            f"tile_{axis}", explode(array_distinct(array(*edge_tiles)))
        )
    return points_df


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the ``west``, ``east``, ``south`` and ``north`` bounds."""
    return [
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
    ]


def distance_to_box() -> Column:
    """Return the distance from a point to the bounding box in the same row, or 0 if inside it."""
    x, y, zero = col("x"), col("y"), lit(0.0)
    return length(
        greatest(col("west") - x, x - col("east"), zero),
        greatest(col("south") - y, y - col("north"), zero),
    )


class PointIndex:
    """A per-group spatial index over rows with finite ``x`` and ``y`` and a ``label``.

    Searches take probes: query rows with the group columns, finite ``x`` and ``y`` and an ``id``.
    Probes that share an id are aggregated into a single result.

    Args:
        group: non-null grouping columns; a probe only matches points in its own group.
        radius: the search radius, or None to search the entire group.
        weight: the weight of each row.
        leaf_points: maximum number of distinct points per leaf; larger boxes are split.
    """

    def __init__(
        self,
        points_df: DataFrame,
        group: Sequence[str] = (),
        radius: float | None = None,
        weight: Column | int = 1,
        leaf_points: int = MAX_LEAF_POINTS,
    ):
        if not group and radius is None:
            raise ValueError(
                "an index needs groups or a radius; see nearest_at_any_distance"
            )
        self._radius = radius
        self._leaf_points = leaf_points
        # A box is keyed by its root (a group, or a tile within one) and its path from that root.
        self._root = [*group, *(() if radius is None else ("tile_x", "tile_y"))]
        self._box = [*self._root, "path"]

        distinct_df = points_df.groupBy(*group, "x", "y").agg(
            F.sum(lit(weight)).alias("weight"),
            F.min("label").alias("first_label"),
            F.max("label").alias("last_label"),
        )
        if radius is not None:
            distinct_df = with_tile(distinct_df, _TILE_RADII * radius)
        distinct_df = materialize(distinct_df.withColumn("path", lit("")))
        is_oversized = col("spots") > leaf_points
        extent_cols = [*self._box, "spots", "west", "east", "south", "north"]
        is_dense = col("spots") > min(leaf_points, SPARSE_POINTS)
        dense_df = materialize(
            self._boxes(distinct_df).filter(is_dense).select(extent_cols)
        )
        self._is_sparse = radius is not None and dense_df.isEmpty()

        oversized_df = dense_df.filter(is_oversized)
        self._levels, leaf_dfs = [], []
        while not (self._is_sparse or oversized_df.isEmpty()):
            joined_df = skew_aware_join(
                distinct_df, oversized_df, self._box, spread_by=["x", "y"]
            )
            leaf_dfs.append(
                joined_df.filter(col("spots").isNull()).select(*distinct_df.columns)
            )
            child_points_df = joined_df.filter(is_oversized).withColumn(
                "path", _child_path(leaf_points)
            )
            distinct_df = materialize(child_points_df.select(*distinct_df.columns))
            boxes_df = materialize(self._boxes(distinct_df))
            self._levels.append(
                boxes_df.withColumns({"part": col("path"), "path": _parent_path()})
            )
            oversized_df = boxes_df.filter(is_oversized).select(extent_cols)

        self._leaves = reduce(DataFrame.unionByName, leaf_dfs, distinct_df)

    def weight_within(self, probes_df: DataFrame) -> DataFrame:
        """Return the total ``weight`` within the radius for each ``id`` that has a match."""
        if self._is_sparse:
            return (
                self._all_in_reach(probes_df)
                .groupBy("id")
                .agg(F.sum("weight").alias("weight"))
            )
        visit_dfs = [self._first_visits(probes_df)]
        weight_dfs = []
        for children_df in self._levels:
            pairs_df = self._open(visit_dfs[-1], children_df).filter(
                distance_to_box() <= col("reach")
            )
            is_contained = _distance_to_farthest_corner() <= col("reach")
            weight_dfs.append(pairs_df.filter(is_contained).select("id", "weight"))
            visit_dfs.append(
                _descend_to_children(
                    pairs_df.filter(~is_contained), visit_dfs[-1].columns
                )
            )
        weight_dfs.append(
            self._search_leaves(
                visit_dfs, leaf_search.sum_weights_within_radius, ["id", "weight"]
            )
        )
        return (
            reduce(DataFrame.union, weight_dfs)
            .groupBy("id")
            .agg(F.sum("weight").alias("weight"))
        )

    def nearest_distance(
        self, probes_df: DataFrame, unlike: str | None = None
    ) -> DataFrame:
        """Return the ``distance`` to the nearest point for each ``id`` that has a match.

        Points whose label equals the probe column named by ``unlike`` are excluded.
        """
        candidates_df = self._nearest_candidates(probes_df, unlike, slack=0.0)
        return candidates_df.groupBy("id").agg(F.min("distance").alias("distance"))

    def nearest_label(self, probes_df: DataFrame, decimals: int) -> DataFrame:
        """Return the nearest point's ``distance`` and ``label`` for each ``id`` that has a match.

        Distances are rounded to ``decimals`` first, and ties are broken by the smallest label.
        """
        candidates_df = self._nearest_candidates(
            probes_df, None, slack=2 * 10.0**-decimals
        )
        nearest = F.min(
            struct(F.round("distance", decimals).alias("distance"), "label")
        )
        return (
            candidates_df.groupBy("id")
            .agg(nearest.alias("best"))
            .select("id", "best.*")
        )

    def _first_visits(self, probes_df: DataFrame) -> DataFrame:
        """Build the root-level visits: (probe, box) pairs with a search radius in ``reach``."""
        search_radius = float("inf" if self._radius is None else self._radius)
        visits_df = probes_df.withColumns(
            {"path": lit(""), "reach": lit(search_radius)}
        )
        if self._radius is not None:
            visits_df = explode_to_overlapping_tiles(
                visits_df, _TILE_RADII * self._radius, self._radius
            )
        if not self._levels:
            return visits_df
        # These rows feed several joins and cost far more to process than Spark expects from
        # their size, so repartition them once for full parallelism.
        num_partitions = get_shuffle_partitions(probes_df.sparkSession)
        return materialize(visits_df.repartition(num_partitions, "id", "x", "y"))

    def _nearest_candidates(
        self, probes_df: DataFrame, unlike: str | None, slack: float
    ) -> DataFrame:
        """Return ``id``, ``label`` and ``distance`` for each probe's nearest-neighbour candidates.

        The candidates include at least the points within ``slack`` of the minimum distance.
        Each box stores the points with its minimum and maximum label. Their distances are upper
        bounds on the nearest distance, so the radius shrinks at each level and prunes most boxes.
        """
        if self._is_sparse:
            neighbours_df = self._all_in_reach(probes_df)
            if unlike:
                neighbours_df = neighbours_df.filter(
                    ~_unique_label().eqNullSafe(col(unlike))
                )
            return neighbours_df.select(
                "id", col("first_label").alias("label"), "distance"
            )

        def distance_to(point_col: str) -> Column:
            point = col(point_col)
            distance = length(point.x - col("x"), point.y - col("y"))
            return when(point.label != col(unlike), distance) if unlike else distance

        # Null if every point in the box has the excluded label.
        upper_bound = least(distance_to("first"), distance_to("last"))
        radius_bound = F.min(upper_bound) + slack
        visit_dfs = [self._first_visits(probes_df)]
        for children_df in self._levels:
            bounds_df = (
                self._open(visit_dfs[-1], children_df)
                .groupBy("id")
                .agg(radius_bound.alias("bound"))
            )
            pairs_df = self._open(
                _tighten_search_radius(visit_dfs[-1], bounds_df),
                children_df,
                keys=visit_dfs[-1],
            )
            candidates_df = pairs_df.filter(
                (distance_to_box() <= col("reach")) & upper_bound.isNotNull()
            )
            visit_dfs.append(_descend_to_children(candidates_df, visit_dfs[-1].columns))
        search_fn = partial(leaf_search.find_nearest_within_radius, slack=slack)
        return self._search_leaves(
            visit_dfs, search_fn, ["id", "label", "reach AS distance"], unlike
        )

    def _open(
        self,
        visits_df: DataFrame,
        contents_df: DataFrame,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join each visit to the contents of its box. The fan-out per visit is bounded."""
        return skew_aware_join(
            visits_df,
            contents_df,
            self._box,
            "inner",
            spread_by=["id", "x"],
            left_keys=keys,
        )

    def _all_in_reach(self, probes_df: DataFrame) -> DataFrame:
        """Join probes to all points of a sparse index within the radius, adding ``distance``."""
        points_df = self._leaves.withColumnsRenamed({"x": "spot_x", "y": "spot_y"})
        pairs_df = self._open(self._first_visits(probes_df), points_df)
        distance = length(col("spot_x") - col("x"), col("spot_y") - col("y"))
        return pairs_df.withColumn("distance", distance).filter(
            col("distance") <= col("reach")
        )

    def _search_leaves(
        self,
        visit_dfs: list[DataFrame],
        search_fn: Callable,
        output_exprs: list[str],
        unlike: str | None = None,
    ) -> DataFrame:
        """Apply a ``leaf_search`` function to every visited leaf.

        The probes of a hot leaf are sharded, and the leaf's points are replicated to each shard.
        """
        probes_df = reduce(DataFrame.unionByName, visit_dfs)
        required_shards = ceil(count("*") / self._leaf_points).alias("shards")
        hot_boxes_df = materialize(
            probes_df.groupBy(*self._box).agg(required_shards).filter(col("shards") > 1)
        )
        num_shards = coalesce("shards", lit(1))
        location_cols = [*self._box, "x", "y"]
        points_df = skew_aware_join(self._leaves, hot_boxes_df, self._box).select(
            *location_cols,
            explode(sequence(lit(0), num_shards - 1)).alias("shard"),
            _unique_label().alias("mark"),
            col("first_label").alias("label"),
            "weight",
        )
        sharded_probes_df = skew_aware_join(
            probes_df, hot_boxes_df, self._box, spread_by=["id", "x"]
        ).select(
            *location_cols,
            pmod(xxhash64("id", "x", "y"), num_shards).alias("shard"),
            (col(unlike) if unlike else lit(None)).alias("mark"),
            "id",
            "reach",
        )
        leaf_keys = [*self._box, "shard"]
        combined_df = points_df.unionByName(sharded_probes_df, allowMissingColumns=True)
        # Sorting by the hash first is cheaper. Points have a null reach, so they precede probes.
        return (
            combined_df.repartition(*leaf_keys)
            .sortWithinPartitions(xxhash64(*leaf_keys), *leaf_keys, "reach")
            .mapInArrow(
                partial(search_fn, leaf=leaf_keys),
                combined_df.selectExpr(*output_exprs).schema.toNullable(),
            )
        )

    def _boxes(self, points_df: DataFrame) -> DataFrame:
        return points_df.groupBy(*self._box).agg(
            count("*").alias("spots"),
            F.sum("weight").alias("weight"),
            *bounding_box(),
            F.min(struct(col("first_label").alias("label"), "x", "y")).alias("first"),
            F.max(struct(col("last_label").alias("label"), "x", "y")).alias("last"),
        )


def find_nearest_neighbours(
    points_df: DataFrame,
    probes_df: DataFrame,
    decimals: int,
    initial_radius: float,
    leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Return each probe's ``id`` with the nearest ``distance`` and ``label`` (null if no points).

    Probes first search their surrounding tiles. Only unresolved probes are retried, with a
    radius whose growth factor is squared each time. Ties follow ``PointIndex.nearest_label``.
    """
    resolved_dfs = []
    radius = initial_radius
    growth = 32.0
    while True:
        index = PointIndex(points_df, radius=radius, leaf_points=leaf_points)
        nearest_df = materialize(
            probes_df.join(index.nearest_label(probes_df, decimals), "id", "left")
        )
        # After rounding, a point just outside the radius could tie with one just inside it.
        is_resolved = coalesce(col("distance") + 10.0**-decimals <= radius, lit(False))
        probes_df = nearest_df.filter(~is_resolved).select(*probes_df.columns)
        if probes_df.isEmpty() or points_df.isEmpty() or radius >= _MAX_RADIUS:
            return reduce(DataFrame.union, resolved_dfs, nearest_df).select(
                "id", "distance", "label"
            )
        resolved_dfs.append(nearest_df.filter(is_resolved))
        radius = min(radius * growth, _MAX_RADIUS)
        growth = growth * growth


def _child_path(leaf_points: int) -> Column:
    """Return the path of the child box that contains a point after its box is split.

    The target child size is well below the leaf limit. The grid covers only the points' bounding
    box, so the outermost points always fall in different children, which guarantees termination.
    """
    num_splits = least(ceil(sqrt(4 * col("spots") / leaf_points)), lit(_MAX_SPLITS))
    grid_col = slice_number(col("x"), col("west"), col("east"), num_splits)
    grid_row = slice_number(col("y"), col("south"), col("north"), num_splits)
    return concat("path", lit("/"), (grid_col * num_splits + grid_row).cast("string"))


def _unique_label() -> Column:
    """Return the label shared by all points at a location, or null if their labels differ."""
    return when(col("first_label") == col("last_label"), col("first_label"))


def _parent_path() -> Column:
    return regexp_replace("path", "/[0-9]+$", "")


def _descend_to_children(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(pairs_df.withColumn("path", col("part")).select(*columns))


def _tighten_search_radius(visits_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    joined_df = skew_aware_join(visits_df, bounds_df, "id", spread_by=["x", "y"])
    return joined_df.withColumn("reach", least("reach", "bound")).select(
        *visits_df.columns
    )


def _distance_to_farthest_corner() -> Column:
    x, y = col("x"), col("y")
    return length(
        greatest(x - col("west"), col("east") - x),
        greatest(y - col("south"), col("north") - y),
    )
