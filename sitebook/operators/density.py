"""Exact density-based clustering (DBSCAN) without enumerating point pairs in dense areas.

The plane is partitioned into tiles, as in He et al., "MR-DBSCAN" (2011). Each tile is clustered
with a margin of surrounding points, and clusters that meet at tile boundaries are merged.
Points are shuffled rather than pairs, so shuffle size per point does not grow with density.
Tiles that are too large for one task are clustered with joins instead.

Both paths follow the grid method of Gunawan, "A faster algorithm for DBSCAN" (2013). Cells are
small enough for all their points to be neighbours, so a cell with enough points is entirely core
and is treated as one unit. Any other cell is sparse, and each position in it is a separate unit.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from sitebook.functions.geometry import length
from sitebook.operators import tile_clusters
from sitebook.operators.graphs import connected_components
from sitebook.operators.joins import skew_aware_join
from sitebook.operators.point_index import (
    PointIndex,
    bounding_box,
    distance_to_box,
    grid_index,
    with_tile,
    explode_to_overlapping_tiles,
)
from sitebook.operators.tile_clusters import (
    CELL_RADII,
    FORWARD_CELL_OFFSETS,
    cluster_tile_batches,
)
from sitebook.storage import materialize

# Pickle the tile clustering module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_clusters)

# Maximum points in a tile, including its margin, for it to be clustered in a single task.
TILE_POINTS = 500_000

# Tile width in radii, chosen so that margins add about 20% more points.
_TILE_RADII = 40
_TILE_KEYS = ["tile_x", "tile_y"]
_CELL_KEYS = ["cell_x", "cell_y"]

# Width in radii of the smaller tiles used as join keys for the sparse neighbour search.
_JOIN_CELL_RADII = 2.5


def find_density_clusters(
    points_df: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return each point's ``role`` and ``cluster``, given a unique ``id`` and finite ``x``, ``y``.

    A point is ``core`` if at least ``min_points`` are within the radius, itself included,
    ``border`` if it is within the radius of a core point, and otherwise ``noise``. A cluster is
    labelled with its minimum core id, and a border point takes the lowest neighbouring label.
    """
    clustered_df = _cluster_tiles(
        materialize(points_df.select("id", "x", "y")), radius, min_points
    )
    boundary_cell = when(col("is_core"), _boundary_cell(radius)).alias("seam")
    clustered_df = clustered_df.select(
        "id", "is_own", "is_core", "clusters", boundary_cell
    )
    clustered_df = materialize(clustered_df.filter("is_own OR seam IS NOT NULL"))

    # Core points in the same cell are neighbours, so merge their clusters across up to four tiles.
    boundary_df = clustered_df.dropna(subset="seam").select(
        "seam", explode("clusters").alias("cluster")
    )
    cell_clusters_df = boundary_df.groupBy("seam").agg(
        collect_set("cluster").alias("clusters")
    )
    edges_df = cell_clusters_df.select(
        array_min("clusters").alias("a"), explode("clusters").alias("b")
    )
    cluster_mapping_df = materialize(
        connected_components(edges_df).select("node", "component")
    )

    def assign_global_clusters(df: DataFrame) -> DataFrame:
        members_df = df.select("id", "is_core", explode("clusters").alias("node"))
        return skew_aware_join(
            members_df, cluster_mapping_df, "node", spread_by=["id"]
        ).select(
            "id",
            when(col("is_core"), "core").otherwise("border").alias("role"),
            coalesce("component", "node").alias("cluster"),
        )

    in_tile_df = clustered_df.filter("is_own")
    cluster_count = size("clusters")
    multi_cluster_df = (
        assign_global_clusters(in_tile_df.filter(cluster_count > 1))
        .groupBy("id", "role")
        .agg(F.min("cluster"))
    )
    noise_df = in_tile_df.filter(cluster_count == 0).select(
        "id", lit("noise"), lit(None)
    )
    return (
        assign_global_clusters(in_tile_df.filter(cluster_count == 1))
        .union(multi_cluster_df)
        .union(noise_df)
    )


def _boundary_cell(radius: float) -> Column:
    """Return a point's grid cell if it may have neighbours in another tile, otherwise null."""
    tile_size = _TILE_RADII * radius
    margin = 1.001 * radius
    near_x_boundary, near_y_boundary = (
        grid_index(col(axis) - margin, tile_size)
        != grid_index(col(axis) + margin, tile_size)
        for axis in "xy"
    )
    cell = struct(
        *(grid_index(col(axis), CELL_RADII * radius).alias(axis) for axis in "xy")
    )
    return when(near_x_boundary | near_y_boundary, cell)


def _cluster_tiles(points_df: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Cluster each tile with its margin, adding ``is_own``, ``is_core`` and local ``clusters``.

    The margin is two radii wide, so core status is exact for neighbours of the tile's own points.
    Farther out, core detection may give false negatives but never false positives.
    """
    tile_size = _TILE_RADII * radius
    in_tile_x, in_tile_y = (
        col(f"tile_{axis}") == grid_index(col(axis), tile_size) for axis in "xy"
    )
    tiled_df = explode_to_overlapping_tiles(
        points_df, tile_size, 2 * radius
    ).withColumn("is_own", in_tile_x & in_tile_y)
    tile_counts_df = tiled_df.groupBy(*_TILE_KEYS).count()
    large_tile_keys_df = materialize(
        tile_counts_df.filter(col("count") > TILE_POINTS).select(*_TILE_KEYS)
    )
    if large_tile_keys_df.isEmpty():
        return _cluster_in_tasks(tiled_df, radius, min_points)

    small_tiles_df, large_tiles_df = (
        skew_aware_join(tiled_df, large_tile_keys_df, _TILE_KEYS, how, spread_by=["id"])
        for how in ("left_anti", "left_semi")
    )
    # Treat all oversized tiles as one, deduplicating the points they share.
    deduplicated_df = large_tiles_df.groupBy("id", "x", "y").agg(
        F.max("is_own").alias("is_own")
    )
    return _cluster_in_tasks(small_tiles_df, radius, min_points).unionByName(
        _cluster_with_joins(deduplicated_df, radius, min_points)
    )


def _cluster_in_tasks(tiled_df: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add ``is_core`` and neighbouring ``clusters`` per tile. Each tile must fit in one task."""
    output_template_df = tiled_df.withColumns(
        {"is_core": lit(True), "clusters": array("id")}
    )
    cluster_batches = partial(
        cluster_tile_batches, radius=radius, min_points=min_points
    )
    # Leading with the hash of the tile keys makes the sort cheap.
    partitioned_df = tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        xxhash64(*_TILE_KEYS), *_TILE_KEYS
    )
    return partitioned_df.mapInArrow(
        cluster_batches, output_template_df.schema.toNullable()
    ).drop(*_TILE_KEYS)


def _cluster_with_joins(
    points_df: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Add ``is_core`` and neighbouring ``clusters`` using joins, for any input size or density."""
    cell_size = CELL_RADII * radius
    gridded_df = materialize(
        points_df.withColumns(
            {f"cell_{axis}": grid_index(col(axis), cell_size) for axis in "xy"}
        )
    )
    positions_df = materialize(_aggregate_positions(gridded_df, min_points))
    dense_df = positions_df.filter("dense")
    sparse_df = positions_df.filter(~col("dense"))

    neighbours_df = materialize(
        _find_sparse_neighbours(sparse_df, positions_df, radius)
    )
    clusters_df = materialize(
        _core_clusters(dense_df, neighbours_df, radius, min_points)
    )

    neighbour_clusters_df = neighbours_df.join(
        clusters_df.toDF("other", "cluster"), "other"
    )
    unit_clusters_df = (
        clusters_df.withColumn("is_core", lit(True))
        .unionByName(
            neighbour_clusters_df.select("unit", "cluster", lit(False).alias("is_core"))
        )
        .groupBy("unit")
        .agg(
            collect_set("cluster").alias("clusters"), F.max("is_core").alias("is_core")
        )
    )
    position_clusters_df = skew_aware_join(
        positions_df.select("x", "y", "unit"),
        unit_clusters_df,
        "unit",
        "inner",
        spread_by=["x", "y"],
    )
    labelled_df = skew_aware_join(
        gridded_df, materialize(position_clusters_df), ["x", "y"], spread_by=["id"]
    )
    return labelled_df.select(
        *points_df.columns,
        coalesce("is_core", lit(False)).alias("is_core"),
        coalesce("clusters", array()).alias("clusters"),
    )


def _aggregate_positions(gridded_df: DataFrame, min_points: int) -> DataFrame:
    """Return distinct positions with ``weight`` (point count) and ``unit`` (its minimum id)."""
    positions_df = gridded_df.groupBy(*_CELL_KEYS, "x", "y").agg(
        count("*").alias("weight"), F.min("id").alias("id")
    )
    dense_cells_df = (
        gridded_df.groupBy(*_CELL_KEYS)
        .agg(count("*").alias("points"), F.min("id").alias("leader"))
        .filter(col("points") >= min_points)
    )
    joined_df = skew_aware_join(
        positions_df, dense_cells_df, _CELL_KEYS, spread_by=["id"], left_keys=gridded_df
    )
    return joined_df.select(
        *_CELL_KEYS,
        "x",
        "y",
        "weight",
        coalesce("leader", "id").alias("unit"),
        col("leader").isNotNull().alias("dense"),
    )


def _find_sparse_neighbours(
    sparse_df: DataFrame, positions_df: DataFrame, radius: float
) -> DataFrame:
    """Sum the ``weight`` within the radius of each sparse ``unit``, grouped by ``other`` unit.

    Each position has a bounded number of sparse neighbours, so the join is linear in the positions.
    """
    candidates_df = with_tile(positions_df, _JOIN_CELL_RADII * radius).select(
        "tile_x", "tile_y", struct("x", "y", "weight", "unit").alias("other")
    )
    probes_df = explode_to_overlapping_tiles(
        sparse_df.select("x", "y", "unit"), _JOIN_CELL_RADII * radius, radius
    )
    other = col("other")
    return (
        skew_aware_join(
            probes_df, candidates_df, ["tile_x", "tile_y"], "inner", right_repeats=True
        )
        .filter(length(other.x - col("x"), other.y - col("y")) <= radius)
        .groupBy("unit", other.unit.alias("other"))
        .agg(F.sum(other.weight).alias("weight"))
    )


def _find_dense_neighbours(dense_df: DataFrame, radius: float) -> DataFrame:
    """Return pairs of dense cells that have points within the radius of each other."""
    index = PointIndex(
        dense_df.selectExpr("unit AS other", "x", "y", "0 AS label"), ["other"]
    )
    forward_cells = array(
        *(
            struct(
                (col("cell_x") + dx).alias("cell_x"),
                (col("cell_y") + dy).alias("cell_y"),
            )
            for dx, dy in FORWARD_CELL_OFFSETS
        )
    )
    cells_df = dense_df.groupBy(*_CELL_KEYS, col("unit").alias("other")).agg(
        *bounding_box()
    )
    shifted_df = cells_df.select(
        *cells_df.drop(*_CELL_KEYS).columns, inline(array_distinct(forward_cells))
    )
    neighbours_df = materialize(shifted_df.join(cells_df, _CELL_KEYS, "left_semi"))
    probes_df = (
        skew_aware_join(
            dense_df, neighbours_df, _CELL_KEYS, "inner", spread_by=["x", "y"]
        )
        .filter(distance_to_box() <= radius)
        .select(struct("unit", "other").alias("id"), "other", "x", "y")
    )
    return (
        index.nearest_distance(probes_df)
        .filter(col("distance") <= radius)
        .select("id.*")
    )


def _core_clusters(
    dense_df: DataFrame, neighbours_df: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return each core ``unit`` with its ``cluster``, labelled with the cluster's minimum unit.

    Each unit has a bounded number of neighbours, so joins on units cannot be skewed.
    """
    neighbour_counts_df = neighbours_df.groupBy("unit").agg(
        F.sum("weight").alias("points")
    )
    sparse_cores_df = neighbour_counts_df.filter(col("points") >= min_points).select(
        "unit"
    )
    cores_df = materialize(sparse_cores_df.union(dense_df.select("unit").distinct()))

    core_neighbours_df = neighbours_df.join(cores_df, "unit", "left_semi")
    core_pairs_df = core_neighbours_df.join(
        cores_df.toDF("other"), "other", "left_semi"
    )
    edges_df = core_pairs_df.select("unit", "other").union(
        _find_dense_neighbours(dense_df, radius)
    )
    components_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "unit"
    )
    labelled_df = cores_df.join(components_df, "unit", "left")
    return labelled_df.select("unit", coalesce("component", "unit").alias("cluster"))
