"""Proximity analysis of active mainland sites. Distances are in Lambert-93 metres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    try_add,
    when,
)

from sitebook.layout import ACTIVITY
from sitebook.operators.density import find_density_clusters
from sitebook.operators.point_index import PointIndex, find_nearest_neighbours
from sitebook.plans.sites import filter_active, located_sites, select_sites
from sitebook.storage import materialize

# Nearly all prospects have a branch of a national network within this distance.
_INITIAL_SEARCH_RADIUS_M = 5_000.0


def build_density_grid(
    establishments: DataFrame, geolocation: DataFrame, cell_m: float
) -> DataFrame:
    """Count the sites in each occupied grid cell and in its 3x3 neighbourhood."""
    cells = (
        located_sites(filter_active(establishments), geolocation)
        .groupBy(*(floor(col(axis) / cell_m).alias(f"cell_{axis}") for axis in "xy"))
        .agg(count("*").alias("sites"), count("qpv_code").alias("zone_sites"))
    )
    # Explode each cell's count to its neighbours and aggregate, which avoids a self-join.
    offsets = explode(lit([-1, 0, 1]))
    is_centre_cell = (col("dx") == 0) & (col("dy") == 0)
    return (
        cells.withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(
            *(
                try_add(f"cell_{axis}", f"d{axis}").alias(f"cell_{axis}")
                for axis in "xy"
            )
        )
        .agg(
            F.sum(when(is_centre_cell, col("sites"))).alias("active_count"),
            F.sum(when(is_centre_cell, col("zone_sites"))).alias("zone_site_count"),
            F.sum("sites").alias("around_count"),
        )
        .dropna(subset="active_count")
    )


def count_nearby_competitors(
    establishments: DataFrame, geolocation: DataFrame, radius_m: float
) -> DataFrame:
    """Return each site's competitor count within ``radius_m`` and the distance to the nearest.

    Competitors share the site's activity but not its owner. To avoid enumerating pairs, the
    owner's sites are subtracted from all same-activity sites in range. Each site is therefore
    indexed twice: with weight 1 in the global scope, and with weight -1 in its owner's scope.
    """
    classified = filter_active(establishments).dropna(subset=["siren", ACTIVITY])
    geolocated = located_sites(classified, geolocation, "siren", "activity")
    points = materialize(
        geolocated.selectExpr("siret AS id", "siren", "activity", "x", "y")
    )
    global_scope = points.withColumn("scope", lit("all"))
    all_scopes = global_scope.union(
        points.withColumn("scope", concat(lit("own "), "siren"))
    )
    weight = when(col("scope") == "all", 1).otherwise(-1)
    index = PointIndex(
        all_scopes.withColumnRenamed("siren", "label"),
        ["activity", "scope"],
        radius_m,
        weight,
    )

    counts = index.weight_within(all_scopes)
    nearest = index.nearest_distance(global_scope, unlike="siren")
    return counts.join(nearest, "id", "left").toDF(
        "siret", "competitor_count", "nearest_m"
    )


def find_largest_network(establishments: DataFrame) -> str | None:
    """Return the siren with the most sites of any status, or None if no site has an owner."""
    counts = (
        select_sites(establishments.dropna(subset="siren"), "siren")
        .groupBy("siren")
        .count()
    )
    largest = counts.orderBy(desc("count"), "siren").first()
    return largest.siren if largest else None


def find_nearest_branches(
    establishments: DataFrame, geolocation: DataFrame, network: str | None
) -> DataFrame:
    """Find the nearest branch, at any distance, for each district site outside the network."""
    is_branch = coalesce(col("siren") == lit(network), lit(False))
    geolocated = located_sites(filter_active(establishments), geolocation, "siren")
    relevant_sites = materialize(
        geolocated.filter(is_branch | col("qpv_code").isNotNull())
    )

    prospects = relevant_sites.filter(~is_branch).selectExpr("siret AS id", "x", "y")
    branches = relevant_sites.filter(is_branch).withColumnRenamed("siret", "label")
    nearest = find_nearest_neighbours(branches, prospects, 3, _INITIAL_SEARCH_RADIUS_M)
    return nearest.selectExpr(
        "id AS siret", "label AS branch_siret", "distance AS distance_m"
    )


def cluster_sites(
    establishments: DataFrame, geolocation: DataFrame, radius_m: float, min_sites: int
) -> DataFrame:
    """Return each site's role and density cluster, identified by its smallest core siret."""
    points = located_sites(filter_active(establishments), geolocation).selectExpr(
        "siret AS id", "x", "y"
    )
    return find_density_clusters(points, radius_m, min_sites).toDF(
        "siret", "site_role", "cluster_siret"
    )
