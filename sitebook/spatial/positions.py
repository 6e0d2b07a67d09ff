"""Impute and validate the coordinates in a geolocation release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from sitebook.functions.geometry import finite, length
from sitebook.functions.projection import lambert93_latitude, lambert93_longitude
from sitebook.operators.joins import skew_aware_join
from sitebook.operators.quantiles import exact_medians
from sitebook.plans.sites import (
    ADDRESS_FIELDS,
    filter_active,
    has_mainland_point,
    select_sites,
    min_mainland_point,
)
from sitebook.spatial.outlines import has_degrees
from sitebook.storage import materialize

# Keys for matching a site to its neighbours, ordered from most to least specific.
_LOCATION_KEYS_BY_LEVEL = {
    "address": ADDRESS_FIELDS,
    "street": ("postal_area", "street_name"),
    "commune": ("commune_code",),
}


def fill_missing_lon_lat(geolocation: DataFrame) -> DataFrame:
    """Return each row's longitude and latitude, converting from Lambert-93 where missing."""
    x, y = col("x"), col("y")

    def with_fallback(original, converted):
        return when(has_degrees(), original).when(has_mainland_point(), converted)

    return geolocation.select(
        "siret",
        with_fallback(col("x_longitude"), lambert93_longitude(x, y)).alias("longitude"),
        with_fallback(col("y_latitude"), lambert93_latitude(x, y)).alias("latitude"),
        with_fallback("given", "converted").otherwise("missing").alias("origin"),
    )


def find_outlier_points(geolocation: DataFrame, max_distance_m: float) -> DataFrame:
    """Return mainland points more than ``max_distance_m`` from their commune's centre.

    The centre is the median on each axis, which is robust to the outliers themselves.
    """
    commune_col = "plg_code_commune"
    geolocated = geolocation.filter(has_mainland_point()).select(
        "siret", commune_col, "x", "y"
    )
    points = materialize(geolocated.dropna().distinct())
    centres = _median_centres(points, [commune_col])
    distance = length(col("x") - col("centre_x"), col("y") - col("centre_y"))
    return (
        skew_aware_join(points, centres, commune_col, "inner", spread_by=["siret"])
        .select(*points.columns, distance.alias("distance_m"))
        .filter(col("distance_m") > max_distance_m)
    )


def impute_positions(establishments: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Impute Lambert-93 points from geolocated neighbours for active sites with no position.

    Uses the median point of the active sites at the same address, falling back to the street
    and then the commune. ``matched_on`` and ``neighbour_count`` indicate its reliability.
    """
    locations = materialize(_get_site_locations(establishments, geolocation))
    keys = ["breadth", "place"]
    neighbours = locations.dropna(subset="x")
    counts = neighbours.groupBy(*keys).agg(count("*").alias("neighbour_count"))
    best_matches = materialize(
        skew_aware_join(
            locations.filter(isnull("x")), counts, keys, "inner", spread_by=["siret"]
        )
        .groupBy("siret")
        .agg(F.min(struct(*counts.columns)).alias("best"))
        .select("siret", "best.*")
    )
    matched_keys = best_matches.select(*keys).distinct()
    points = skew_aware_join(
        neighbours, matched_keys, keys, "left_semi", spread_by=["siret"]
    )
    centres = _median_centres(materialize(points), keys)
    matched_on = get(lit(list(_LOCATION_KEYS_BY_LEVEL)), "breadth").alias("matched_on")
    return skew_aware_join(
        best_matches, centres, keys, "inner", spread_by=["siret"]
    ).select(
        "siret",
        col("centre_x").alias("x"),
        col("centre_y").alias("y"),
        matched_on,
        "neighbour_count",
    )


def _get_site_locations(establishments: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Return the location keys (``place``) of active sites with a mainland point or no position."""
    has_position = has_degrees() | (finite(col("x")) & finite(col("y")))
    positions = (
        geolocation.filter(has_position)
        .groupBy("siret")
        .agg(min_mainland_point().alias("point"))
    )
    location_keys = (
        when(concat(*key_cols).isNotNull(), to_json(array(*key_cols)))
        for key_cols in _LOCATION_KEYS_BY_LEVEL.values()
    )
    return (
        select_sites(filter_active(establishments), *ADDRESS_FIELDS, "commune_code")
        .join(positions.withColumn("is_placed", lit(True)), "siret", "left")
        .filter(col("is_placed").isNull() | col("point").isNotNull())
        .select(
            "siret",
            "point.*",
            posexplode(array(*location_keys)).alias("breadth", "place"),
        )
        .dropna(subset="place")
    )


def _median_centres(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``centre_x`` and ``centre_y`` per group as the exact median on each axis."""
    coordinates = points.unpivot(keys, ["x", "y"], "axis", "coordinate")
    medians = exact_medians(coordinates, [*keys, "axis"], "coordinate")
    centres = medians.groupBy(*keys).pivot("axis", ["x", "y"]).max("median")
    return materialize(centres.toDF(*keys, "centre_x", "centre_y"))
