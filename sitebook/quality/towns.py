"""Standardize town name spelling across the sites of each commune."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct

from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import site_field, select_sites


def standardize_town_names(establishments: DataFrame) -> DataFrame:
    """Return each site's ``ville`` alongside the most frequent spelling in its commune.

    Ties go to the spelling that sorts first. Sites without a commune code keep their own spelling.
    """
    towns = select_sites(establishments, "commune_code", "ville")
    name_counts = (
        towns.dropna(subset=["commune_code", "ville"])
        .groupBy("commune_code", "ville")
        .count()
    )
    most_frequent_names = name_counts.groupBy("commune_code").agg(
        min_by("ville", struct(-col("count"), "ville")).alias("usual_ville")
    )
    communes = establishments.select(site_field("commune_code"))
    joined_df = skew_aware_join(
        towns,
        most_frequent_names,
        "commune_code",
        spread_by=["siret"],
        left_keys=communes,
    )
    canonical_name = coalesce("usual_ville", "ville")
    return joined_df.select(
        "siret",
        "commune_code",
        "ville",
        canonical_name.alias("usual_ville"),
        (~canonical_name.eqNullSafe(col("ville"))).alias("changed"),
    )
