"""Uniqueness and referential integrity checks for the snapshots' join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from sitebook.functions.text import as_text
from sitebook.layout import CEASED
from sitebook.operators.joins import skew_aware_join, prefilter_by_keys
from sitebook.plans.sites import filter_active, site_field, select_sites


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key_value`` with its total and distinct row counts.

    A ``version_count`` of 1 means exact duplicates; a higher count means conflicting rows. Keys
    are counted first to reduce the number of full rows that are shuffled and compared.
    """
    non_null_df = df.filter(col(key).isNotNull())
    duplicate_keys = non_null_df.groupBy(key).count().filter(col("count") > 1)
    candidates = prefilter_by_keys(non_null_df, duplicate_keys, key)
    versions = candidates.groupBy(*df.columns).agg(count("*").alias("_n"))
    return (
        versions.groupBy(as_text(key).alias("key_value"))
        .agg(F.sum("_n").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def find_unmatched_keys(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return each ``id_value`` with no match in a related snapshot, and its ``problem`` type."""
    site_ids = establishments.select(site_field("siret"), site_field("siren"))
    unit_ids = legal_units.select(site_field("siren")).distinct()
    orphan_sites = skew_aware_join(
        site_ids, unit_ids, "siren", "left_anti", spread_by=["siret"]
    )
    sites_without_unit = orphan_sites.selectExpr(
        "'site_without_unit' AS problem", "siret AS id_value"
    )
    units_without_site = _key_symmetric_difference(
        unit_ids, site_ids, "siren", "unit_without_site", None
    )
    geolocation_mismatches = _key_symmetric_difference(
        site_ids,
        geolocation,
        "siret",
        "site_without_geolocation",
        "geolocation_without_site",
    )
    return (
        sites_without_unit.distinct()
        .unionByName(units_without_site)
        .unionByName(geolocation_mismatches)
    )


def _key_symmetric_difference(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_only_label: str,
    right_only_label: str | None,
) -> DataFrame:
    """Return keys found in only one table. One aggregation handles both sides and duplicates."""
    tagged_keys = left.select(
        as_text(key).alias("id_value"), lit(True).alias("on_left")
    ).union(right.select(as_text(key), lit(False)))
    problem = when(bool_and("on_left"), left_only_label).when(
        ~bool_or("on_left"), right_only_label
    )
    return tagged_keys.groupBy("id_value").agg(problem.alias("problem")).dropna()


def find_head_office_problems(
    establishments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Find owners of active sites that lack exactly one active head office or are marked ceased."""
    active_site_counts = (
        select_sites(filter_active(establishments), "siren", "is_head_office")
        .filter(col("siren").isNotNull())
        .groupBy("siren")
        .agg(
            count("*").alias("active_count"),
            count_if("is_head_office").alias("head_office_count"),
        )
    )
    ceased_units = (
        legal_units.filter(col("etatAdministratifUniteLegale") == CEASED)
        .groupBy(site_field("siren"))
        .agg(lit(True).alias("unit_ceased"))
    )
    joined_df = active_site_counts.join(ceased_units, "siren", "left").fillna(
        {"unit_ceased": False}
    )
    return joined_df.filter((col("head_office_count") != 1) | col("unit_ceased"))
