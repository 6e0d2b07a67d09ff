"""Prospect lists and business statistics for priority districts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    grouping_id,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from sitebook.functions.codes import commune_department
from sitebook.functions.dates import DAYS_PER_YEAR, days_to_years
from sitebook.layout import ACTIVITY, CLOSED
from sitebook.operators.columns import move_columns_to_front
from sitebook.operators.joins import skew_aware_join, materialize_if_large
from sitebook.operators.rows import first_per_group
from sitebook.plans.extract import with_district_label, with_owner_name
from sitebook.plans.prepare import get_owner_names
from sitebook.plans.sites import (
    filter_active,
    district_sites,
    opened_within,
    site_field,
    select_sites_with_district,
)
from sitebook.storage import materialize


def find_recent_prospects(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocation: DataFrame,
    labels: DataFrame | None,
    as_of: date,
    max_years: int,
) -> DataFrame:
    """Return active, public district sites opened in the ``max_years`` years up to ``as_of``."""
    is_recent = opened_within(max_years, as_of)
    eligible_df = filter_active(establishments).filter(
        site_field("is_public") & is_recent
    )
    prospects_df = materialize_if_large(
        district_sites(eligible_df, geolocation, "siren", "code_postal", "created")
    )
    enriched_df = with_owner_name(
        prospects_df, get_owner_names(legal_units, wanted_by=prospects_df)
    )
    return with_district_label(enriched_df, labels).select(
        "siret",
        "siren",
        "raison_sociale",
        "code_postal",
        col("created").alias("dateCreationEtablissement"),
        days_to_years(datediff(lit(as_of), "created")).alias("age_entreprise"),
        "qpv_code",
        "nom_qpv",
    )


def summarize_districts(
    establishments: DataFrame,
    geolocation: DataFrame,
    labels: DataFrame | None,
    as_of: date,
) -> DataFrame:
    """Summarize each district's sites, with counts by administrative status.

    Head office count, owner count and mean age cover active sites only.
    """
    sites_df = district_sites(
        establishments,
        geolocation,
        "siren",
        "state",
        "is_active",
        "is_head_office",
        "created",
    )
    is_active = col("is_active")
    days_open = when(is_active, datediff(lit(as_of), "created"))
    summary_df = sites_df.groupBy("qpv_code").agg(
        count("*").alias("site_count"),
        count_if(is_active).alias("active_count"),
        count_if(col("state") == CLOSED).alias("closed_count"),
        count_if(is_active & col("is_head_office")).alias("head_office_count"),
        count_distinct(when(is_active, col("siren"))).alias("owner_count"),
        (avg(days_open) / DAYS_PER_YEAR).alias("mean_age"),
    )
    return move_columns_to_front(
        with_district_label(summary_df, labels), ["qpv_code", "nom_qpv"]
    )


def territory_totals(establishments: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Roll up active sites, owners and in-district share by commune, department and country."""
    sites_df = select_sites_with_district(
        filter_active(establishments), geolocation, "siren", "commune_code"
    )
    levels = lit(["commune", "department", "country"])
    totals_df = (
        sites_df.withColumn("department", commune_department(col("commune_code")))
        .rollup("department", "commune_code")
        .agg(
            get(levels, bit_count(grouping_id())).alias("area_level"),
            count("*").alias("active_count"),
            count("qpv_code").alias("zone_count"),
            count_distinct("siren").alias("owner_count"),
        )
    )
    # A rollup of empty input has no grand total, so add a placeholder to guarantee a country row.
    country_df = sites_df.sparkSession.sql("SELECT 'country' AS area_level")
    return (
        totals_df.unionByName(country_df, allowMissingColumns=True)
        .groupBy("area_level", "department", "commune_code")
        .agg(
            zeroifnull(F.sum("active_count")).alias("active_count"),
            zeroifnull(F.sum("zone_count")).alias("zone_count"),
            (F.sum("zone_count") / F.sum("active_count")).alias("zone_share"),
            zeroifnull(F.sum("owner_count")).alias("owner_count"),
        )
    )


def rank_top_owners(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocation: DataFrame,
    per_district: int,
) -> DataFrame:
    """Return each district's top owners by active site count, breaking ties by lowest SIREN."""
    site_counts_df = (
        district_sites(
            filter_active(establishments).dropna(subset="siren"), geolocation, "siren"
        )
        .groupBy("qpv_code", "siren")
        .agg(count("*").alias("active_count"))
    )
    sort_keys = [desc("active_count"), "siren"]
    top_owners_df = materialize(
        first_per_group(
            site_counts_df, ["qpv_code"], sort_keys, per_district, "owner_rank"
        )
    )
    return top_owners_df.join(
        get_owner_names(legal_units, wanted_by=top_owners_df), "siren", "left"
    ).select("qpv_code", "owner_rank", "siren", "raison_sociale", "active_count")


def location_quotients(establishments: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Compute each division's share of a district's active sites relative to its national share."""
    classified_df = filter_active(establishments).dropna(subset=ACTIVITY)
    counts_df = materialize(
        select_sites_with_district(classified_df, geolocation, "division")
        .groupBy("qpv_code", "division")
        .agg(count("*").alias("active_count"))
    )
    active_count = col("active_count")
    total = lit(counts_df.agg(F.sum(active_count)).first()[0])
    national_df = counts_df.groupBy("division").agg(
        (F.sum(active_count) / total).alias("national_share")
    )
    # Each window partition has one row per division, regardless of the district's site count.
    district_df = counts_df.dropna(subset="qpv_code").withColumn(
        "zone_share",
        active_count / F.sum(active_count).over(Window.partitionBy("qpv_code")),
    )
    quotient = col("zone_share") / col("national_share")
    return skew_aware_join(
        district_df, national_df, "division", spread_by=["qpv_code"]
    ).select(
        *district_df.columns, "national_share", quotient.alias("location_quotient")
    )


def stratified_sample(
    establishments: DataFrame, geolocation: DataFrame, per_department: int, seed: int
) -> DataFrame:
    """Sample active district sites uniformly within each department and add sample weights.

    Sites are ranked by a seeded hash of their SIRET, so the sample is independent of
    row order and partitioning.
    """
    population_df = district_sites(
        filter_active(establishments), geolocation, "department"
    )
    sort_keys = [xxhash64(lit(seed), "siret"), "siret"]
    sample_df = first_per_group(
        population_df, ["department"], sort_keys, per_department, "draw_number"
    )
    strata_df = population_df.groupBy(col("department").alias("stratum")).agg(
        count("qpv_code").alias("stratum_size")
    )
    stratum_size = col("stratum_size")
    return sample_df.join(
        strata_df, col("department").eqNullSafe(col("stratum"))
    ).select(
        "department",
        "draw_number",
        "siret",
        "qpv_code",
        stratum_size,
        (stratum_size / least(stratum_size, lit(per_department))).alias(
            "sample_weight"
        ),
    )
