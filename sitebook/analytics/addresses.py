"""Address reports: vacancy periods and addresses shared by unusually many owners."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, datediff, lit

from sitebook.plans.sites import (
    ADDRESS_FIELDS,
    filter_active,
    site_field,
    select_sites_with_district,
)


def vacancy_spells(establishments: DataFrame) -> DataFrame:
    """Return the gaps between occupancy intervals at each address.

    Intervals with the same start date are merged first, which also removes duplicate rows. This
    limits each address's window partition to one row per day, regardless of its site count.
    """
    occupancy_df = (
        establishments.select(*map(site_field, (*ADDRESS_FIELDS, "created", "closed")))
        .withColumn("until", coalesce("closed", lit(date.max)))
        .filter(col("closed").isNull() | (col("closed") > col("created")))
        .dropna(subset=[*ADDRESS_FIELDS, "created"])
        .groupBy(*ADDRESS_FIELDS, col("created").alias("reoccupied_on"))
        .agg(F.max("until").alias("until"))
    )
    address_window = Window.partitionBy(*ADDRESS_FIELDS).orderBy("reoccupied_on")
    vacant_from = F.max("until").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occupancy_df.select(
            *ADDRESS_FIELDS, vacant_from.alias("vacant_from"), "reoccupied_on"
        )
        .withColumn("vacant_days", datediff("reoccupied_on", "vacant_from"))
        .filter(col("vacant_days") > 0)
        .withColumnRenamed("postal_area", "code_postal")
    )


def address_hubs(
    establishments: DataFrame, geolocation: DataFrame, min_owners: int
) -> DataFrame:
    """Return addresses where at least ``min_owners`` distinct owners have an active site."""
    return (
        select_sites_with_district(
            filter_active(establishments), geolocation, "siren", *ADDRESS_FIELDS
        )
        .dropna(subset=ADDRESS_FIELDS)
        .groupBy(*ADDRESS_FIELDS)
        .agg(
            count_distinct("siren").alias("owner_count"),
            count("*").alias("active_count"),
            count("qpv_code").alias("zone_site_count"),
        )
        .filter(col("owner_count") >= min_owners)
        .withColumnRenamed("postal_area", "code_postal")
    )
