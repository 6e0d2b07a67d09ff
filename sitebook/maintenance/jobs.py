"""Incremental maintenance jobs that run on a folder of register tables.

Jobs that persist a table write it to ``output_dir``, which defaults to a new folder in the
cluster's shared folder. Rerunning with the same folder resumes from the stored state.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import (
    ACTIVITY,
    UPDATED_AT,
    FEED_DATE,
    POSTAL_CODE,
    STATE,
    STOCK_DATE,
)
from sitebook.maintenance.changes import (
    detect_district_changes,
    detect_field_changes,
    detect_prospect_changes,
)
from sitebook.maintenance.history import build_site_history, count_stock_as_of
from sitebook.maintenance.opt_outs import ContactStore
from sitebook.maintenance.records import assign_arrival_batch
from sitebook.maintenance.stores import (
    EstablishmentStore,
    ExtractStore,
    GeolocationStore,
)
from sitebook.plans.extract import Enrichment
from sitebook.sinks.tables import VersionedTable
from sitebook.sources.snapshots import Register
from sitebook.storage import output_folder


def upsert_establishments(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the update feed in batches into a stored table of current site records."""
    register = Register(spark, data_dir)
    store = EstablishmentStore(output_folder(spark, output_dir, "establishments"))
    store.load(register.establishments)
    arrival_batch = assign_arrival_batch(register.updates, "received_at", batches)
    for batch_id in range(batches):
        store.merge(register.updates.filter(arrival_batch == batch_id))
    return store.read().select(
        "siret",
        "siren",
        STATE,
        "dateDebut",
        POSTAL_CODE,
        ACTIVITY,
        UPDATED_AT,
        "update_id",
    )


def refresh_extract_incrementally(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = FEED_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh a stored national extract by enriching only the updated sites."""
    register = Register(spark, data_dir)
    enrichment = Enrichment(
        register.legal_units, register.geolocation, register.labels, as_of
    )
    store = ExtractStore(
        output_folder(spark, output_dir, "national-extract"), enrichment
    )
    store.load(register.establishments)
    store.refresh(register.updates)
    return store.read()


def merge_geolocation_release(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest geolocation release into a table initialized from the prior release."""
    register = Register(spark, data_dir)
    store = GeolocationStore(output_folder(spark, output_dir, "geolocation"))
    store.load(register.prior_geolocation)
    store.merge(register.geolocation)
    return store.read()


def purge_opted_out_sites(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Delete sites that have opted out of publication from a stored contact table."""
    register = Register(spark, data_dir)
    store = ContactStore(output_folder(spark, output_dir, "contacts"))
    store.load(register.establishments)
    store.purge(register.establishments, register.updates, register.legal_units)
    return store.read()


def establishment_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each site's state, postal code and activity."""
    register = Register(spark, data_dir)
    history = VersionedTable(output_folder(spark, output_dir, "history"))
    history.rewrite(build_site_history(register.establishments, register.updates))
    return history.read()


def establishment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes made by the update feed since the stock snapshot."""
    register = Register(spark, data_dir)
    return detect_field_changes(register.establishments, register.updates)


def prospect_list_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = STOCK_DATE,
    as_of: date = FEED_DATE,
    max_years: int = 3,
) -> DataFrame:
    """List the sites to add to or remove from last month's prospect list."""
    register = Register(spark, data_dir)
    return detect_prospect_changes(
        register.establishments,
        register.updates,
        register.geolocation,
        since,
        as_of,
        max_years,
    )


def zone_changes_between_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active sites that entered, left or switched districts between two releases."""
    register = Register(spark, data_dir)
    return detect_district_changes(
        register.establishments, register.prior_geolocation, register.geolocation
    )


def active_stock_as_known(
    spark: SparkSession, data_dir: str, *, first_day: date = STOCK_DATE, weeks: int = 5
) -> DataFrame:
    """Compute weekly point-in-time site counts per department, based on record arrival time."""
    register = Register(spark, data_dir)
    as_of_dates = [first_day + timedelta(weeks=week) for week in range(weeks)]
    return count_stock_as_of(register.establishments, register.updates, as_of_dates)
