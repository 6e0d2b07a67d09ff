"""Change detection between the previous snapshot and the current data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from sitebook.functions.text import as_text
from sitebook.layout import POSTAL_CODE, STATE
from sitebook.maintenance.records import (
    union_stock_and_updates,
    precedence,
    to_stock_records,
)
from sitebook.operators.joins import prefilter_by_keys
from sitebook.plans.sites import (
    filter_active,
    get_site_districts,
    opened_within,
    site_field,
    select_sites,
    min_district_code,
)

MONITORED_COLUMNS = (
    STATE,
    "dateDebut",
    "numeroVoieEtablissement",
    "libelleVoieEtablissement",
    POSTAL_CODE,
    "libelleCommuneEtablissement",
)


def detect_field_changes(establishments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per site and monitored column whose current value differs from the stock.

    A site missing from the stock produces a single row, for the column ``siret``.
    """
    affected_stock = prefilter_by_keys(
        to_stock_records(establishments), updates, "siret"
    )
    old, new = col("old"), col("new")
    record_pairs = _get_latest_records(updates, "new").join(
        _get_latest_records(affected_stock, "old"), "siret", "left"
    )

    def build_change(column_name: str, old_value: Column, new_value: Column) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    insert_changes = array(
        build_change("siret", lit(None).cast("string"), col("siret"))
    )
    update_changes = array(
        *(build_change(name, old[name], new[name]) for name in MONITORED_COLUMNS)
    )
    changes = when(old.isNull(), insert_changes).when(
        new.precedence > old.precedence, update_changes
    )
    has_changed = ~col("old_value").eqNullSafe(col("new_value"))
    return record_pairs.select("siret", inline(changes)).filter(has_changed)


def _get_latest_records(records: DataFrame, output_col: str) -> DataFrame:
    monitored_cols = (as_text(column).alias(column) for column in MONITORED_COLUMNS)
    record = struct(precedence().alias("precedence"), *monitored_cols)
    return records.groupBy("siret").agg(F.max(record).alias(output_col))


def detect_district_changes(
    establishments: DataFrame, old_release: DataFrame, new_release: DataFrame
) -> DataFrame:
    """Return active sites present in both geolocation releases whose district changed."""
    old_districts = old_release.groupBy("siret").agg(
        min_district_code().alias("old_code")
    )
    new_districts = new_release.groupBy("siret").agg(
        min_district_code().alias("new_code")
    )
    old, new = col("old_code"), col("new_code")
    changed_sites = old_districts.join(new_districts, "siret").filter(
        ~old.eqNullSafe(new)
    )
    change_type = (
        when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("switched")
    )
    return (
        select_sites(filter_active(establishments), "siren")
        .join(changed_sites, "siret")
        .withColumn("change_type", change_type)
    )


def detect_prospect_changes(
    establishments: DataFrame,
    updates: DataFrame,
    geolocation: DataFrame,
    since: date,
    as_of: date,
    max_years: int,
) -> DataFrame:
    """Return sites that ``joined`` or ``left`` the list of recently opened district prospects.

    Compares the list built from the stock on ``since`` with the list built from the current
    records on ``as_of``, so consumers can apply just the delta to their copy. ``obstacle`` is
    the reason a site was excluded from the old list or is excluded from the new one.
    """
    old_reason = _exclusion_reason(since, max_years)
    new_reason = _exclusion_reason(as_of, max_years)
    # Without an update, a site's eligibility can only change because of its age.
    changed_by_age = establishments.filter(old_reason.isNull() != new_reason.isNull())
    candidates = changed_by_age.union(
        prefilter_by_keys(establishments, updates, "siret")
    )
    is_stock_record = col("update_id").isNull()
    baseline_reason = when(
        bool_or(is_stock_record), F.max(when(is_stock_record, old_reason))
    ).otherwise("not_registered")
    is_prospect = col("now").isNull()
    return (
        union_stock_and_updates(candidates, updates)
        .groupBy(site_field("siret"))
        .agg(
            baseline_reason.alias("then"), max_by(new_reason, precedence()).alias("now")
        )
        .filter(col("then").isNull() != is_prospect)
        .join(get_site_districts(geolocation), "siret")
        .select(
            "siret",
            "qpv_code",
            when(is_prospect, "joined").otherwise("left").alias("change_type"),
            coalesce("then", "now").alias("obstacle"),
        )
    )


def _exclusion_reason(as_of: date, max_years: int) -> Column:
    """Return the first reason a raw record is not a prospect, or null if it is eligible."""
    return (
        when(~site_field("is_active"), "not_active")
        .when(~site_field("is_public"), "opted_out")
        .when(~opened_within(max_years, as_of).eqNullSafe(True), "not_young")
    )
