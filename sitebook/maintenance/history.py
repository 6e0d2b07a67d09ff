"""Site version history (SCD Type 2) and point-in-time counts, which snapshots do not retain."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from sitebook.layout import ACTIVITY, UPDATED_AT, POSTAL_CODE, STATE
from sitebook.maintenance.records import VERSION_COLUMNS, union_stock_and_updates
from sitebook.operators.sequences import (
    max_before,
    min_after,
    count_before,
    with_running_aggregates,
)
from sitebook.plans.sites import site_field

TRACKED_COLUMNS = (STATE, POSTAL_CODE, ACTIVITY)


def build_site_history(establishments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per period in which a site's state, postal code and activity were unchanged.

    Records with the same update timestamp are deduplicated by precedence. An update that
    changes none of the tracked columns does not create a version.
    """
    updated_sirets = updates.select("siret").distinct()
    stock = establishments.select("siret", UPDATED_AT, *TRACKED_COLUMNS).dropDuplicates(
        ["siret"]
    )
    # Most sites have no updates and therefore exactly one version, so they can skip the sort.
    unchanged_versions = stock.join(updated_sirets, "siret", "left_anti").select(
        "siret",
        col(UPDATED_AT).alias("valid_from"),
        struct(*TRACKED_COLUMNS).alias("values"),
    )
    updated_versions = _versions(
        stock.join(updated_sirets, "siret", "left_semi"), updates
    )
    return updated_versions.unionByName(
        unchanged_versions, allowMissingColumns=True
    ).select(
        "siret",
        (zeroifnull("earlier") + 1).cast("int").alias("version_number"),
        "values.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _versions(stock: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per version, with ``valid_to`` and the count of ``earlier`` versions."""
    ranked_values = struct("update_id", struct(*TRACKED_COLUMNS).alias("values"))
    deduplicated = (
        union_stock_and_updates(stock, updates)
        .groupBy("siret", col(UPDATED_AT).alias("valid_from"))
        .agg(F.max(ranked_values)["values"].alias("values"))
    )
    with_site_aggregates = partial(
        with_running_aggregates, key="siret", order=["valid_from"], keys=updates
    )

    with_previous = with_site_aggregates(
        deduplicated, previous=max_before(struct("valid_from", "values"))
    )
    has_changed = ~col("values").eqNullSafe(col("previous.values"))
    version_starts = with_previous.filter(has_changed).drop("previous")
    return with_site_aggregates(
        version_starts, earlier=count_before(), valid_to=min_after(col("valid_from"))
    )


def count_stock_as_of(
    establishments: DataFrame, updates: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Count total and active sites per department, using only records received before each date.

    A single aggregation selects each site's record for all dates, so the stock is shuffled
    only once.
    """
    record = struct(*VERSION_COLUMNS, site_field("department"), site_field("is_active"))
    records = union_stock_and_updates(establishments, updates).select(
        "siret", to_date("received_at").alias("received_on"), record.alias("record")
    )

    def get_record_as_of(as_of: date):
        is_received = col("received_on").isNull() | (col("received_on") < lit(as_of))
        latest_record = F.max(when(is_received, col("record")))
        return struct(lit(as_of).alias("known_on"), latest_record.alias("record"))

    return (
        records.groupBy("siret")
        .agg(array(*map(get_record_as_of, as_of_dates)).alias("views"))
        .select(inline("views"))
        .filter(col("record").isNotNull())
        .groupBy("known_on", "record.department")
        .agg(
            count("*").alias("site_count"),
            count_if("record.is_active").alias("active_count"),
        )
    )
