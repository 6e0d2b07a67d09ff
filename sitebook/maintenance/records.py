"""Resolve each site's current record from the stock snapshot and the update feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, struct, when

from sitebook.functions.dates import epoch_seconds
from sitebook.layout import UPDATED_AT
from sitebook.operators.joins import prefilter_sorted_by_keys
from sitebook.operators.rows import last_per_key

# Columns that order a site's records by precedence.
VERSION_COLUMNS = (UPDATED_AT, "update_id")


def precedence() -> Column:
    """Return the sort key (update timestamp, then update id), highest for the current record.

    Nulls sort first, so a null timestamp ranks lowest, and a stock record, which has no
    update id, ranks below any update with the same timestamp.
    """
    return struct(*VERSION_COLUMNS)


def to_stock_records(establishments: DataFrame) -> DataFrame:
    """Add a null ``update_id`` to stock rows so they can be ranked against updates."""
    return establishments.withColumn("update_id", lit(None).cast("long"))


def union_stock_and_updates(establishments: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the stock and the update feed without deduplicating."""
    return establishments.unionByName(updates, allowMissingColumns=True)


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the highest-precedence record for each siret."""
    return last_per_key(records, "siret", precedence())


def get_newer_records(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each siret's latest update if it supersedes the stored record or the siret is new.

    Stale, replayed and already applied updates are filtered out, which makes merges idempotent
    and independent of how the feed is batched or ordered.
    """
    versions = prefilter_sorted_by_keys(
        stored.select("siret", *VERSION_COLUMNS), updates, "siret"
    )
    latest_stored = versions.groupBy("siret").agg(F.max(precedence()).alias("_stored"))
    return (
        get_current_records(updates)
        .join(latest_stored, "siret", "left")
        .filter(col("_stored").isNull() | (precedence() > col("_stored")))
        .drop("_stored")
    )


def assign_arrival_batch(feed: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a 0-based id that splits a stored feed into similar-sized batches by arrival time."""
    arrival_seconds = epoch_seconds(col(arrival_col))
    quantiles = [batch_id / num_batches for batch_id in range(num_batches)]
    lower_bounds = (
        feed.agg(percentile_approx(arrival_seconds, quantiles)).first()[0] or []
    )
    return sum(
        (when(arrival_seconds > bound, 1).otherwise(0) for bound in lower_bounds[1:]),
        lit(0),
    )
