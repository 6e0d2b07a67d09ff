"""Approximate aggregations using fixed-size sketches, for metrics computed on every snapshot."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from sitebook.functions.dates import age_in_days
from sitebook.layout import WHOLE_COUNTRY
from sitebook.plans.sites import (
    filter_active,
    site_field,
    select_sites,
    select_sites_with_district,
)

# Each sketch retains at most 2**14 hashes. Counts are exact up to that many owners and have a
# standard error of 0.8% above it.
_OWNER_SKETCH_BITS = 14

# The relative rank error within a group is at most 1 / accuracy.
_AGE_SKETCH_ACCURACY = 2_000

# Pre-merge frequent-items sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def build_owner_sketches(
    establishments: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Count active sites and build a theta sketch of owners per department and district status."""
    return (
        select_sites_with_district(
            filter_active(establishments), geolocation, "siren", "department"
        )
        .groupBy("department", "is_qpv")
        .agg(
            count("*").alias("active_count"),
            theta_sketch_agg("siren", _OWNER_SKETCH_BITS).alias("owners"),
        )
    )


def estimate_distinct_owners(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct owners per sketch and nationally, deduplicating across departments."""
    national_df = sketches_df.groupBy("is_qpv").agg(
        lit(WHOLE_COUNTRY).alias("department"),
        F.sum("active_count").alias("active_count"),
        theta_union_agg("owners", _OWNER_SKETCH_BITS).alias("owners"),
    )
    estimate = theta_sketch_estimate("owners").alias("owner_estimate")
    return sketches_df.unionByName(national_df).select(
        "department", "is_qpv", "active_count", estimate
    )


def estimate_age_percentiles(
    establishments: DataFrame, levels: Sequence[int], as_of: date
) -> DataFrame:
    """Compute approximate percentiles of site age in days for each activity division."""
    age = age_in_days(col("created"), col("closed"), as_of)
    percentiles = percentile_approx(
        age, [level / 100 for level in levels], _AGE_SKETCH_ACCURACY
    )
    age_by_level = map_from_arrays(lit(list(levels)), "ages")
    return (
        select_sites(establishments, "division", "created", "closed")
        .dropna(subset="created")
        .groupBy("division")
        .agg(count("*").alias("site_count"), percentiles.alias("ages"))
        .select(
            "division",
            "site_count",
            explode(age_by_level).alias("percent_level", "age_days"),
        )
        .select("division", "percent_level", "site_count", "age_days")
    )


def find_frequent_owners(establishments: DataFrame, min_share: float) -> DataFrame:
    """Return every SIREN with at least ``min_share`` of the rows, and none below half that share.

    A single scan builds a frequent-items sketch per partition without shuffling input rows. With
    n counters, the error is below 3.5 / n of the row count (here ``min_share / 4``), so the
    threshold can safely be set midway between ``min_share / 2`` and ``min_share``.
    """
    num_counters = ceil(14 / min_share)
    top_k = ceil(2 / min_share)
    partial_sketches_df = (
        establishments.select(site_field("siren"))
        .dropna()
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(siren, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
    merged_df = partial_sketches_df.groupBy(lit(WHOLE_COUNTRY)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates_df = merged_df.select(
        frequent_items.alias("siren", "row_estimate"), "total_rows"
    )
    return estimates_df.filter(
        col("row_estimate") >= 0.75 * min_share * col("total_rows")
    )
