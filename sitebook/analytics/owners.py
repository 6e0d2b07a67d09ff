"""Owner-level site aggregations.

A single owner may account for a large share of the register, so sites are pre-aggregated
before shuffling by SIREN to limit skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from sitebook.plans.prepare import get_owner_names
from sitebook.plans.sites import select_sites_with_district


def owner_footprints(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Count each owner's sites and the distinct districts and departments where it is active."""
    with_siren_df = establishments.dropna(subset="siren")
    sites_df = select_sites_with_district(
        with_siren_df, geolocation, "siren", "is_active", "department", "created"
    )
    active_district, active_department = (
        when(col("is_active"), col(name)) for name in ("qpv_code", "department")
    )
    footprints_df = sites_df.groupBy("siren").agg(
        count("*").alias("site_count"),
        count_if("is_active").alias("active_count"),
        count(active_district).alias("zone_site_count"),
        count_distinct(active_district).alias("zone_count"),
        _count_distinct_departments(active_department).alias("department_count"),
        F.min("created").alias("first_created"),
    )
    enriched_df = footprints_df.join(get_owner_names(legal_units), "siren", "left")
    return enriched_df.select("siren", "raison_sociale", *footprints_df.columns[1:])


def _count_distinct_departments(department: Column) -> Column:
    """Count distinct two-digit department codes using two 64-bit bitmaps.

    This avoids a second ``count_distinct`` in the aggregation, which would triple the rows.
    """
    code = department.cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("long"), code % 64)
    low_count, high_count = (
        bit_count(bit_or(when(in_range, bitmask)))
        for in_range in (code < 64, code >= 64)
    )
    return (zeroifnull(low_count) + zeroifnull(high_count)).cast("long")


def branch_flows(establishments: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Count active branches by head office department and branch department.

    An owner's head office is its lowest SIRET with the head office flag, whether active or not.
    Sites are pre-aggregated by owner and department, which limits each owner's window
    partition to about 100 rows.
    """
    with_siren_df = establishments.dropna(subset="siren")
    sites_df = select_sites_with_district(
        with_siren_df, geolocation, "siren", "department", "is_active", "is_head_office"
    )
    flagged_df = sites_df.withColumns(
        {
            "branch": col("is_active").cast("int"),
            "zone_branch": (col("is_active") & col("is_qpv")).cast("int"),
        }
    )
    office = struct("siret", "department", "branch", "zone_branch")
    owner_departments_df = flagged_df.groupBy("siren", "department").agg(
        F.sum("branch").alias("branch"),
        F.sum("zone_branch").alias("zone_branch"),
        F.min(when(col("is_head_office"), office)).alias("office"),
    )

    head_office = col("head")
    # The head office is not a branch, so subtract it from its own department's counts.
    adjusted_counts = {
        name: col(name)
        - when(col("office.siret") == head_office.siret, head_office[name]).otherwise(0)
        for name in ("branch", "zone_branch")
    }
    return (
        owner_departments_df.withColumn(
            "head", F.min("office").over(Window.partitionBy("siren"))
        )
        .withColumns(adjusted_counts)
        .filter(head_office.isNotNull() & (col("branch") > 0))
        .groupBy(
            head_office.department.alias("head_department"),
            col("department").alias("branch_department"),
        )
        .agg(
            F.sum("branch").alias("branch_count"),
            F.sum("zone_branch").alias("zone_branch_count"),
            count("*").alias("owner_count"),
        )
    )
