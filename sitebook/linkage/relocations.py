"""Infer relocations by matching closures to sites the owner opened around the same date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    datediff,
    expr,
    flatten,
    get,
    isnull,
    sort_array,
    struct,
    transform,
    when,
)

from sitebook.operators.joins import skew_aware_join
from sitebook.operators.rows import first_per_group
from sitebook.plans.sites import select_sites_with_district
from sitebook.storage import materialize

_OWNER_DAY_KEYS = ["siren", "day"]


def infer_relocations(
    establishments: DataFrame, geolocation: DataFrame, max_gap_days: int
) -> DataFrame:
    """Match each closed site to the owner's other site that opened closest to the closure date.

    To avoid joining each closure to all of the owner's openings, this builds a per-owner timeline
    with one row per event date and reads the nearest openings from adjacent rows.
    """
    sites_with_owner = establishments.dropna(subset="siren")
    sites = materialize(
        select_sites_with_district(
            sites_with_owner, geolocation, "siren", "created", "closed"
        )
    )
    closures, openings = (
        sites.dropna(subset=date_col).select(
            "siren", col(date_col).alias("day"), "siret", "qpv_code"
        )
        for date_col in ("closed", "created")
    )

    shortlists = _nearest_openings(
        openings, closures.select(*_OWNER_DAY_KEYS).distinct()
    )
    joined = skew_aware_join(
        closures, shortlists, _OWNER_DAY_KEYS, "inner", spread_by=["siret"]
    )
    best_match = get(
        F.filter("shortlist", lambda opening: opening.siret != col("siret")), 0
    )
    return (
        joined.withColumn("winner", best_match)
        .filter(col("winner.distance") <= max_gap_days)
        .select(
            col("siret").alias("old_siret"),
            col("winner.siret").alias("new_siret"),
            "siren",
            col("winner.gap").alias("gap_days"),
            col("qpv_code").alias("old_code"),
            col("winner.qpv_code").alias("new_code"),
        )
    )


def _nearest_openings(openings: DataFrame, closure_dates: DataFrame) -> DataFrame:
    """Return a ``shortlist`` of the two nearest openings for each owner and closure date.

    Two are enough because at most one can be the closed site itself. The candidates are the two
    smallest sirets opened on that date and on each of the two opening dates before and after it.
    """
    candidates = first_per_group(
        openings, _OWNER_DAY_KEYS, ["siret"], 2, "place"
    ).select(
        *_OWNER_DAY_KEYS, "place", struct("day", "siret", "qpv_code").alias("opening")
    )
    top_two = array(
        *(F.min(when(col("place") == rank, col("opening"))) for rank in (1, 2))
    )
    timeline = (
        candidates.unionByName(closure_dates, allowMissingColumns=True)
        .groupBy(*_OWNER_DAY_KEYS)
        .agg(
            when(count("opening") > 0, top_two).alias("opened"),
            bool_or(isnull("opening")).alias("has_closure"),
        )
    )
    adjacent_openings = [
        expr(
            f"{window_fn}(opened, {offset}) IGNORE NULLS OVER (PARTITION BY siren ORDER BY day)"
        )
        for window_fn in ("lag", "lead")
        for offset in (1, 2)
    ]

    def to_sortable_struct(opening: Column) -> Column:
        gap = datediff(opening.day, "day")
        return struct(
            F.abs(gap).alias("distance"),
            opening.siret.alias("siret"),
            gap.alias("gap"),
            opening.qpv_code.alias("qpv_code"),
        )

    nearby = array_compact(flatten(array_compact("nearby")))
    by_distance = sort_array(transform(nearby, to_sortable_struct))
    return (
        timeline.withColumn("nearby", array("opened", *adjacent_openings))
        .filter("has_closure")
        .select(*_OWNER_DAY_KEYS, F.slice(by_distance, 1, 2).alias("shortlist"))
    )
