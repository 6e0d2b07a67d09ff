"""Coverage and quality audits for an extract's district status and district labels."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    when,
)

from sitebook.functions.codes import commune_department, is_district_code
from sitebook.functions.geometry import finite
from sitebook.functions.text import matches_pattern
from sitebook.layout import GEOCODING_QUALITY_LABELS, MAINLAND_EPSG
from sitebook.plans.sites import select_sites
from sitebook.sources.atlas import atlas_features

DISTRICT_CODE_FORMAT = "QN[0-9A-Z]{3}[0-9]{2}[A-Z]"
_CERTAIN_DISTRICT = "1"


def audit_enrichment_losses(
    establishments: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Count the sites that lose their geolocation to each extract filter, per department.

    ``zone_site_count`` counts the sites with at least one geolocation row in a priority district.
    Unless their ``outcome`` is ``kept``, the extract reports them as outside any district.
    """
    on_mainland = col("epsg").eqNullSafe(MAINLAND_EPSG)
    department = when(on_mainland, commune_department(col("plg_code_commune")))
    geolocation_by_site = geolocation.groupBy("siret").agg(
        # Departments are two-character prefixes, so the set stays small even for a skewed siret.
        collect_set(department).alias("mainland_departments"),
        bool_or(on_mainland).alias("on_mainland"),
        bool_or(is_district_code(col("plg_qp24"))).alias("in_district"),
    )
    outcome = (
        when(col("on_mainland").isNull(), "no_row")
        .when(array_contains("mainland_departments", col("department")), "kept")
        .when(col("on_mainland"), "other_commune")
        .otherwise("other_epsg")
    )
    return (
        select_sites(establishments, "department")
        .filter(col("department").isNotNull())
        .join(geolocation_by_site, "siret", "left")
        .groupBy("department", outcome.alias("outcome"))
        .agg(
            count("*").alias("site_count"),
            count_if("in_district").alias("zone_site_count"),
        )
    )


def audit_district_code_coverage(
    geolocation: DataFrame, labels: DataFrame, atlas: DataFrame
) -> DataFrame:
    """Report each district code's coverage across all sources and whether it is well formed."""
    source_dfs = [
        geolocation.selectExpr("plg_qp24 AS qpv_code", "siret"),
        labels.select("qpv_code", (col("nom_qpv") != "").alias("labelled")),
        atlas_features(atlas).selectExpr(
            "code_qp AS qpv_code", "geometry IS NOT NULL AS outlined"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .filter(is_district_code(col("qpv_code")))
        .groupBy("qpv_code")
        .agg(
            count_distinct("siret").alias("site_count"),
            (count_if("labelled") > 0).alias("has_label"),
            (count_if("outlined") > 0).alias("has_outline"),
        )
        .withColumn(
            "well_formed", matches_pattern(col("qpv_code"), DISTRICT_CODE_FORMAT)
        )
    )


def summarize_geocoding_quality(geolocation: DataFrame) -> DataFrame:
    """Return row counts by quality code and the mean positional uncertainty, per department."""
    quality = col("qualite_xy")
    precision = col("distance_precision")
    row_count = count("*")
    department = commune_department(col("plg_code_commune")).alias("department")
    return geolocation.groupBy(department).agg(
        row_count.alias("row_count"),
        *(
            count_if(quality == code).alias(f"xy_{code}")
            for code in GEOCODING_QUALITY_LABELS
        ),
        (row_count - count_if(quality.isin(*GEOCODING_QUALITY_LABELS))).alias(
            "xy_other"
        ),
        (count_if(col("qualite_qp24") == _CERTAIN_DISTRICT) / row_count).alias(
            "sure_zone_share"
        ),
        avg(when(finite(precision), precision)).alias("mean_precision_m"),
    )
