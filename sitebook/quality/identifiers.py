"""Repair identifiers and postal codes with missing leading zeros or extra whitespace.

The extract matches these values exactly, so a malformed one breaks the site's owner join,
geolocation join or department filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lpad,
    regexp_replace,
    struct,
    substring,
    when,
)

from sitebook.functions.codes import commune_department
from sitebook.functions.text import as_text, matches_pattern
from sitebook.layout import POSTAL_CODE
from sitebook.operators.joins import skew_aware_join, prefilter_by_keys
from sitebook.plans.sites import site_field
from sitebook.storage import materialize

# Per column: (minimum digits in a repairable value, digits in a well-formed value).
DIGIT_COUNT_RANGES = {"siret": (6, 14), "siren": (1, 9), POSTAL_CODE: (4, 5)}


def repair_identifier(column: str) -> Column:
    """Remove whitespace and left-pad with zeros, leaving unrepairable values unchanged."""
    min_digits, width = DIGIT_COUNT_RANGES[column]
    digits = _remove_whitespace(column)
    is_repairable = matches_pattern(digits, f"[0-9]{{{min_digits},{width}}}")
    return when(is_repairable, lpad(digits, width, "0")).otherwise(as_text(column))


def propose_identifier_repairs(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return each site's proposed repairs, flagged as ``confirmed`` if reference data agrees.

    A siret is checked against the geolocation table, a siren against the legal units, and a
    postal code against the department of the site's commune.
    """
    candidates = (
        struct(
            lit(column).alias("column_name"),
            as_text(column).alias("raw_value"),
            repair_identifier(column).alias("repaired_value"),
        )
        for column in DIGIT_COUNT_RANGES
    )
    repaired_value = col("repaired_value")
    site_columns = map(site_field, ("siret", "commune_code"))
    repairs = materialize(
        establishments.select(*site_columns, inline(array(*candidates)))
        .filter(col("raw_value") != repaired_value)
        .distinct()
    )

    join_keys = ["column_name", "repaired_value"]
    sirets = geolocation.select(lit("siret"), as_text("siret"))
    reference_ids = sirets.union(
        legal_units.select(lit("siren"), as_text("siren"))
    ).toDF(*join_keys)
    filtered_ids = prefilter_by_keys(
        reference_ids, repairs, "repaired_value"
    ).distinct()
    joined_df = skew_aware_join(
        repairs,
        filtered_ids.withColumn("is_known", lit(True)),
        join_keys,
        spread_by=["siret"],
    )

    # Corsica's two departments share the postal prefix 20.
    postal_prefix = regexp_replace(
        commune_department(col("commune_code")), "2[AB]", "20"
    )
    matches_department = (col("column_name") == POSTAL_CODE) & (
        substring(repaired_value, 1, 2) == postal_prefix
    )
    is_confirmed = coalesce("is_known", matches_department, lit(False)).alias(
        "confirmed"
    )
    return joined_df.select(
        "siret", "column_name", "raw_value", repaired_value, is_confirmed
    )


def with_confirmed_repairs(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return all rows, repairing malformed values where the result exists in the register.

    A repaired siret must exist in the geolocation table, a siren in the legal units, and a postal
    code on a site in the same commune. Only the few malformed rows are joined; the rest pass through.
    """
    sites = establishments.withColumns(
        {column: as_text(column) for column in DIGIT_COUNT_RANGES}
    )
    reference_dfs = {
        "siret": geolocation.select(as_text("siret")),
        "siren": legal_units.select(as_text("siren")),
        POSTAL_CODE: sites.select(POSTAL_CODE, "codeCommuneEtablissement"),
    }
    has_repair_candidate = coalesce(
        *map(_repair_candidate, DIGIT_COUNT_RANGES)
    ).isNotNull()
    repaired_df = malformed_df = materialize(sites.filter(has_repair_candidate))
    for column, reference_df in reference_dfs.items():
        proposals = malformed_df.withColumn("proposal", _repair_candidate(column))
        reference_df = prefilter_by_keys(
            reference_df.withColumnRenamed(column, "proposal"), proposals, "proposal"
        )
        joined_df = skew_aware_join(
            repaired_df.withColumn("proposal", _repair_candidate(column)),
            reference_df.distinct().withColumn("confirmed", col("proposal")),
            reference_df.columns,
            spread_by=["siret"],
            left_keys=proposals,
        )
        repaired_df = joined_df.withColumn(
            column, coalesce("confirmed", column)
        ).select(sites.columns)
    return sites.filter(~has_repair_candidate).union(materialize(repaired_df))


def _repair_candidate(column: str) -> Column:
    """Return the candidate repair for a value, or null if it is already valid or unrepairable."""
    width = DIGIT_COUNT_RANGES[column][1]
    digits = _remove_whitespace(column)
    is_valid = matches_pattern(as_text(column), f"[0-9]{{{width}}}")
    return when(
        ~is_valid & matches_pattern(digits, f"[0-9]{{1,{width}}}"),
        lpad(digits, width, "0"),
    )


def _remove_whitespace(column: str) -> Column:
    return regexp_replace(as_text(column), r"(?U)\s+", "")
