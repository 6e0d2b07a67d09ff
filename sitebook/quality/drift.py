"""Detect distribution drift between geolocation releases before merging the new one."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt, try_divide, when

from sitebook.functions.codes import commune_department, is_district_code
from sitebook.operators.columns import ensure_columns

COMPARED_COLUMNS = ("epsg", "qualite_xy", "qualite_qp24", "plg_qp24")

# Upper bound on the probability of flagging random variation as drift.
_FALSE_POSITIVE_RATE = 0.001


def measure_release_drift(
    prior_release: DataFrame, latest_release: DataFrame, min_shift: float
) -> DataFrame:
    """Measure the shift in code distribution between two releases, per department and column.

    ``shift`` is Cramer's V squared: 0 for identical distributions, 1 if the releases share no
    codes, and null if either lacks the department. A column is flagged as ``drifted`` if its shift
    is null, or is both statistically significant and at least ``min_shift``. All priority
    districts are treated as one category, so renumbering them is not reported as drift.
    """
    codes = _unpivot_codes(prior_release).withColumn("is_new", lit(False))
    codes = codes.union(_unpivot_codes(latest_release).withColumn("is_new", lit(True)))
    code_counts = codes.groupBy("department", "column_name", "code").agg(
        count("*").alias("rows"), count_if("is_new").alias("new_rows")
    )

    total_count = F.sum("rows")
    latest_count = F.sum("new_rows")
    prior_count = total_count - latest_count
    latest_share = latest_count / total_count
    mean_squared_share = F.sum(F.pow("new_rows", 2) / col("rows")) / total_count
    shift = F.abs(
        try_divide(
            mean_squared_share - latest_share**2, latest_share * (1 - latest_share)
        )
    )

    # Test significance using the chi-square tail bound from Laurent and Massart (2000).
    dof = count("*") - 1
    neg_log_alpha = -log(_FALSE_POSITIVE_RATE)
    is_significant = (
        shift * total_count > dof + 2 * sqrt(dof * neg_log_alpha) + 2 * neg_log_alpha
    )
    return code_counts.groupBy("department", "column_name").agg(
        prior_count.alias("prior_rows"),
        latest_count.alias("latest_rows"),
        shift.alias("shift"),
        (shift.isNull() | ((shift >= min_shift) & is_significant)).alias("drifted"),
    )


def _unpivot_codes(release: DataFrame) -> DataFrame:
    """Unpivot the compared columns to long format, treating missing columns as all null."""
    aligned_df = ensure_columns(
        release, dict.fromkeys(("plg_code_commune", *COMPARED_COLUMNS), "string")
    )
    district = col("plg_qp24")
    return aligned_df.withColumns(
        {
            "department": commune_department(col("plg_code_commune")),
            "plg_qp24": when(is_district_code(district), "district").otherwise(
                district
            ),
        }
    ).unpivot("department", list(COMPARED_COLUMNS), "column_name", "code")
