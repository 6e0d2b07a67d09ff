"""Site openings, closures and lifespans, inside and outside priority districts.

Sites are pre-aggregated by day or month, so window partition sizes are bounded by the
date range rather than the size of the register.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    month,
    posexplode,
    product,
    sequence,
    struct,
    try_element_at,
    year,
)

from sitebook.functions.dates import DAYS_PER_YEAR, age_in_years
from sitebook.operators.quantiles import value_at_position, cumulative_histogram
from sitebook.plans.sites import has_valid_dates, select_sites_with_district

QUARTILES = {"age_q1": 0.25, "age_median": 0.5, "age_q3": 0.75}


def survives_years(years: int | Column) -> Column:
    """Return true if a site has no closure date or stayed open for at least ``years`` years."""
    return col("closed").isNull() | (
        datediff("closed", "created") >= DAYS_PER_YEAR * years
    )


def monthly_flows(
    establishments: DataFrame,
    geolocation: DataFrame,
    first_month: date,
    num_months: int,
) -> DataFrame:
    """Count openings, closures and open sites by department, district status and month."""

    def month_index(date_col: str) -> Column:
        """Return the month offset, clamped to [-1, num_months]. Nulls map to ``num_months``."""
        offset = (
            (year(date_col) - first_month.year) * 12
            + month(date_col)
            - first_month.month
        )
        return greatest(least(offset, lit(num_months)), lit(-1))

    group_cols = ["department", "is_qpv"]
    sites_df = select_sites_with_district(
        establishments, geolocation, "department", "created", "closed"
    )
    event_months = array(month_index("created"), month_index("closed"))
    flows_df = (
        sites_df.filter(has_valid_dates())
        .select(*group_cols, posexplode(event_months).alias("is_closure", "month"))
        .groupBy(*group_cols, "month")
        .agg(
            F.sum(1 - col("is_closure")).alias("openings"),
            F.sum("is_closure").alias("closures"),
        )
        .groupBy(*group_cols)
        .agg(
            collect_list(struct("month", struct("openings", "closures"))).alias("flows")
        )
    )
    gap_filled_df = (
        flows_df.withColumn("flows", map_from_entries("flows"))
        .withColumn("month", explode(sequence(lit(-1), lit(num_months - 1))))
        .withColumn("flow", try_element_at("flows", "month"))
        .select(*group_cols, "month", "flow.*")
        .fillna(0, ["openings", "closures"])
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("month")
    open_sites = F.sum(col("openings") - col("closures")).over(cumulative_window)
    month_start = add_months(lit(first_month.replace(day=1)), "month").alias(
        "month_start"
    )
    return (
        gap_filled_df.withColumn("open_sites", open_sites)
        .filter(col("month") >= 0)
        .select(*group_cols, month_start, "openings", "closures", "open_sites")
    )


def cohort_survival_rates(
    establishments: DataFrame,
    geolocation: DataFrame,
    horizons: Sequence[int],
    as_of: date,
) -> DataFrame:
    """Compute survival rates by cohort year and district status for fully observed horizons."""
    cohorts_df = (
        select_sites_with_district(establishments, geolocation, "created", "closed")
        .filter(has_valid_dates())
        .withColumn("cohort_year", year("created"))
        .withColumn("horizon_years", explode(lit(list(horizons))))
        .filter(col("cohort_year") + col("horizon_years") < as_of.year)
        .groupBy("cohort_year", "is_qpv", "horizon_years")
        .agg(
            count("*").alias("site_count"),
            count_if(survives_years(col("horizon_years"))).alias("survivor_count"),
        )
    )
    return cohorts_df.withColumn(
        "survival_rate", col("survivor_count") / col("site_count")
    )


def kaplan_meier(
    establishments: DataFrame, geolocation: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each duration with an observed closure.

    Sites still open on ``as_of`` are right-censored: they count as at risk up to that date.
    """
    censor_date = lit(as_of)
    exits_df = (
        select_sites_with_district(establishments, geolocation, "created", "closed")
        .filter(has_valid_dates() & (col("created") <= censor_date))
        .groupBy(
            "is_qpv",
            datediff(least("closed", censor_date), "created").alias("duration_days"),
        )
        .agg(
            count("*").alias("exits"),
            count_if(col("closed") <= censor_date).alias("closures"),
        )
    )
    status_window = Window.partitionBy("is_qpv")
    at_risk = F.sum("exits").over(status_window.orderBy(desc("duration_days")))
    hazard = col("closures") / col("at_risk")
    survival = product(1 - hazard).over(status_window.orderBy("duration_days"))
    return (
        exits_df.withColumn("at_risk", at_risk)
        .filter(col("closures") > 0)
        .select(
            "is_qpv", "duration_days", "at_risk", "closures", survival.alias("survival")
        )
    )


def exact_age_quartiles(
    establishments: DataFrame, geolocation: DataFrame, as_of: date
) -> DataFrame:
    """Compute site age quartiles by department and district status, without interpolation."""
    group_cols = ["department", "is_qpv"]
    sites_df = select_sites_with_district(
        establishments, geolocation, "department", "created", "closed"
    )
    age = age_in_years(col("created"), col("closed"), as_of)
    group_size = col("group_size")
    return (
        cumulative_histogram(sites_df.dropna(subset="created"), group_cols, age)
        .groupBy(*group_cols)
        .agg(
            F.max(group_size).alias("site_count"),
            *(
                value_at_position(quantile * group_size).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )
    )
