"""Estimate the effect of priority district location on site survival, using matched controls."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
    year,
    zeroifnull,
)

from sitebook.analytics.demography import survives_years
from sitebook.functions.dates import DAYS_PER_YEAR
from sitebook.layout import ACTIVE, CLOSED, PLACEHOLDER_YEAR, STATE
from sitebook.models.traits import build_site_features
from sitebook.plans.sites import get_known_district_statuses, site_field

_COHORT_YEARS = 5
_Z_95 = 1.959964


def estimate_matched_survival_effect(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocation: DataFrame,
    horizons: Sequence[int],
    as_of: date,
) -> DataFrame:
    """Estimate the survival rate of district sites minus that of matched controls, per horizon.

    Uses coarsened exact matching (Iacus, King and Porro, 2012) on department, activity, legal
    form, staff band and five-year cohort. ``effect`` is the mean within-stratum difference,
    weighted by the number of district sites, and ``crude_difference`` is the difference without
    matching. Confounders that are not recorded in the register can still bias the estimate.

    A site is included in a horizon only if it was created early enough to have reached it. Sites
    with an unknown state or closure date are excluded because they would count as survivors.
    Sites with an unknown district status are excluded because they would count as controls.
    """
    state = col(STATE)
    outcome_known = (state == ACTIVE) | (
        (state == CLOSED) & site_field("closed").isNotNull()
    )
    horizon = col("horizon_years")
    observed = (
        build_site_features(
            establishments.filter(outcome_known), legal_units, geolocation
        )
        .join(get_known_district_statuses(geolocation), "siret", "left_semi")
        .filter(year("created") > PLACEHOLDER_YEAR)
        .withColumn("horizon_years", explode(lit(list(horizons))))
        .filter(datediff(lit(as_of), "created") >= DAYS_PER_YEAR * horizon)
    )
    is_treated = col("is_qpv")
    cohort = floor(year("created") / _COHORT_YEARS)
    covariates = ("department", "division", "legal_form", "staff_band", cohort)
    strata = observed.groupBy(horizon, *covariates).agg(
        count_if(is_treated).alias("inside"),
        count_if(~is_treated).alias("outside"),
        count_if(is_treated & survives_years(horizon)).alias("alive_inside"),
        count_if(~is_treated & survives_years(horizon)).alias("alive_outside"),
    )
    return _pool_strata(strata)


def _pool_strata(strata: DataFrame) -> DataFrame:
    num_treated = col("inside")
    num_control = col("outside")
    treated_survivors = col("alive_inside")
    control_survivors = col("alive_outside")

    def sum_matched(value: Column) -> Column:
        return F.sum(when((num_treated > 0) & (num_control > 0), value))

    # Use the pooled rate for the variance of each stratum's difference, since many strata are
    # too small to estimate a separate variance per group.
    num_sites = num_treated + num_control
    pooled_rate = (treated_survivors + control_survivors) / num_sites
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * num_sites
        / (num_sites - 1)
        * (1 / num_treated + 1 / num_control)
    )

    num_matched = sum_matched(num_treated)
    treated_rate = sum_matched(treated_survivors) / num_matched
    control_rate = (
        sum_matched(num_treated * (control_survivors / num_control)) / num_matched
    )
    effect = treated_rate - control_rate
    standard_error = sqrt(sum_matched(F.pow(num_treated, 2) * variance)) / num_matched
    crude_treated_rate = try_divide(F.sum(treated_survivors), F.sum(num_treated))
    crude_control_rate = try_divide(F.sum(control_survivors), F.sum(num_control))
    return strata.groupBy("horizon_years").agg(
        F.sum(num_treated).alias("district_sites"),
        zeroifnull(num_matched).alias("matched_sites"),
        zeroifnull(sum_matched(num_control)).alias("comparable_sites"),
        treated_rate.alias("survival_inside"),
        control_rate.alias("survival_comparable"),
        effect.alias("effect"),
        standard_error.alias("standard_error"),
        (effect - _Z_95 * standard_error).alias("effect_low"),
        (effect + _Z_95 * standard_error).alias("effect_high"),
        (crude_treated_rate - crude_control_rate).alias("crude_difference"),
    )
