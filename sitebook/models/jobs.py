"""Model jobs that run on a directory of register tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import STOCK_DATE
from sitebook.models.activity_names import predict_divisions_from_names
from sitebook.models.closure_risk import predict_closure_risk
from sitebook.models.clustering import cluster_districts, assign_territories
from sitebook.models.district_effect import estimate_matched_survival_effect
from sitebook.models.district_status import estimate_district_probabilities
from sitebook.models.forecast import forecast_monthly_openings
from sitebook.models.suspicion import rank_suspicious_sites
from sitebook.sources.snapshots import Register


def closure_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_year: int = 2020,
    first_scored_year: int = 2023,
) -> DataFrame:
    """Score every site's risk of closing within three years of its creation."""
    register = Register(spark, data_dir)
    return predict_closure_risk(
        register.establishments,
        register.legal_units,
        register.geolocation,
        first_test_year,
        first_scored_year,
    )


def zone_status_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute district membership from the address for sites without geolocation."""
    register = Register(spark, data_dir)
    return estimate_district_probabilities(
        register.establishments, register.geolocation
    )


def activity_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's activity division from its name to impute missing codes."""
    return predict_divisions_from_names(Register(spark, data_dir).legal_units)


def zone_typology(
    spark: SparkSession, data_dir: str, *, types: int = 4, min_sites: int = 5
) -> DataFrame:
    """Cluster the priority districts by their mix of activities."""
    register = Register(spark, data_dir)
    return cluster_districts(
        register.establishments, register.geolocation, types, min_sites
    )


def prospecting_territories(
    spark: SparkSession, data_dir: str, *, teams: int = 20
) -> DataFrame:
    """Divide the active district sites into compact territories for field teams."""
    register = Register(spark, data_dir)
    return assign_territories(register.establishments, register.geolocation, teams)


def openings_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Forecast each department's monthly openings for a year, alongside the actual counts."""
    return forecast_monthly_openings(Register(spark, data_dir).establishments, year)


def suspicious_zone_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank district sites by how unusual their address, owner and timing are."""
    register = Register(spark, data_dir)
    return rank_suspicious_sites(
        register.establishments, register.legal_units, register.geolocation
    )


def zone_effect_on_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (1, 3, 5),
    as_of: date = STOCK_DATE,
) -> DataFrame:
    """Estimate the effect of a priority district location on survival, using matched controls."""
    register = Register(spark, data_dir)
    return estimate_matched_survival_effect(
        register.establishments,
        register.legal_units,
        register.geolocation,
        horizons,
        as_of,
    )
