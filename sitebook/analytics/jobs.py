"""Reporting jobs that read from a directory of register tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.analytics import addresses, demography, districts, owners, sketches
from sitebook.layout import STOCK_DATE
from sitebook.sources.snapshots import Register
from sitebook.storage import output_folder, atomic_publish


def young_zone_prospects(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE, max_years: int = 3
) -> DataFrame:
    """List the active, public sites that recently opened in a priority district."""
    register = Register(spark, data_dir)
    return districts.find_recent_prospects(
        register.establishments,
        register.legal_units,
        register.geolocation,
        register.labels,
        as_of,
        max_years,
    )


def zone_business_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE
) -> DataFrame:
    """Summarize sites, closures, head offices, owners and mean site age per priority district."""
    register = Register(spark, data_dir)
    return districts.summarize_districts(
        register.establishments, register.geolocation, register.labels, as_of
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sites and owners at commune, department and national level."""
    register = Register(spark, data_dir)
    return districts.territory_totals(register.establishments, register.geolocation)


def top_owners_per_zone(
    spark: SparkSession, data_dir: str, *, per_district: int = 3
) -> DataFrame:
    """List the owners with the most active sites in each priority district."""
    register = Register(spark, data_dir)
    return districts.rank_top_owners(
        register.establishments,
        register.legal_units,
        register.geolocation,
        per_district,
    )


def zone_activity_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which activities are over- or under-represented in each priority district."""
    register = Register(spark, data_dir)
    return districts.location_quotients(register.establishments, register.geolocation)


def zone_verification_sample(
    spark: SparkSession, data_dir: str, *, per_department: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of district sites, stratified by department, for manual review."""
    register = Register(spark, data_dir)
    return districts.stratified_sample(
        register.establishments, register.geolocation, per_department, seed
    )


def monthly_openings_closures(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE, years: int = 10
) -> DataFrame:
    """Count monthly openings, closures and open sites through the month before ``as_of``."""
    register = Register(spark, data_dir)
    first_month = date(as_of.year - years, as_of.month, 1)
    return demography.monthly_flows(
        register.establishments, register.geolocation, first_month, 12 * years
    )


def cohort_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (1, 3, 5),
    as_of: date = STOCK_DATE,
) -> DataFrame:
    """Compare survival rates of annual site cohorts inside and outside priority districts."""
    register = Register(spark, data_dir)
    return demography.cohort_survival_rates(
        register.establishments, register.geolocation, horizons, as_of
    )


def survival_curve(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves, treating open sites as right-censored."""
    register = Register(spark, data_dir)
    return demography.kaplan_meier(register.establishments, register.geolocation, as_of)


def age_quartiles(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE
) -> DataFrame:
    """Compute exact site age quartiles per department, inside and outside priority districts."""
    register = Register(spark, data_dir)
    return demography.exact_age_quartiles(
        register.establishments, register.geolocation, as_of
    )


def legal_unit_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize site counts and geographic coverage per owner."""
    register = Register(spark, data_dir)
    return owners.owner_footprints(
        register.establishments, register.legal_units, register.geolocation
    )


def head_office_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active branches by head office department and branch department."""
    register = Register(spark, data_dir)
    return owners.branch_flows(register.establishments, register.geolocation)


def address_vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancy periods between occupants at each business address."""
    return addresses.vacancy_spells(Register(spark, data_dir).establishments)


def shared_address_hubs(
    spark: SparkSession, data_dir: str, *, min_owners: int = 10
) -> DataFrame:
    """Find addresses shared by many owners, which can inflate priority district counts."""
    register = Register(spark, data_dir)
    return addresses.address_hubs(
        register.establishments, register.geolocation, min_owners
    )


def approx_distinct_owners(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write per-department theta sketches and use them to estimate distinct owner counts."""
    register = Register(spark, data_dir)
    sketches_df = sketches.build_owner_sketches(
        register.establishments, register.geolocation
    )
    sketch_dir = output_folder(spark, output_dir, "owners") / "owner_summaries.parquet"
    with atomic_publish(sketch_dir) as path:
        sketches_df.write.parquet(path)
    return sketches.estimate_distinct_owners(
        spark.read.schema(sketches_df.schema).parquet(sketch_dir.path)
    )


def approx_age_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[int] = (10, 25, 50, 75, 90, 99),
    as_of: date = STOCK_DATE,
) -> DataFrame:
    """Estimate site age percentiles for each activity division."""
    return sketches.estimate_age_percentiles(
        Register(spark, data_dir).establishments, levels, as_of
    )


def approx_largest_owners(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the owners with the largest estimated share of sites in the register."""
    return sketches.find_frequent_owners(
        Register(spark, data_dir).establishments, min_share
    )
