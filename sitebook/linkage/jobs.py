"""Record linkage jobs that run on a directory of register tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import STOCK_DATE
from sitebook.linkage.relocations import infer_relocations
from sitebook.linkage.successions import (
    find_business_origins,
    count_district_moves,
    resolve_final_successors,
)
from sitebook.linkage.units import find_duplicate_units, group_owners_by_address
from sitebook.sources.snapshots import Register


def inferred_relocations(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 90
) -> DataFrame:
    """Infer relocations by matching closures to sites the owner opened around the same date."""
    register = Register(spark, data_dir)
    return infer_relocations(
        register.establishments, register.geolocation, max_gap_days
    )


def probable_duplicate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate legal units: those with similar names on the same street."""
    register = Register(spark, data_dir)
    return find_duplicate_units(register.establishments, register.legal_units)


def business_age_through_successions(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE
) -> DataFrame:
    """Compute each site's business age by tracing succession links back to the original site."""
    register = Register(spark, data_dir)
    return find_business_origins(
        register.establishments, register.succession_links, as_of
    )


def current_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each closed site to its current active successor."""
    register = Register(spark, data_dir)
    return resolve_final_successors(register.establishments, register.succession_links)


def zone_move_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses that each priority district gained and lost through relocations."""
    register = Register(spark, data_dir)
    return count_district_moves(
        register.establishments, register.succession_links, register.geolocation
    )


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners that are linked by shared addresses, directly or transitively."""
    return group_owners_by_address(Register(spark, data_dir).establishments)
