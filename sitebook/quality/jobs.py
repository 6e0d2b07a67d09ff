"""Job entry points that run data quality checks on a folder of register tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from sitebook.quality.coverage import (
    audit_district_code_coverage,
    audit_enrichment_losses,
    summarize_geocoding_quality,
)
from sitebook.quality.drift import measure_release_drift
from sitebook.quality.identifiers import propose_identifier_repairs
from sitebook.quality.keys import (
    find_head_office_problems,
    find_duplicate_keys,
    find_unmatched_keys,
)
from sitebook.quality.links import find_link_problems
from sitebook.quality.profile import profile_text_columns
from sitebook.quality.towns import standardize_town_names
from sitebook.quality.validation import validate_sites
from sitebook.sources.snapshots import Register, Snapshots
from sitebook.sources.staging import SNAPSHOT_KEYS
from sitebook.storage import output_folder


def validate_establishments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid site records and return one row per rule violation."""
    output = output_folder(spark, output_dir, "validation")
    validated = validate_sites(Register(spark, data_dir).establishments, output)
    return validated.quarantine.select(
        col("siret").cast("string"), inline("broken_rules")
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that cause join fan-out in the extract or ambiguous names or labels."""
    register = Register(spark, data_dir)
    audits = (
        find_duplicate_keys(register.table(name), key).select(
            lit(name).alias("source_table"), "*"
        )
        for name, key in (SNAPSHOT_KEYS | {"zone_labels": "code_qp"}).items()
    )
    return reduce(DataFrame.unionByName, audits)


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched join keys across the three snapshots, in both directions."""
    register = Register(spark, data_dir)
    return find_unmatched_keys(
        register.establishments, register.legal_units, register.geolocation
    )


def repair_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for IDs and postal codes with missing leading zeros or extra whitespace."""
    register = Register(spark, data_dir)
    return propose_identifier_repairs(
        register.establishments, register.legal_units, register.geolocation
    )


def succession_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List succession links that reference unknown sites, form cycles or contradict site dates."""
    register = Register(spark, data_dir)
    return find_link_problems(register.establishments, register.succession_links)


def head_office_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners of active sites that lack exactly one active head office or are marked ceased."""
    register = Register(spark, data_dir)
    return find_head_office_problems(register.establishments, register.legal_units)


def enrichment_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why sites are missing geolocation data in their department's extract."""
    register = Register(spark, data_dir)
    return audit_enrichment_losses(register.establishments, register.geolocation)


def zone_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile district codes across the geolocation table, the label lookup and the atlas."""
    register = Register(spark, data_dir)
    return audit_district_code_coverage(
        register.geolocation, register.labels, register.atlas
    )


def geocoding_quality_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate geocoding quality by department."""
    return summarize_geocoding_quality(Register(spark, data_dir).geolocation)


def geolocation_release_drift(
    spark: SparkSession, data_dir: str, *, min_shift: float = 0.01
) -> DataFrame:
    """Flag departments whose geolocation code distribution drifted since the prior release."""
    register = Register(spark, data_dir)
    return measure_release_drift(
        register.prior_geolocation, register.geolocation, min_shift
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshots' string columns for null, blank, masked and overlong values."""
    register = Register(spark, data_dir)
    return profile_text_columns(
        {name: register.table(name) for name in Snapshots._fields}
    )


def harmonize_town_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize town names within each commune so that sites can be grouped by town."""
    return standardize_town_names(Register(spark, data_dir).establishments)
