"""Apply row-level validation rules and split sites into accepted and quarantined records."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit, size, struct, when

from sitebook.functions.dates import try_parse_date
from sitebook.functions.text import as_text, matches_pattern
from sitebook.layout import (
    ACTIVE,
    CLOSED,
    CREATED_ON,
    MASKED,
    POSTAL_CODE,
    REQUIRED_ESTABLISHMENT_COLUMNS,
    STATE,
)
from sitebook.operators.columns import require_columns
from sitebook.operators.joins import deduplicate_rows
from sitebook.storage import Folder, temporary_folder

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class ValidationRule(NamedTuple):
    """A condition that valid records must satisfy, and the column to report on failure."""

    name: str
    column: str
    holds: Column

    def finding(self) -> Column:
        """Return an array with the rule name and invalid value as a struct, or empty if valid."""
        violation = struct(
            lit(self.name).alias("rule_name"), as_text(self.column).alias("raw_value")
        )
        return when(self.holds, array()).otherwise(array(violation))


class ValidatedSites(NamedTuple):
    """Validation output. Each site is in exactly one table, with violations in ``broken_rules``."""

    accepted: DataFrame
    quarantine: DataFrame


def site_validation_rules() -> list[ValidationRule]:
    """Return the site validation rules. A condition that evaluates to null is a violation."""
    postal_code = as_text(POSTAL_CODE)
    state = as_text(STATE)
    creation_date = try_parse_date(col(CREATED_ON))
    period_start = try_parse_date(col("dateDebut"))
    closed_after_creation = period_start >= coalesce(creation_date, period_start)
    is_valid_postal_code = matches_pattern(postal_code, "[0-9]{5}") | (
        postal_code == MASKED
    )
    return [
        ValidationRule(
            "siret", "siret", matches_pattern(as_text("siret"), "[0-9]{14}")
        ),
        ValidationRule("siren", "siren", matches_pattern(as_text("siren"), "[0-9]{9}")),
        ValidationRule("postal_code", POSTAL_CODE, is_valid_postal_code),
        ValidationRule("state", STATE, state.isin(ACTIVE, CLOSED)),
        ValidationRule("creation_date", CREATED_ON, creation_date.isNotNull()),
        ValidationRule(
            "closure_date",
            "dateDebut",
            ~state.eqNullSafe(CLOSED) | closed_after_creation,
        ),
    ]


def with_rule_violations(establishments: DataFrame) -> DataFrame:
    """Deduplicate sites and add ``broken_rules``, an array of (``rule_name``, ``raw_value``)."""
    require_columns(establishments, REQUIRED_ESTABLISHMENT_COLUMNS, "establishments")
    violations = concat(*(rule.finding() for rule in site_validation_rules()))
    return deduplicate_rows(establishments, "siret").withColumn(
        "broken_rules", violations
    )


def validate_sites(establishments: DataFrame, output: Folder) -> ValidatedSites:
    """Write the ``accepted`` and ``quarantine`` tables under ``output`` in a single pass."""
    validated_df = with_rule_violations(establishments)
    targets = {name: output / name for name in ValidatedSites._fields}
    for target in targets.values():
        target.require_absent()

    status = when(size("broken_rules") == 0, "accepted").otherwise("quarantine")
    with temporary_folder(output) as staging_dir, _concurrent_writers(
        output.spark, len(targets)
    ):
        validated_df.withColumn("verdict", status).write.partitionBy("verdict").parquet(
            staging_dir.path
        )
        for name, target in targets.items():
            partition_dir = staging_dir / f"verdict={name}"
            if not partition_dir.exists():
                validated_df.limit(0).write.parquet(partition_dir.path)
            partition_dir.move_to(target)
    reader = output.spark.read.schema(validated_df.schema)
    return ValidatedSites(*(reader.parquet(target.path) for target in targets.values()))


@contextmanager
def _concurrent_writers(spark: SparkSession, num_writers: int) -> Iterator[None]:
    """Let each task write ``num_writers`` partitions at once to avoid sorting by partition key."""
    previous_limit = spark.conf.get(_CONCURRENT_WRITERS_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_CONCURRENT_WRITERS_SETTING, num_writers + 1)
    try:
        yield
    finally:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, previous_limit)
