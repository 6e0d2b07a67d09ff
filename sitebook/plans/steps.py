"""Individual extract transformations, each run in isolation on a full delivery.

Use these jobs to debug an unexpected value in an extract by inspecting the input and output
of a single step.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import (
    CLOSED_ON,
    CREATED_ON,
    DEFAULT_DEPARTMENT,
    EXPORT_COLUMNS,
    POSTAL_CODE,
    REQUIRED_ESTABLISHMENT_COLUMNS,
    STATE,
    STOCK_DATE,
    TECHNICAL_COLUMNS,
)
from sitebook.operators.columns import (
    drop_existing_columns,
    ensure_columns,
    move_columns_to_front,
    require_columns,
)
from sitebook.operators.rows import filter_by_prefix
from sitebook.plans import extract
from sitebook.plans.prepare import (
    clean_establishments,
    select_geolocation_codes,
    get_owner_names,
    select_unit_names,
)
from sitebook.sinks.export import Export
from sitebook.sources.snapshots import Register
from sitebook.storage import output_folder


def scanned_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the establishment columns required by the extract, raising if any is missing."""
    establishments = Register(spark, data_dir).establishments
    require_columns(establishments, REQUIRED_ESTABLISHMENT_COLUMNS, "establishments")
    return establishments.select(*REQUIRED_ESTABLISHMENT_COLUMNS)


def department_stock(
    spark: SparkSession, data_dir: str, *, department: str = DEFAULT_DEPARTMENT
) -> DataFrame:
    """Filter sites to a department by postal code prefix."""
    establishments = Register(spark, data_dir).establishments
    return filter_by_prefix(establishments, POSTAL_CODE, department).select(
        "siret", POSTAL_CODE
    )


def copied_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's pass-through string columns under their export names."""
    return _preview_cleaned_stock(
        spark, data_dir, [], ["siren", "code_postal", "ville", STATE]
    )


def site_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's head office flag and the derived site type."""
    return _preview_cleaned_stock(
        spark, data_dir, ["etablissementSiege"], ["type_etablissement"]
    )


def site_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's street number, street name and derived address line."""
    address_columns = ["numeroVoieEtablissement", "libelleVoieEtablissement"]
    return _preview_cleaned_stock(spark, data_dir, address_columns, ["adresse"])


def site_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's parsed creation and period start dates; unparseable dates are null."""
    return _preview_cleaned_stock(spark, data_dir, [], [CREATED_ON, "dateDebut"])


def site_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's state, period start date and derived closure date."""
    return _preview_cleaned_stock(spark, data_dir, [], [STATE, "dateDebut", CLOSED_ON])


def site_ages(
    spark: SparkSession, data_dir: str, *, as_of: date = STOCK_DATE
) -> DataFrame:
    """Return each site's creation date, closure date and derived age."""
    return extract.with_age(
        _preview_cleaned_stock(spark, data_dir, [], [CREATED_ON, CLOSED_ON]), as_of
    )


def candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from every legal unit row, before deduplication by siren."""
    return select_unit_names(Register(spark, data_dir).legal_units)


def prior_release_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior geolocation release with normalized column names and types."""
    release = Register(spark, data_dir).table("geolocation_prior")
    return select_geolocation_codes(release, mainland_only=False)


def prior_release_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the prior release to the latest schema, filling missing columns with nulls."""
    register = Register(spark, data_dir)
    column_types = dict(register.geolocation.dtypes)
    return ensure_columns(register.prior_geolocation, column_types).select(
        *column_types
    )


def mainland_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocation rows that pass the mainland-only filter."""
    return select_geolocation_codes(Register(spark, data_dir).geolocation)


def department_codes(
    spark: SparkSession, data_dir: str, *, department: str = DEFAULT_DEPARTMENT
) -> DataFrame:
    """Filter geolocation rows to a department by commune code."""
    release = Register(spark, data_dir).geolocation
    return select_geolocation_codes(release, department, mainland_only=False)


def sites_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each establishment row to its owner's name."""
    register = Register(spark, data_dir)
    site_ids = clean_establishments(register.establishments).select("siren", "siret")
    return extract.with_owner_name(site_ids, get_owner_names(register.legal_units))


def sites_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each establishment row to all matching geolocation rows, without filtering."""
    register = Register(spark, data_dir)
    site_ids = clean_establishments(register.establishments).select("siret")
    codes = select_geolocation_codes(register.geolocation, mainland_only=False)
    return extract.with_geolocation(site_ids, codes)


def district_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district code and its priority district flag."""
    return _preview_district_status(spark, data_dir, "qpv_code", "is_qpv")


def district_certainties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the certainty code and label of each district assignment."""
    return _preview_district_status(spark, data_dir, "QUALITE_QP24", "qpv_qualite")


def geocoding_qualities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding quality code and label of each geolocation row."""
    return _preview_district_status(spark, data_dir, "QUALITE_XY", "geocodage_qualite")


def labelled_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each geolocation row to its district name from the label lookup."""
    codes = _preview_district_status(spark, data_dir, "qpv_code")
    return extract.with_district_label(codes, Register(spark, data_dir).labels)


def unlabelled_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geolocation row's fallback district name when no lookup is provided."""
    return extract.with_district_label(
        _preview_district_status(spark, data_dir, "qpv_code"), None
    )


def without_technical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments without the technical columns excluded from exports."""
    return drop_existing_columns(
        Register(spark, data_dir).establishments, TECHNICAL_COLUMNS
    )


def in_export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned establishments with the export columns moved to the front."""
    return move_columns_to_front(
        clean_establishments(Register(spark, data_dir).establishments), EXPORT_COLUMNS
    )


def parquet_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned establishments as Snappy-compressed Parquet and read them back."""
    export = Export.named(
        output_folder(spark, output_dir, "cleaned"), None, datetime.now()
    )
    export.write_parquet(clean_establishments(Register(spark, data_dir).establishments))
    return export.read()


def _preview_cleaned_stock(
    spark: SparkSession,
    data_dir: str,
    raw_columns: list[str],
    cleaned_columns: list[str],
) -> DataFrame:
    establishments = Register(spark, data_dir).establishments
    return clean_establishments(establishments, keep=raw_columns).select(
        "siret", *raw_columns, *cleaned_columns
    )


def _preview_district_status(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    codes = select_geolocation_codes(
        Register(spark, data_dir).geolocation, mainland_only=False
    )
    return extract.with_district_status(codes).select("siret", *columns)
