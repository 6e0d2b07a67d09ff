"""Clean and cast each of the three snapshots before they are joined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitebook.functions.codes import establishment_type
from sitebook.functions.dates import closure_date, try_parse_date
from sitebook.functions.text import as_text, display_name, street_address
from sitebook.layout import (
    CLOSED_ON,
    CREATED_ON,
    GEOLOCATION_CODES,
    MAINLAND_EPSG,
    POSTAL_CODE,
    REQUIRED_ESTABLISHMENT_COLUMNS,
    REQUIRED_LEGAL_UNIT_COLUMNS,
    STATE,
)
from sitebook.operators.columns import require_columns, resolve_columns
from sitebook.operators.joins import prefilter_by_keys
from sitebook.operators.rows import min_per_key, filter_by_prefix


def select_unit_names(legal_units: DataFrame) -> DataFrame:
    """Return ``siren`` and ``raison_sociale`` for every row of the legal units snapshot."""
    require_columns(legal_units, REQUIRED_LEGAL_UNIT_COLUMNS, "legal_units")
    name = display_name(
        as_text("denominationUniteLegale"),
        as_text("nomUniteLegale"),
        as_text("prenomUsuelUniteLegale"),
    )
    return legal_units.select(
        as_text("siren").alias("siren"), name.alias("raison_sociale")
    )


def get_owner_names(
    legal_units: DataFrame, wanted_by: DataFrame | None = None
) -> DataFrame:
    """Return one owner name per siren, so that joins to sites never fan out.

    If ``wanted_by`` is given, owners it does not reference may be dropped to reduce the shuffle.
    """
    owner_names = select_unit_names(legal_units)
    if wanted_by is not None:
        owner_names = prefilter_by_keys(owner_names, wanted_by, "siren")
    return min_per_key(owner_names, ["siren"], "raison_sociale")


def clean_establishments(
    establishments: DataFrame, department: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast site records, passing through the input columns in ``keep``.

    The optional ``department`` is a postal code prefix and is the only filter applied:
    closed sites and duplicate rows are retained.
    """
    require_columns(establishments, REQUIRED_ESTABLISHMENT_COLUMNS, "establishments")
    address = street_address(
        as_text("numeroVoieEtablissement"), as_text("libelleVoieEtablissement")
    )
    sites = filter_by_prefix(establishments, POSTAL_CODE, department).select(
        as_text("siren").alias("siren"),
        as_text("siret").alias("siret"),
        establishment_type(col("etablissementSiege")).alias("type_etablissement"),
        as_text(POSTAL_CODE).alias("code_postal"),
        as_text("libelleCommuneEtablissement").alias("ville"),
        address.alias("adresse"),
        as_text(STATE).alias(STATE),
        try_parse_date(col(CREATED_ON)).alias(CREATED_ON),
        try_parse_date(col("dateDebut")).alias("dateDebut"),
        *keep,
    )
    return sites.withColumn(CLOSED_ON, closure_date(col(STATE), col("dateDebut")))


def select_geolocation_codes(
    geolocation: DataFrame, department: str | None = None, mainland_only: bool = True
) -> DataFrame:
    """Select a geolocation release's code columns, normalizing names and casting to string.

    Only ``siret`` is required; other missing columns are skipped along with their filters.
    ``department`` is matched against the commune code here, so a site whose postal code belongs
    to a different department than its commune stays in the extract but loses its geolocation.
    """
    geo_codes = resolve_columns(geolocation, dict.fromkeys(GEOLOCATION_CODES, "string"))
    require_columns(geo_codes, ["siret"], "geolocation")
    if mainland_only and "EPSG" in geo_codes.columns:
        geo_codes = geo_codes.filter(col("EPSG") == MAINLAND_EPSG)
    if "PLG_CODE_COMMUNE" in geo_codes.columns:
        geo_codes = filter_by_prefix(geo_codes, "PLG_CODE_COMMUNE", department)
    return geo_codes
