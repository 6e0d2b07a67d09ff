"""Join sites with owner names, geolocation and district labels, and apply the export schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from sitebook.functions.codes import (
    commune_department,
    decode,
    is_district_code,
    postal_department,
)
from sitebook.functions.dates import age_in_years
from sitebook.layout import (
    CLOSED_ON,
    CREATED_ON,
    DEFAULT_DEPARTMENT,
    DISTRICT_QUALITY_LABELS,
    EXPORT_COLUMNS,
    GEOCODING_QUALITY_LABELS,
    LEGACY_COLUMN_NAMES,
    TECHNICAL_COLUMNS,
)
from sitebook.operators.columns import (
    drop_existing_columns,
    ensure_columns,
    move_columns_to_front,
    rename_existing_columns,
)
from sitebook.operators.joins import (
    LOOKUP_BROADCAST_LIMIT,
    skew_aware_join,
    prefilter_by_keys,
    materialize_if_large,
)
from sitebook.operators.rows import min_per_key
from sitebook.plans.prepare import (
    clean_establishments,
    select_geolocation_codes,
    get_owner_names,
)


def enrich(
    legal_units: DataFrame,
    establishments: DataFrame,
    geolocation: DataFrame,
    labels: DataFrame | None = None,
    *,
    department: str | None = DEFAULT_DEPARTMENT,
    mainland_only: bool = True,
    as_of: date | None = None,
) -> DataFrame:
    """Enrich a department's sites with owner name, raw geolocation codes, district and age.

    Each site appears once per matching geolocation row, or once if there is no match.

    Args:
        labels: lookup of ``qpv_code`` to ``nom_qpv``. If omitted, labels fall back to codes.
        department: a postal code prefix; None or the empty string means the whole country.
        mainland_only: use only Lambert-93 geolocation. Disable for overseas departments.
        as_of: reference date for the age of active sites. Defaults to today.
    """
    sites = clean_establishments(establishments, department)
    geo_codes = select_geolocation_codes(geolocation, department, mainland_only)
    if department:
        sites = materialize_if_large(sites)
        geo_codes = materialize_if_large(geo_codes)
    owner_names = get_owner_names(legal_units, wanted_by=sites if department else None)
    return _enrich_sites(sites, owner_names, geo_codes, labels, as_of)


def export_layout(df: DataFrame) -> DataFrame:
    """Convert an enriched DataFrame from the current or a legacy schema to the export schema.

    Missing columns are not added and unknown columns are kept at the end, so the conversion
    is idempotent.
    """
    renamed = rename_existing_columns(df, LEGACY_COLUMN_NAMES)
    return move_columns_to_front(
        drop_existing_columns(renamed, TECHNICAL_COLUMNS), EXPORT_COLUMNS
    )


def build_department_extracts(
    legal_units: DataFrame,
    establishments: DataFrame,
    geolocation: DataFrame,
    labels: DataFrame | None = None,
    *,
    mainland_only: bool = True,
    as_of: date | None = None,
) -> DataFrame:
    """Build extracts for all two-digit departments in one scan, with ``department`` first.

    The department is part of the geolocation join key, so each department gets exactly the same
    rows as in a single-department run.
    """
    sites = (
        clean_establishments(establishments)
        .withColumn("department", postal_department(col("code_postal")))
        .filter(col("department").isNotNull())
    )
    geo_codes = select_geolocation_codes(geolocation, mainland_only=mainland_only)
    if "PLG_CODE_COMMUNE" in geo_codes.columns:
        geo_codes = geo_codes.withColumn(
            "department", commune_department(col("PLG_CODE_COMMUNE"))
        )
    enriched = _enrich_sites(
        sites, get_owner_names(legal_units), geo_codes, labels, as_of
    )
    return move_columns_to_front(export_layout(enriched), ["department"])


@dataclass(frozen=True)
class Enrichment:
    """Static inputs that incremental jobs use to transform site records into extract rows."""

    legal_units: DataFrame
    geolocation: DataFrame
    labels: DataFrame | None
    as_of: date

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """Return the lookups: owner names by ``siren`` and geolocation codes by ``siret``."""
        return get_owner_names(self.legal_units), select_geolocation_codes(
            self.geolocation
        )

    def of_stock(self, records: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Build national extract rows for ``records``, appending the columns in ``keep``."""
        return self.from_lookups(records, *self.lookups(), keep)

    def of_updates(self, records: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Build extract rows for a small batch, prefiltering the lookups to reduce the shuffle."""
        owner_names = get_owner_names(self.legal_units, wanted_by=records)
        geo_codes = prefilter_by_keys(
            select_geolocation_codes(self.geolocation), records, "siret"
        )
        return self.from_lookups(records, owner_names, geo_codes, keep)

    def from_lookups(
        self,
        records: DataFrame,
        owner_names: DataFrame,
        geo_codes: DataFrame,
        keep: Sequence[str],
    ) -> DataFrame:
        """Build extract rows from any subset of the ``lookups`` that covers ``records``."""
        sites = clean_establishments(records, keep=keep)
        return export_layout(
            _enrich_sites(sites, owner_names, geo_codes, self.labels, self.as_of)
        )


def with_owner_name(
    sites: DataFrame, owner_names: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Add ``raison_sociale``. If given, ``keys`` replaces ``sites`` for skew detection."""
    return skew_aware_join(
        sites, owner_names, "siren", spread_by=["siret"], left_keys=keys
    )


def with_geolocation(
    sites: DataFrame, geo_codes: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Add the geolocation codes, joining on the columns common to both DataFrames."""
    join_keys = [name for name in geo_codes.columns if name in sites.columns]
    return skew_aware_join(
        sites, geo_codes, join_keys, left_keys=keys, right_repeats=True
    )


def with_district_status(sites: DataFrame) -> DataFrame:
    """Add ``is_qpv``, ``qpv_code`` and the two quality labels.

    Sites without geolocation are treated as outside any district. If the release has no district
    column, the status is unknown: the flag and code are null and the quality labels are omitted.
    """
    if "PLG_QP24" not in sites.columns:
        return ensure_columns(sites, {"is_qpv": "boolean", "qpv_code": "string"})
    sites_with_quality = ensure_columns(
        sites, {"QUALITE_QP24": "string", "QUALITE_XY": "string"}
    )
    return sites_with_quality.withColumns(
        {
            "is_qpv": is_district_code(col("PLG_QP24")),
            "qpv_code": col("PLG_QP24"),
            "qpv_qualite": decode(col("QUALITE_QP24"), DISTRICT_QUALITY_LABELS),
            "geocodage_qualite": decode(col("QUALITE_XY"), GEOCODING_QUALITY_LABELS),
        }
    )


def with_district_label(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``nom_qpv`` by looking up ``qpv_code``, falling back to the code if it has no label."""
    if labels is None:
        return df.withColumn("nom_qpv", col("qpv_code"))
    lookup = min_per_key(labels, ["qpv_code"], "nom_qpv")
    joined = skew_aware_join(
        df, lookup, "qpv_code", broadcast_limit=LOOKUP_BROADCAST_LIMIT
    )
    return joined.select(*df.columns, coalesce("nom_qpv", "qpv_code").alias("nom_qpv"))


def with_age(sites: DataFrame, as_of: date) -> DataFrame:
    """Add ``age_entreprise``, which despite its name is the age of the site, not of its owner."""
    age = age_in_years(col(CREATED_ON), col(CLOSED_ON), as_of)
    return sites.withColumn("age_entreprise", age)


def _enrich_sites(
    sites: DataFrame,
    owner_names: DataFrame,
    geo_codes: DataFrame,
    labels: DataFrame | None,
    as_of: date | None,
) -> DataFrame:
    geolocated = with_geolocation(
        with_owner_name(sites, owner_names), geo_codes, keys=sites
    )
    labelled = with_district_label(
        with_district_status(move_columns_to_front(geolocated, sites.columns)), labels
    )
    return with_age(labelled, as_of or date.today())
