"""Deduplicated site records and field definitions shared by reports and models.

The extract preserves duplicates from its inputs. Use this module instead when counting sites:
rows are deduplicated, and each site has at most one district and one point.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, struct, when

from sitebook.functions.codes import (
    activity_division,
    is_district_code,
    postal_department,
)
from sitebook.functions.dates import closure_date, try_parse_date
from sitebook.functions.geometry import finite
from sitebook.functions.text import normalize_address_part, as_text
from sitebook.layout import (
    ACTIVE,
    ACTIVITY,
    CREATED_ON,
    MAINLAND_EPSG,
    OPTED_OUT,
    POSTAL_CODE,
    STATE,
)
from sitebook.operators.joins import prefilter_by_keys

# Composite key of an address. Each field is null if its source is missing, blank or masked.
ADDRESS_FIELDS = ("postal_area", "street_number", "street_name")

# Column expressions that derive each site field from a snapshot or update feed record.
_FIELDS: dict[str, Callable[[], Column]] = {
    "siret": lambda: as_text("siret"),
    "siren": lambda: as_text("siren"),
    "state": lambda: as_text(STATE),
    "is_active": lambda: col(STATE).eqNullSafe(ACTIVE),
    "is_head_office": lambda: col("etablissementSiege").eqNullSafe(True),
    "is_public": lambda: ~col("statutDiffusionEtablissement").eqNullSafe(OPTED_OUT),
    "created": lambda: try_parse_date(col(CREATED_ON)),
    "closed": lambda: closure_date(col(STATE), try_parse_date(col("dateDebut"))),
    "activity": lambda: as_text(ACTIVITY),
    "division": lambda: activity_division(as_text(ACTIVITY)),
    "staff_band": lambda: as_text("trancheEffectifsEtablissement"),
    "code_postal": lambda: as_text(POSTAL_CODE),
    "department": lambda: postal_department(as_text(POSTAL_CODE)),
    "commune_code": lambda: as_text("codeCommuneEtablissement"),
    "ville": lambda: as_text("libelleCommuneEtablissement"),
    "postal_area": lambda: normalize_address_part(as_text(POSTAL_CODE)),
    "street_number": lambda: normalize_address_part(as_text("numeroVoieEtablissement")),
    "street_name": lambda: normalize_address_part(as_text("libelleVoieEtablissement")),
}


def site_field(name: str) -> Column:
    """Return the expression that derives the named site field from raw columns."""
    return _FIELDS[name]().alias(name)


def filter_active(records: DataFrame) -> DataFrame:
    """Filter raw records to active sites. Apply first to allow Parquet predicate pushdown."""
    return records.filter(col(STATE) == ACTIVE)


def opened_within(years: int, as_of: date) -> Column:
    """Check whether a raw record was created in the ``years`` up to ``as_of``; null if undated."""
    end_date = lit(as_of)
    return site_field("created").between(add_months(end_date, -12 * years), end_date)


def select_sites(establishments: DataFrame, *fields: str) -> DataFrame:
    """Select ``siret`` and the given fields, with one row per site.

    Rows with the same siret are exact duplicates, so deduplicating on siret alone is lossless.
    It also leaves the result partitioned by siret, so joins on that key need no further shuffle.
    """
    return establishments.select(*map(site_field, ("siret", *fields))).dropDuplicates(
        ["siret"]
    )


def get_site_districts(geolocation: DataFrame) -> DataFrame:
    """Return the minimum ``qpv_code`` for each siret located in a priority district."""
    return (
        _filter_district_rows(geolocation)
        .groupBy("siret")
        .agg(F.min("plg_qp24").alias("qpv_code"))
    )


def _filter_district_rows(geolocation: DataFrame) -> DataFrame:
    return geolocation.filter(
        col("siret").isNotNull() & is_district_code(col("plg_qp24"))
    )


def min_district_code() -> Column:
    """Aggregate to the minimum district code, as in ``get_site_districts``, or null if none."""
    code = col("plg_qp24")
    return F.min(when(is_district_code(code), code))


def get_known_district_statuses(geolocation: DataFrame) -> DataFrame:
    """Return each siret with a known district status; ``qpv_code`` is null outside districts."""
    known_status_df = geolocation.filter(col("plg_qp24") != "")
    return known_status_df.groupBy("siret").agg(min_district_code().alias("qpv_code"))


def has_mainland_point() -> Column:
    """Check whether a geolocation row has finite Lambert-93 coordinates."""
    return (col("epsg") == MAINLAND_EPSG) & finite(col("x")) & finite(col("y"))


def min_mainland_point() -> Column:
    """Aggregate a siret's geolocation rows to the minimum mainland point, by ``x`` then ``y``."""
    return F.min(when(has_mainland_point(), struct("x", "y")))


def select_sites_with_district(
    establishments: DataFrame, geolocation: DataFrame, *fields: str
) -> DataFrame:
    """Return ``select_sites`` rows with their district's ``qpv_code`` and an ``is_qpv`` flag."""
    joined = select_sites(establishments, *fields).join(
        get_site_districts(geolocation), "siret", "left"
    )
    return joined.withColumn("is_qpv", col("qpv_code").isNotNull())


def district_sites(
    establishments: DataFrame, geolocation: DataFrame, *fields: str
) -> DataFrame:
    """Return the ``select_sites`` rows located in a priority district, with its ``qpv_code``.

    These are a small fraction of the snapshot, so most other rows are dropped before the shuffle.
    """
    candidates = prefilter_by_keys(
        establishments, _filter_district_rows(geolocation), "siret"
    )
    return select_sites(candidates, *fields).join(
        get_site_districts(geolocation), "siret"
    )


def located_sites(
    establishments: DataFrame, geolocation: DataFrame, *fields: str
) -> DataFrame:
    """Return ``select_sites`` rows with a mainland point, adding ``x``, ``y`` and any ``qpv_code``."""
    locations = geolocation.groupBy("siret").agg(
        min_mainland_point().alias("point"), min_district_code().alias("qpv_code")
    )
    points = locations.filter(col("point").isNotNull()).select(
        "siret", "point.*", "qpv_code"
    )
    return select_sites(establishments, *fields).join(points, "siret")


def has_valid_dates() -> Column:
    """Check that ``created`` is not null and that ``closed``, if set, does not precede it."""
    return coalesce("closed", "created") >= col("created")
