"""Site features that the models use to compare outcomes across sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebook.functions.text import as_text
from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import has_valid_dates, site_field, select_sites_with_district


def build_site_features(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return activity, size, location and owner's ``legal_form`` for each site with valid dates."""
    fields = ("siren", "division", "staff_band", "department", "created", "closed")
    valid_sites_df = select_sites_with_district(
        establishments, geolocation, *fields
    ).filter(has_valid_dates())
    legal_forms_df = legal_units.groupBy(site_field("siren")).agg(
        F.min(as_text("categorieJuridiqueUniteLegale")).alias("legal_form")
    )
    sirens_df = establishments.select(site_field("siren"))
    return skew_aware_join(
        valid_sites_df,
        legal_forms_df,
        "siren",
        spread_by=["siret"],
        left_keys=sirens_df,
    )
