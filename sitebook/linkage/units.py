"""Link legal units that are probable duplicates or that share an address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    struct,
)

from sitebook.functions.text import normalize_name
from sitebook.operators.graphs import connected_components
from sitebook.operators.joins import skew_aware_join
from sitebook.operators.similarity import find_similar_text_pairs
from sitebook.plans.prepare import get_owner_names
from sitebook.plans.sites import ADDRESS_FIELDS, filter_active, site_field
from sitebook.storage import materialize

# Shorter names are too likely to be within edit distance 2 by chance.
MIN_NORMALIZED_NAME_LENGTH = 6

_STREET_KEYS = ["postal_area", "street_name"]


def find_duplicate_units(
    establishments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Find owner pairs with head offices on the same street and names within edit distance 2."""
    streets = (
        establishments.filter("etablissementSiege")
        .select(*map(site_field, ("siren", *_STREET_KEYS)))
        .dropna()
    )
    names = get_owner_names(legal_units).withColumn(
        "form", normalize_name(col("raison_sociale"))
    )
    named_units = skew_aware_join(
        streets.distinct(),
        names,
        "siren",
        "inner",
        spread_by=_STREET_KEYS,
        left_keys=streets,
    )
    units = materialize(
        named_units.filter(length("form") >= MIN_NORMALIZED_NAME_LENGTH).select(
            *_STREET_KEYS, "form", struct("siren", "raison_sociale").alias("unit")
        )
    )

    pairs = materialize(find_similar_text_pairs(units, _STREET_KEYS, "form"))
    for side in "ab":
        side_units = units.withColumnsRenamed({"form": f"text_{side}", "unit": side})
        pairs = skew_aware_join(
            pairs,
            side_units,
            [*_STREET_KEYS, f"text_{side}"],
            "inner",
            right_repeats=True,
        )
    first = least("a", "b")
    second = greatest("a", "b")
    return (
        pairs.filter(col("a.siren") != col("b.siren"))
        .select(
            first.siren.alias("siren_a"),
            second.siren.alias("siren_b"),
            first.raison_sociale.alias("name_a"),
            second.raison_sociale.alias("name_b"),
            col("edits").alias("edit_distance"),
        )
        .distinct()
    )


def group_owners_by_address(establishments: DataFrame) -> DataFrame:
    """Group the owners of active sites into connected components of shared addresses.

    Each occupant of an address is linked only to the smallest siren at that address. This gives
    the same components as linking all pairs, with only one edge per occupant.
    """
    fields = map(site_field, ("siren", *ADDRESS_FIELDS))
    owner_addresses = materialize(
        filter_active(establishments).dropna(subset="siren").select(*fields).distinct()
    )
    occupants = owner_addresses.dropna()
    shared_addresses = (
        occupants.groupBy(*ADDRESS_FIELDS)
        .agg(F.min("siren").alias("host"), count("*").alias("occupants"))
        .filter(col("occupants") > 1)
    )
    edges = skew_aware_join(
        occupants, shared_addresses, ADDRESS_FIELDS, "inner", spread_by=["siren"]
    )
    components = connected_components(edges.selectExpr("siren AS a", "host AS b"))
    owners = owner_addresses.select("siren").distinct()
    return owners.join(
        components.withColumnRenamed("node", "siren"), "siren", "left"
    ).select(
        "siren",
        coalesce("component", "siren").alias("group_siren"),
        coalesce("size", lit(1)).alias("group_size"),
    )
