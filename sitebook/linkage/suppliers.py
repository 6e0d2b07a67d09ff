"""Match supplier records that have no ids to register sites by name and address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    transform,
    upper,
    xxhash64,
)

from sitebook.functions.text import as_text, normalize_name
from sitebook.layout import POSTAL_CODE
from sitebook.operators.joins import skew_aware_join, prefilter_by_keys
from sitebook.plans.extract import with_owner_name
from sitebook.plans.prepare import get_owner_names
from sitebook.plans.sites import get_site_districts, site_field
from sitebook.storage import materialize

_ADDRESS_PARTS = (
    "numeroVoieEtablissement",
    "libelleVoieEtablissement",
    POSTAL_CODE,
    "libelleCommuneEtablissement",
)
_MATCH_COLUMNS = ["place", "form", "address"]


def address_line() -> Column:
    """Concatenate a raw record's number, street, postal code and town into one address line."""
    return concat_ws(" ", *map(as_text, _ADDRESS_PARTS))


def match_suppliers(
    suppliers: DataFrame,
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Add the ``matched_siret`` and ``qpv_code`` for ``supplier_name`` and ``supplier_address``.

    A site is a candidate if it has the supplier's number, street and postal code, and its owner's
    name matches after deleting at most one character from each name. Case, punctuation and the
    town's spelling are ignored. Candidates are ranked by name distance, then by whether the full
    address matches. If several sites tie for best, the supplier is left unmatched.

    Names are equi-joined on blocking keys, which avoids an all-pairs comparison even at addresses
    shared by many companies.
    """
    keyed_suppliers = materialize(
        _with_match_columns(suppliers, col("supplier_name"), col("supplier_address"))
    )
    site_addresses = establishments.select(
        site_field("siret"), site_field("siren"), address_line().alias("line")
    ).withColumn("place", _address_key(col("line")))
    candidate_sites = materialize(
        prefilter_by_keys(site_addresses, keyed_suppliers, "place").distinct()
    )
    named_sites = with_owner_name(
        candidate_sites, get_owner_names(legal_units, wanted_by=candidate_sites)
    )
    candidates = _with_match_columns(
        named_sites, col("raison_sociale"), col("line")
    ).groupBy(_MATCH_COLUMNS)
    candidates = candidates.agg(
        F.min("siret").alias("first"), F.max("siret").alias("last")
    )

    queries = keyed_suppliers.select(_MATCH_COLUMNS).distinct()
    matches = materialize(_best_matches(queries, materialize(candidates)))
    enriched_matches = matches.join(
        get_site_districts(prefilter_by_keys(geolocation, matches, "siret")),
        "siret",
        "left",
    )
    enriched_matches = enriched_matches.withColumnRenamed("siret", "matched_siret")
    joined = skew_aware_join(
        keyed_suppliers, enriched_matches, _MATCH_COLUMNS, spread_by=suppliers.columns
    )
    return joined.select(*suppliers.columns, "matched_siret", "qpv_code")


def _address_key(address: Column) -> Column:
    """Normalize an address, dropping everything after the postal code if it has one."""
    return normalize_name(regexp_replace(address, r"(?s)\A(.*\b[0-9]{5})\b.*", "$1"))


def _with_match_columns(df: DataFrame, name: Column, address: Column) -> DataFrame:
    return df.withColumns(
        {
            "place": _address_key(address),
            "form": normalize_name(name),
            "address": upper(address),
        }
    )


def _with_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one blocking ``key`` per name variant, hashed with the address key.

    The variants are the full name and each single-character deletion, flagged by ``dropped``.
    """
    name = col("form")

    def build_variant(index: Column) -> Column:
        shortened = concat(left(name, index), name.substr(index + 2, length(name)))
        dropped = (index < length(name)).cast("int")
        return struct(
            xxhash64("place", shortened).alias("key"), dropped.alias("dropped")
        )

    variants = transform(sequence(lit(0), length(name)), build_variant)
    return df.filter(name != "").select("*", inline(variants))


def _best_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best-matching ``siret`` for each query, dropping ambiguous matches."""
    candidate_keys = _with_blocking_keys(candidates).selectExpr(
        "key", "first", "last", "dropped AS added", "xxhash64(address) AS spelling"
    )
    # Prevent a broadcast join: Spark's size estimate does not account for the exploded keys.
    pairs = _with_blocking_keys(queries).join(
        candidate_keys.hint("shuffle_merge"), "key"
    )
    address_differs = col("spelling") != xxhash64("address")
    penalty = 2 * (col("dropped") + col("added")) + address_differs.cast("int")
    best_matches = pairs.groupBy(_MATCH_COLUMNS).agg(
        F.min(struct(penalty, "first"))["first"].alias("siret"),
        F.max(struct(-penalty, "last"))["last"].alias("rival"),
    )
    return best_matches.filter(col("siret") == col("rival")).drop("rival")
