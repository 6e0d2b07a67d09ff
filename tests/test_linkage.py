"""Test district move counts and supplier matching on small datasets with known results."""

from sitebook.linkage.successions import count_district_moves
from sitebook.linkage.suppliers import match_suppliers
from tests.support import assert_same_rows
from tests.tables import (
    make_succession_links_df,
    make_geolocation_df,
    make_establishments_df,
    make_legal_units_df,
)


def test_succession_at_same_address_is_not_counted_as_move():
    sites = make_establishments_df(
        dict(siret="seller"),
        dict(siret="buyer", street=" haute "),
        dict(siret="next door", number="3"),
        dict(siret="outside", street="BASSE"),
    )
    district_rows = (
        dict(siret=siret, zone="QN07801A") for siret in ("seller", "buyer", "next door")
    )
    succession_links = make_succession_links_df(
        dict(old="seller", new="buyer"),
        dict(old="buyer", new="next door"),
        dict(old="outside", new="seller"),
        dict(old="next door", new="not located"),
    )
    moves = count_district_moves(
        sites,
        succession_links,
        make_geolocation_df(*district_rows, dict(siret="outside")),
    )
    assert_same_rows(moves, [("QN07801A", 1, 0, 1, 1)])


def test_supplier_matching_tolerates_typos_and_rejects_ambiguous_matches(spark):
    names = {
        "1": "Boulangerie Martin",
        "2": "Boulangerie Martine",
        "3": "Taxis Roux",
        "4": None,
    }
    legal_units = make_legal_units_df(
        *(dict(siren=siren, name=name) for siren, name in names.items())
    )
    sites = make_establishments_df(
        *(dict(siret=siret, siren=siret[0]) for siret in "1a 1a 2a 3a 3b 4a".split())
    )
    address = "1 HAUTE 78000 VERSAILLES"
    expected = [
        ("BOULANGERIE MARTIN", address, "1a", "QN07801A"),
        ("Bolangerie Martin", "1, haute, 78000 Versailles Cedex 2", "1a", "QN07801A"),
        ("Bolangerie Martine", address, "2a", None),
        ("Boulangerie Martin", "2 HAUTE 78000 VERSAILLES", None, None),
        ("Boucherie Martin", address, None, None),
        ("Taxis Roux", address, None, None),
        (None, address, None, None),
        ("Boulangerie Martin", None, None, None),
    ]
    supplier_rows = [row[:2] for row in expected]
    suppliers = spark.createDataFrame(
        supplier_rows, "supplier_name string, supplier_address string"
    )
    geolocation = make_geolocation_df(
        dict(siret="1a", zone="QN07801A"), dict(siret="2a")
    )
    assert_same_rows(
        match_suppliers(suppliers, sites, legal_units, geolocation), expected
    )
