"""Test spatial jobs on hand-picked coordinates."""

import json

import pytest
from sitebook.spatial.positions import impute_positions
from sitebook.spatial.proximity import (
    count_nearby_competitors,
    find_nearest_branches,
    cluster_sites,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.tables import make_geolocation_df, make_establishments_df, table


def make_geolocated_sites(
    *sites: tuple[str, str | None, float, float], zone: str = "QN07801A"
):
    """Build establishment and geolocation DataFrames from (siret, siren, x, y) tuples."""
    return (
        make_establishments_df(
            *(dict(siret=siret, siren=siren) for siret, siren, _, _ in sites)
        ),
        make_geolocation_df(
            *(dict(siret=siret, x=x, y=y, zone=zone) for siret, _, x, y in sites)
        ),
    )


def test_competitors_have_different_siren_and_may_share_coordinates():
    tables = make_geolocated_sites(
        ("a", "chain", 0, 0),
        ("b", "chain", 0, 0),
        ("c", "shop", 150, 200),
        ("d", "kiosk", 150, 200),
        ("e", "shop", -150, -200.1),
        ("ownerless", None, 0, 0),
    )
    expected = [
        ("a", 2, 250.0),
        ("b", 2, 250.0),
        ("c", 3, 0.0),
        ("d", 3, 0.0),
        ("e", 0, None),
    ]
    assert (
        collect_sorted_rows(count_nearby_competitors(*tables, radius_m=250)) == expected
    )


def test_nearest_branch_breaks_millimetre_ties_by_smallest_siret():
    tables = make_geolocated_sites(
        ("p", None, 0, 0), ("b1", "net", 9e5 + 0.0004, 0), ("b2", "net", 0, -9e5)
    )
    result_df = find_nearest_branches(*tables, network="net")
    assert collect_sorted_rows(result_df) == [("p", "b1", 9e5)]
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


def test_retains_prospects_when_network_has_no_branches():
    assert collect_sorted_rows(
        find_nearest_branches(*make_geolocated_sites(("p", "shop", 0, 0)), "net")
    ) == [("p", None, None)]


def test_shared_border_site_does_not_merge_clusters():
    west = [(f"w{n}", "1", x, 0) for n, x in enumerate([-50, -90, -90, -90, -90])]
    east = [(f"e{n}", "1", x, 0) for n, x in enumerate([50, 90, 90, 90, 90])]
    tables = make_geolocated_sites(
        *west, *east, ("between", "1", 0, 0), ("far", "1", 1e300, 0)
    )
    assert_same_rows(
        cluster_sites(*tables, radius_m=50, min_sites=5),
        [(site[0], "core", site[0][0] + "0") for site in west + east]
        + [("between", "border", "e0"), ("far", "noise", None)],
    )


@pytest.fixture(scope="module")
def atlas():
    """Return a triangular zone on the equator with a square hole of the same winding order."""
    triangle = [[0, -0.03], [0.06, -0.03], [0, 0.03], [0, -0.03]]
    hole = [
        [0.005, -0.005],
        [0.015, -0.005],
        [0.015, 0.005],
        [0.005, 0.005],
        [0.005, -0.005],
    ]
    geometry = {"type": "Polygon", "coordinates": [triangle, hole]}
    feature = {"properties": {"code_qp": "QN07801A"}, "geometry": geometry}
    return table("zone_outlines", dict(content=json.dumps({"features": [feature]})))


TEST_POINTS = {
    "corner": (0.0, 0.03),
    "sloping edge": (0.0123, 0.0177),
    "edge of the hole": (0.005, 0.0),
    "just in the hole": (0.007, 0.0),
    "deep in the hole": (0.01, 0.0),
    "just outside": (-0.001, 0.0),
    "level with a corner": (-0.004, 0.03),
}


@pytest.fixture(scope="module")
def places():
    return make_geolocation_df(
        *(
            dict(siret=name, longitude=x, latitude=y)
            for name, (x, y) in TEST_POINTS.items()
        )
    )


def test_imputes_missing_position_from_address_then_street_then_commune():
    x_by_siret = {"next door": 10.0, "down the street": 30.0, "misplaced": 9e5}
    establishments_df = make_establishments_df(
        *(
            dict(siret=siret, number=str(number))
            for number, siret in enumerate(x_by_siret)
        ),
        dict(siret="same address", number=" 0", street="haute"),
        dict(siret="same street", number="99"),
        dict(siret="masked", number="[ND]", street="[ND]", postal="[ND]"),
        dict(siret="alone", street="BASSE", commune="78999"),
        dict(siret="in another system", number="0"),
    )
    geolocation_df = make_geolocation_df(
        *(dict(siret=siret, x=x, y=5.0) for siret, x in x_by_siret.items()),
        dict(siret="same street", x=None),
        dict(siret="in another system", epsg="2975"),
    )
    assert_same_rows(
        impute_positions(establishments_df, geolocation_df),
        [
            ("same address", 10.0, 5.0, "address", 1),
            ("same street", 30.0, 5.0, "street", 3),
            ("masked", 30.0, 5.0, "commune", 3),
        ],
    )
