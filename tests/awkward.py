"""A small synthetic register dominated by ties, boundary values and malformed data.

Every column is sampled from a small set of values to maximize collisions between rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

_SIRETS = [f"{number:014d}" for number in range(400)] + ["123", " 0000000000001", "é"]
_UNKNOWN_SIRETS = [f"9{number:013d}" for number in range(30)]
_SIRENS = (
    [f"{number:09d}" for number in range(90)]
    + ["000000001"] * 45
    + [None, "", "12"] * 2
)
_ZONES = [
    "QN07801A",
    "QN07802B",
    "QN97401A",
    "qn07801a",
    "HZ ",
    "HZ",
    "HZ",
    "CSZ",
    "",
    None,
]
_COMMUNES = ["78646", "78646", "78621", "97411", "2A004", "7", "", None]
_DATES = [
    *(
        "2015-12-31",
        "2016-01-01",
        "2016-1-31",
        "2016-03-31",
        "2016-04-01",
        "2016-12-31",
    ),
    *("2017-01-01", "2019-1-1", "2020-02-29", "2022-12-31", "2023-01-01", "2025-12-31"),
    *("2026-01-01", "2026-01-05", "1900-01-01", "2021-02-30", "2020", "01/02/2020"),
    *("2020-01-01T00:00:00", "2020-01-01 ", "2020-01-01\n", "", None),
]
_NAMES = [
    *(
        "ATELIER DU PORT",
        "Atelier du Port",
        "ATELIERS DU PORT",
        "ATELIER DU PONT!",
        "TELIER DU POR",
    ),
    *(
        "ÉTOILE",
        "ETOILE",
        "ÉTOILES",
        "TOILE",
        "ÉPICERIE ŒUF",
        "EPICERIE OEUF",
        "[ND]",
        " ",
        "",
    ),
    *("LONG " * 300, "LONG " * 299 + "LUNGE", None, None, None),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    def make_timestamp() -> datetime:
        minutes = pick([0, 0, 15, 30, 60, 61, 1439])
        return datetime(2026, 1, 1) + timedelta(
            days=pick([0, 1, 3, 4, 7, 14, 30]), minutes=minutes
        )

    def make_establishment(siret: str) -> dict:
        return {
            "siret": siret,
            "siren": pick(_SIRENS),
            "diffusion": pick(["O", "O", "O", "P", "p", None]),
            "created": pick(_DATES),
            "since": pick(_DATES),
            "state": pick(["A"] * 5 + ["F"] * 4 + ["a", None]),
            "staff": pick(["NN", "00", "01", None]),
            "edited": pick(
                [make_timestamp(), datetime(2025, 6, 1), datetime(1969, 12, 31, 23, 59)]
            ),
            "head": pick([True, False, None]),
            "extra": pick([None, "", ' "B"; 2\\', "ligne\nsuivante", "\t"]),
            "number": pick(
                ["1", " 1", "1\xa0", "[ND]", "", None, *map(str, range(2, 12))]
            ),
            "street": pick(
                ["HAUTE", "haute", "\tHAUTE", "DES PRÉS", "des prés", "[nd]", None]
            ),
            "postal": pick(
                ["78000"] * 3 + ["78190", "97400", "20000", " 78000", "7", "[ND]", None]
            ),
            "town": pick(["ÉVRY", "EVRY", "Évry", "", None]),
            "commune": pick(_COMMUNES),
            "activity": pick(["47.17K", "47.17K", "47.28L", "56.17K", "", None]),
        }

    def make_geolocation() -> dict:
        # Steps of 10 m put many pairs exactly 50 m or 250 m apart.
        x, y = (10.0 * rng.randrange(-20, 20) for _ in "xy")
        return {
            "siret": pick(_SIRETS + _UNKNOWN_SIRETS + [None] * 5),
            "x": pick([x] * 12 + [0.0, 30_000.0, nan, inf, None]),
            "y": pick([y] * 12 + [0.0, -inf, None]),
            "epsg": pick(["2154"] * 8 + ["2975", None]),
            "zone": pick(_ZONES),
            "commune": pick(_COMMUNES),
            "quality": pick(["11", "12", "21", "22", "33", "9", None]),
            "certainty": pick(["1", "2", "3", "", None]),
            "precision": pick([60.0, 240.0, nan, inf, None]),
            # Multiples of 1/512 are exact in binary, so many points lie exactly on an edge.
            "longitude": pick([rng.randrange(-6, 14) / 512] * 8 + [nan, None]),
            "latitude": pick([48 + rng.randrange(-3, 12) / 512] * 8 + [inf, None]),
        }

    def make_prior_geolocation() -> dict:
        return {
            "siret": pick(_SIRETS + [None] * 5),
            "epsg": pick([2154, 2154, 2975, None]),
            "zone": pick(_ZONES),
            "commune": pick(_COMMUNES),
            "quality": pick([11, 12, 9, None]),
        }

    def make_legal_unit() -> dict:
        return {
            "siren": pick(_SIRENS + ["999999999"]),
            "name": pick(_NAMES),
            "surname": pick(["MARTIN", "MARTINE", "", None]),
            "first_name": pick(["Élise", "Luc", None]),
            "diffusion": pick(["O"] * 12 + ["P", None]),
            "state": pick(["A", "A", "C", None]),
            "created": pick(_DATES),
            "form": pick(["1000", "5710", None]),
            "activity": pick(["47.17K", "56.17K", "", None]),
        }

    skewed_sirets = _SIRETS[:60] + _UNKNOWN_SIRETS + [_SIRETS[0]] * 40

    def make_succession_link() -> dict:
        return {
            "old": pick(_SIRETS[:120] + _UNKNOWN_SIRETS),
            "new": pick(skewed_sirets),
            "day": pick([date(2020, 1, 1), date(2021, 1, 1), None]),
            "continues": pick([True, True, True, False, None]),
            "edited": pick([make_timestamp(), make_timestamp(), None]),
        }

    return {
        "establishments": add_duplicates(
            [
                make_establishment(siret) | pick([{}, {}, {"edited": None}])
                for siret in _SIRETS
            ]
        ),
        "establishment_updates": add_duplicates(
            [
                make_establishment(pick(skewed_sirets))
                | {"id": n, "received": make_timestamp()}
                for n in range(300)
            ]
        ),
        "legal_units": add_duplicates([make_legal_unit() for _ in range(160)]),
        "geolocation": add_duplicates([make_geolocation() for _ in range(700)]),
        "geolocation_prior": add_duplicates(
            [make_prior_geolocation() for _ in range(500)]
        ),
        "succession_links": add_duplicates(
            [make_succession_link() for _ in range(170)]
        ),
        "zone_labels": [
            {
                "code": pick(_ZONES),
                "label": pick([None, "", " Nord ", 'Les "Prés", Sud', "a\r\nb"]),
            }
            for _ in range(12)
        ],
        "zone_outlines": [
            {"name": f"{n}.geojson", "content": text}
            for n, text in enumerate(_build_zone_geojson())
        ],
    }


def _build_zone_geojson() -> list[str]:
    def ring(*vertices: tuple[int, int]) -> list[list[float]]:
        return [[x / 512, 48 + y / 512] for x, y in (*vertices, vertices[0])]

    def feature(
        code: str | None, label: str | None, geometry_type: str | None, coordinates=None
    ) -> dict:
        geometry = (
            {"coordinates": coordinates, "type": geometry_type}
            if geometry_type
            else None
        )
        return {
            "type": "Feature",
            "properties": {"code_qp": code, "lib_qp": label},
            "geometry": geometry,
        }

    def feature_collection(*features: dict, indent: int | None = None) -> str:
        return json.dumps(
            {"type": "FeatureCollection", "features": features}, indent=indent
        )

    polygon_with_hole = [
        ring((-2, 0), (6, 0), (6, 6), (-2, 6)),
        ring((0, 1), (0, 5), (4, 5), (4, 1)),
    ]
    multipolygon = [
        [ring((4, 4), (10, 4), (4, 10))],
        [ring((9, -1), (11, -1), (11, 1), (9, 1))],
    ]
    return [
        feature_collection(
            feature("QN07802B", "Cité", "Polygon", polygon_with_hole),
            feature("QN97401A", "Île", None),
        ),
        feature_collection(
            feature("QN07801A", None, "MultiPolygon", multipolygon),
            feature(
                "QN07801A", "Prés", "Polygon", [ring((5, 5), (7, 5), (7, 7), (5, 7))]
            ),
            feature(None, "Sans code", "Polygon", polygon_with_hole),
            {"type": "Feature", "properties": None, "geometry": None},
            indent=2,
        ),
        feature_collection(),
        feature_collection(
            feature("QN00001A", "Tronqué", "Polygon", polygon_with_hole)
        )[:-1],
    ]
