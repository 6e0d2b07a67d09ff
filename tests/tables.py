"""Build register test tables from defaults and overrides. All names and addresses are fictitious."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT = pa.string()
_NUMBER = pa.float64()
_FLAG = pa.bool_()
_MOMENT = pa.timestamp("us")

# Column specs for each table: alias -> (column name, Arrow type, default value).
_SITE_COLUMNS = {
    "siret": ("siret", _TEXT, None),
    "siren": ("siren", _TEXT, "000000001"),
    "diffusion": ("statutDiffusionEtablissement", _TEXT, "O"),
    "created": ("dateCreationEtablissement", _TEXT, "2016-01-01"),
    "staff": ("trancheEffectifsEtablissement", _TEXT, "01"),
    "edited": ("dateDernierTraitementEtablissement", _MOMENT, datetime(2025, 6, 1)),
    "head": ("etablissementSiege", _FLAG, True),
    "extra": ("complementAdresseEtablissement", _TEXT, None),
    "number": ("numeroVoieEtablissement", _TEXT, "1"),
    "street_type": ("typeVoieEtablissement", _TEXT, "RUE"),
    "street": ("libelleVoieEtablissement", _TEXT, "HAUTE"),
    "postal": ("codePostalEtablissement", _TEXT, "78000"),
    "town": ("libelleCommuneEtablissement", _TEXT, "VERSAILLES"),
    "commune": ("codeCommuneEtablissement", _TEXT, "78646"),
    "since": ("dateDebut", _TEXT, None),
    "state": ("etatAdministratifEtablissement", _TEXT, "A"),
    "sign": ("enseigne1Etablissement", _TEXT, None),
    "activity": ("activitePrincipaleEtablissement", _TEXT, "47.17K"),
}
TABLE_COLUMNS = {
    "establishments": _SITE_COLUMNS,
    "establishment_updates": {
        "id": ("update_id", pa.int64(), None),
        "received": ("received_at", _MOMENT, datetime(2026, 1, 20)),
        **_SITE_COLUMNS,
    },
    "legal_units": {
        "siren": ("siren", _TEXT, "000000001"),
        "diffusion": ("statutDiffusionUniteLegale", _TEXT, "O"),
        "created": ("dateCreationUniteLegale", _TEXT, "2016-01-01"),
        "first_name": ("prenomUsuelUniteLegale", _TEXT, None),
        "state": ("etatAdministratifUniteLegale", _TEXT, "A"),
        "surname": ("nomUniteLegale", _TEXT, None),
        "name": ("denominationUniteLegale", _TEXT, None),
        "form": ("categorieJuridiqueUniteLegale", _TEXT, "5710"),
        "activity": ("activitePrincipaleUniteLegale", _TEXT, "47.17K"),
    },
    "geolocation": {
        "siret": ("siret", _TEXT, None),
        "x": ("x", _NUMBER, 600_000.0),
        "y": ("y", _NUMBER, 6_800_000.0),
        "quality": ("qualite_xy", _TEXT, "11"),
        "epsg": ("epsg", _TEXT, "2154"),
        "zone": ("plg_qp24", _TEXT, "HZ"),
        "certainty": ("qualite_qp24", _TEXT, "1"),
        "commune": ("plg_code_commune", _TEXT, "78646"),
        "precision": ("distance_precision", _NUMBER, None),
        "latitude": ("y_latitude", _NUMBER, None),
        "longitude": ("x_longitude", _NUMBER, None),
    },
    "geolocation_prior": {
        "siret": ("SIRET", _TEXT, None),
        "epsg": ("EPSG", pa.int32(), 2154),
        "commune": ("PLG_CODE_COMMUNE", _TEXT, "78646"),
        "zone": ("PLG_QP24", _TEXT, "HZ"),
        "certainty": ("QUALITE_QP24", pa.int32(), 1),
        "quality": ("QUALITE_XY", pa.int32(), 11),
        "precision": ("DISTANCE_PRECISION", _NUMBER, None),
    },
    "succession_links": {
        "old": ("siretEtablissementPredecesseur", _TEXT, None),
        "new": ("siretEtablissementSuccesseur", _TEXT, None),
        "day": ("dateLienSuccession", pa.date32(), date(2020, 1, 1)),
        "head": ("transfertSiege", _FLAG, False),
        "continues": ("continuiteEconomique", _FLAG, True),
        "edited": (
            "dateDernierTraitementLienSuccession",
            _MOMENT,
            datetime(2026, 1, 10),
        ),
    },
    "zone_labels": {"code": ("code_qp", _TEXT, None), "label": ("lib_qp", _TEXT, None)},
    "zone_label_files": {
        "name": ("file_name", _TEXT, None),
        "content": ("content", _TEXT, None),
    },
    "zone_outlines": {
        "name": ("file_name", _TEXT, None),
        "content": ("content", _TEXT, None),
    },
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    column_specs = TABLE_COLUMNS[table_name]
    assert all(row.keys() <= column_specs.keys() for row in rows)
    return pa.table(
        {
            column_name: pa.array([row.get(alias, default) for row in rows], dtype)
            for alias, (column_name, dtype, default) in column_specs.items()
        }
    )


def write_register_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all register tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def table(table_name: str, *rows: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(table_name, list(rows))
    )


def make_establishments_df(*rows: dict) -> DataFrame:
    return table("establishments", *rows)


def updates(*rows: dict) -> DataFrame:
    return table("establishment_updates", *rows)


def make_legal_units_df(*rows: dict) -> DataFrame:
    return table("legal_units", *rows)


def make_geolocation_df(*rows: dict) -> DataFrame:
    return table("geolocation", *rows)


def make_succession_links_df(*rows: dict) -> DataFrame:
    return table("succession_links", *rows)
