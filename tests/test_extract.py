"""Tests for the extract, using hand-written rows that each cover one business rule."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from sitebook import Snapshots, enrich, export_layout
from sitebook.layout import EXPORT_COLUMNS
from sitebook.plans.extract import build_department_extracts
from tests.support import (
    assert_same_rows,
    get_sample_dir,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import (
    make_geolocation_df,
    make_establishments_df,
    table,
    make_legal_units_df,
)

AS_OF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def inputs():
    return {
        "legal_units": make_legal_units_df(
            dict(siren="1", name="ACME"),
            dict(siren="1", name="ZÉNITH"),
            dict(siren="1"),
            dict(siren="2", surname="MARTIN", first_name="Élise"),
            dict(siren="3", surname="DURAND"),
            dict(siren="4", name="", surname="PETIT", first_name="Luc"),
            dict(siren="5", name="SANS SITE"),
            dict(siren=None, name="SANS CLE"),
        ),
        "establishments": make_establishments_df(
            dict(
                siret="plain",
                siren="1",
                number="12",
                street="DE LA PAIX",
                since="2020-05-05",
            ),
            dict(
                siret="closed",
                siren="1",
                head=False,
                number=None,
                state="F",
                since="2020-7-1",
            ),
            dict(
                siret="blank",
                siren="2",
                head=None,
                number=None,
                street=None,
                created="2021-02-30",
            ),
            dict(
                siret="padded",
                siren="3",
                number="\t3",
                street="HAUTE\xa0",
                state="F",
                since="n/a",
            ),
            dict(siret="future", siren="4", created="2028-01-01"),
            dict(siret="unlocated", siren="9", created="2026-01-05"),
            dict(siret="border", siren="1", state=None, since="2020-01-01"),
            dict(siret="overseas", siren=None),
            dict(siret="twice", siren="2"),
            dict(siret="paris", siren="1", postal="75001"),
            dict(siret="nowhere", siren="1", postal=None),
        ),
        "geolocation": make_geolocation_df(
            dict(siret="plain", zone="QN07801A"),
            dict(siret="closed", zone="HZ", certainty="2", quality="12"),
            dict(siret="blank", zone="QN07899Z", certainty="3", quality="21"),
            dict(siret="padded", zone="CSZ", certainty=None, quality="22"),
            dict(siret="future", zone="", certainty="9", quality="33"),
            dict(siret="border", zone="QN07801A", commune="95018"),
            dict(siret="overseas", zone="QN07801A", epsg="5490"),
            dict(siret="twice", zone="QN07802B", quality="99"),
            dict(siret="twice", zone=None),
        ),
        "labels": table(
            "zone_labels",
            dict(code="QN07801A", label="Les Prés, Nord"),
            dict(code="QN07801A", label="Prés"),
            dict(code="QN07802B"),
        ).toDF("qpv_code", "nom_qpv"),
    }


def build_extract(inputs, **overrides):
    return export_layout(enrich(**(inputs | {"as_of": AS_OF} | overrides)))


@pytest.fixture(scope="module")
def values(inputs):
    rows = build_extract(inputs).collect()
    return lambda siret, *columns: {
        tuple(row[c] for c in columns) for row in rows if row.siret == siret
    }


def test_typical_site_has_expected_values_in_all_columns(inputs):
    result_df = build_extract(inputs)
    assert result_df.filter("siret = 'plain'").first().asDict() == {
        "siren": "1",
        "siret": "plain",
        "type_etablissement": "Siège",
        "raison_sociale": "ACME",
        "code_postal": "78000",
        "ville": "VERSAILLES",
        "adresse": "12 DE LA PAIX",
        "dateCreationEtablissement": date(2016, 1, 1),
        "etatAdministratifEtablissement": "A",
        "dateFermetureEtablissement": None,
        "age_entreprise": 10.0,
        "is_qpv": True,
        "qpv_code": "QN07801A",
        "nom_qpv": "Les Prés, Nord",
        "qpv_qualite": "Sûr",
        "geocodage_qualite": "Voie sûre, numéro trouvé",
    }
    assert tuple(result_df.columns) == EXPORT_COLUMNS
    assert result_df.count() == 10


@pytest.mark.parametrize(
    ("siret", "column", "expected"),
    [
        ("blank", "raison_sociale", "MARTIN Élise"),
        ("padded", "raison_sociale", None),
        ("future", "raison_sociale", ""),
        ("unlocated", "raison_sociale", None),
        ("overseas", "raison_sociale", None),
        ("closed", "type_etablissement", "Établissement"),
        ("blank", "type_etablissement", "Établissement"),
        ("closed", "adresse", "HAUTE"),
        ("blank", "adresse", ""),
        ("padded", "adresse", "3 HAUTE"),
        ("closed", "dateFermetureEtablissement", date(2020, 7, 1)),
        ("border", "dateFermetureEtablissement", None),
        ("closed", "age_entreprise", 4.5),
        ("blank", "age_entreprise", None),
        ("padded", "age_entreprise", 10.0),
        ("future", "age_entreprise", -2.0),
        ("unlocated", "age_entreprise", 0.0),
        ("closed", "qpv_qualite", "Probable"),
        ("blank", "qpv_qualite", "Aléatoire ou indéterminé"),
        ("future", "qpv_qualite", None),
        ("closed", "geocodage_qualite", "Voie sûre, position aléatoire dans la voie"),
        ("blank", "geocodage_qualite", "Voie probable, numéro trouvé"),
        (
            "padded",
            "geocodage_qualite",
            "Voie probable, position aléatoire dans la voie",
        ),
        (
            "future",
            "geocodage_qualite",
            "Voie inconnue, position aléatoire dans la commune",
        ),
    ],
)
def test_derived_values(values, siret, column, expected):
    assert values(siret, column) == {(expected,)}


@pytest.mark.parametrize(
    ("siret", "expected"),
    [
        ("closed", {(False, "HZ", "HZ")}),
        ("padded", {(False, "CSZ", "CSZ")}),
        ("future", {(False, "", "")}),
        ("blank", {(True, "QN07899Z", "QN07899Z")}),
        ("unlocated", {(False, None, None)}),
        ("border", {(False, None, None)}),
        ("overseas", {(False, None, None)}),
        ("twice", {(True, "QN07802B", "QN07802B"), (False, None, None)}),
        ("paris", set()),
        ("nowhere", set()),
    ],
)
def test_district_status(values, siret, expected):
    assert values(siret, "is_qpv", "qpv_code", "nom_qpv") == expected


def get_first_district_sirets(df) -> set[str]:
    return {row.siret for row in df.filter("qpv_code = 'QN07801A'").collect()}


@pytest.mark.parametrize("department", [None, ""])
def test_extract_is_nationwide_without_department(inputs, department):
    result_df = build_extract(inputs, department=department)
    assert result_df.count() == 12
    assert get_first_district_sirets(result_df) == {"plain", "border"}


def test_includes_other_coordinate_systems_when_mainland_only_is_false(inputs):
    assert get_first_district_sirets(build_extract(inputs, mainland_only=False)) == {
        "plain",
        "overseas",
    }


@pytest.mark.parametrize(
    ("column", "regained"), [("epsg", "overseas"), ("plg_code_commune", "border")]
)
def test_filter_is_skipped_when_its_column_is_missing(inputs, column, regained):
    result_df = build_extract(inputs, geolocation=inputs["geolocation"].drop(column))
    assert get_first_district_sirets(result_df) == {"plain", regained}


def test_column_name_case_and_input_types_do_not_affect_result(inputs):
    int_casts = {
        name: col(name).cast("int") for name in ("epsg", "qualite_xy", "qualite_qp24")
    }
    geolocation_df = inputs["geolocation"].withColumns(int_casts)
    date_casts = {
        name: col(name).try_cast("date")
        for name in ("dateCreationEtablissement", "dateDebut")
    }
    result_df = build_extract(
        inputs,
        geolocation=geolocation_df.toDF(*map(str.upper, geolocation_df.columns)),
        establishments=inputs["establishments"].withColumns(date_casts),
    )
    assert_same_rows(result_df, build_extract(inputs))


def test_integer_postal_code_is_not_zero_padded(inputs):
    sites_df = inputs["establishments"].withColumn("codePostalEtablissement", lit(1000))
    assert build_extract(inputs, establishments=sites_df, department="01").isEmpty()


def test_missing_district_column_produces_null_status(inputs):
    result_df = build_extract(
        inputs, geolocation=inputs["geolocation"].drop("plg_qp24")
    )
    assert tuple(result_df.columns) == EXPORT_COLUMNS[:-2]
    assert (
        collect_sorted_rows(result_df, "is_qpv", "qpv_code", "nom_qpv")
        == [(None, None, None)] * 10
    )


def test_missing_quality_column_produces_null_labels(inputs):
    result_df = build_extract(
        inputs, geolocation=inputs["geolocation"].drop("qualite_xy")
    )
    assert collect_sorted_rows(result_df, "geocodage_qualite") == [(None,)] * 10


def test_missing_labels_fall_back_to_district_codes(inputs):
    assert all(
        row.nom_qpv == row.qpv_code
        for row in build_extract(inputs, labels=None).collect()
    )


def test_ages_are_computed_as_of_today_by_default(inputs):
    row = build_extract(inputs, as_of=None).filter("siret = 'plain'").first()
    expected_years = (date.today() - date(2016, 1, 1)).days / 365.25
    assert row.age_entreprise == pytest.approx(expected_years, abs=0.06)


@pytest.mark.parametrize(
    ("snapshot", "column"),
    [
        ("legal_units", "nomUniteLegale"),
        ("establishments", "dateDebut"),
        ("geolocation", "siret"),
    ],
)
def test_missing_required_column_raises_error_with_column_name(
    inputs, snapshot, column
):
    with pytest.raises(ValueError, match=f"{snapshot} lacks .*{column}"):
        build_extract(inputs, **{snapshot: inputs[snapshot].drop(column)})


def test_combined_extract_matches_per_department_extracts(inputs):
    combined_df = build_department_extracts(**inputs, as_of=AS_OF)
    per_department_rows = [
        (d, *row)
        for d in ("75", "78")
        for row in build_extract(inputs, department=d).collect()
    ]
    assert_same_rows(combined_df, per_department_rows)


def test_legacy_schema_is_converted_to_export_layout(spark):
    legacy_columns = [
        "note",
        "date_fermeture",
        "x",
        "X",
        "a.b",
        "siret",
        "is_qpv_poly",
        "siren",
    ]
    export_df = export_layout(
        spark.createDataFrame([tuple(legacy_columns)], legacy_columns)
    )
    assert export_df.columns == [
        "siren",
        "siret",
        "dateFermetureEtablissement",
        "note",
        "X",
        "a.b",
    ]
    assert collect_sorted_rows(export_df) == [
        ("siren", "siret", "date_fermeture", "note", "X", "a.b")
    ]
    assert export_layout(export_df).columns == export_df.columns


def test_plan_prunes_columns_pushes_down_filters_and_avoids_python_udfs(spark):
    plan = get_physical_plan(
        export_layout(
            enrich(*Snapshots.in_folder(get_sample_dir("sf0.001")).read(spark))
        )
    )
    assert "StringStartsWith(codePostalEtablissement,78)" in plan
    assert "StringStartsWith(plg_code_commune,78)" in plan
    assert "EqualTo(epsg,2154)" in plan
    for unexpected in (
        "enseigne1Etablissement",
        "x_longitude",
        "categorieJuridique",
        "Python",
        "Cartesian",
    ):
        assert unexpected not in plan
