"""Test the output of the data quality checks and their handling of edge cases."""

import pytest

from sitebook import Register
from sitebook.operators import joins
from sitebook.quality.drift import measure_release_drift
from sitebook.quality.identifiers import with_confirmed_repairs
from sitebook.quality.links import find_link_problems
from sitebook.quality.profile import profile_text_columns
from sitebook.quality.towns import standardize_town_names
from sitebook.quality.validation import validate_sites, with_rule_violations
from sitebook.storage import Folder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    override_spark_conf,
    get_shuffle_row_counts,
)
from tests.tables import (
    make_succession_links_df,
    make_geolocation_df,
    make_establishments_df,
    table,
    make_legal_units_df,
)


def test_each_site_is_either_accepted_or_quarantined(spark, awkward_delivery, tmp_path):
    sites_df = Register(spark, awkward_delivery).establishments
    validate_sites(sites_df, Folder(spark, tmp_path))
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )

    assert_same_rows(
        accepted_df.union(quarantine_df).drop("broken_rules"), sites_df.distinct()
    )
    assert {bool(row.broken_rules) for row in accepted_df.collect()} == {False}
    assert {bool(row.broken_rules) for row in quarantine_df.collect()} == {True}


def test_valid_input_writes_empty_readable_quarantine(spark, tmp_path):
    validate_sites(
        make_establishments_df(dict(siret="0" * 14, postal="[ND]")),
        Folder(spark, tmp_path),
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()


def test_validation_shuffles_only_records_with_duplicate_siret(
    no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "_WORTH_NARROWING_BYTES", 0)
    records = [dict(siret=f"{number:014d}") for number in range(1_000)]
    checked_df = with_rule_violations(make_establishments_df(*records, *records[:10]))

    assert sum(get_shuffle_row_counts(checked_df)) < 50
    assert_same_rows(checked_df.drop("broken_rules"), make_establishments_df(*records))


def test_validation_removes_only_exact_duplicates_with_or_without_siret(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_WORTH_NARROWING_BYTES", 0)
    valid_records = [
        dict(siret="1" * 14),
        dict(siret="1" * 14, town=None),
        dict(siret="2" * 14),
    ]
    invalid_records = [
        dict(siret=None),
        dict(siret=None, town="POISSY"),
        dict(siret=""),
    ]
    invalid_records += [dict(siret="1" * 14, state=None)]
    sites_df = make_establishments_df(
        *valid_records, *invalid_records * 2, *valid_records[:1] * 200
    )

    result = validate_sites(sites_df, Folder(spark, tmp_path / "odd"))

    assert_same_rows(
        result.accepted.drop("broken_rules"), make_establishments_df(*valid_records)
    )
    assert_same_rows(
        result.quarantine.drop("broken_rules"), make_establishments_df(*invalid_records)
    )
    assert all(
        df.isEmpty()
        for df in validate_sites(
            make_establishments_df(), Folder(spark, tmp_path / "none")
        )
    )


def test_validation_preserves_max_concurrent_writers_setting(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with override_spark_conf(spark, {conf_key: "1"}):
        validate_sites(
            make_establishments_df(dict(siret="1" * 14), dict(siret="1")),
            Folder(spark, tmp_path),
        )
        assert spark.conf.get(conf_key) == "1"


def test_validation_error_reports_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="dateDebut"):
        validate_sites(
            make_establishments_df().drop("dateDebut"), Folder(spark, tmp_path)
        )


def test_town_name_standardization_is_idempotent(spark, awkward_delivery):
    standardized_df = standardize_town_names(
        Register(spark, awkward_delivery).establishments
    ).selectExpr(
        "siret",
        "commune_code AS codeCommuneEtablissement",
        "usual_ville AS libelleCommuneEtablissement",
    )
    assert standardize_town_names(standardized_df).filter("changed").isEmpty()


def test_profiles_columns_of_empty_table():
    assert collect_sorted_rows(
        profile_text_columns({"labels": table("zone_labels")})
    ) == [("labels", column, 0, 0, 0, 0, 0, None) for column in ("code_qp", "lib_qp")]


def test_drift_requires_distribution_shift_with_enough_rows_or_missing_department():
    previous_df = make_geolocation_df(
        *[dict(commune="78646", zone="QN07801A")] * 100,
        dict(commune="01001"),
        dict(commune="2A004"),
    )
    latest_df = make_geolocation_df(
        *[dict(commune="78646", zone="QN07809Z", quality="33")] * 80,
        dict(commune="01001", quality="33"),
    ).drop("epsg")

    drifted_df = measure_release_drift(previous_df, latest_df, min_shift=0.01).filter(
        "drifted"
    )

    assert_same_rows(
        drifted_df.filter("latest_rows > 0").select(
            "department", "column_name", "shift"
        ),
        [("78", "epsg", 1.0), ("78", "qualite_xy", 1.0)],
    )
    assert set(
        collect_sorted_rows(drifted_df.filter("latest_rows = 0"), "department", "shift")
    ) == {("2A", None)}


def test_flags_links_on_cycles_but_not_links_leading_into_them():
    cycle_edges = ["ab", "ba", "cd", "de", "ef", "fg", "gc"]
    links_df = make_succession_links_df(
        *(dict(old=old, new=new) for old, new in [*cycle_edges, "st", "tc", "ex", "zz"])
    )
    problems_df = find_link_problems(
        make_establishments_df(*(dict(siret=siret) for siret in "abcdefgstxz")),
        links_df,
    )
    assert collect_sorted_rows(problems_df, "old_siret", "new_siret", "problem") == [
        *((old, new, "on_cycle") for old, new in cycle_edges),
        ("z", "z", "link_to_itself"),
    ]


def test_applies_only_repairs_confirmed_by_register():
    malformed_record = dict(siret="1 2", siren="7", postal="1000", commune="01053")
    sites_df = make_establishments_df(
        malformed_record,
        malformed_record,
        dict(siret="sound", siren=None, postal="01000", commune="01053"),
        dict(siret="13", siren=" ", postal="1000", commune=None),
    )
    legal_units_df = make_legal_units_df(
        dict(siren="000000007"), dict(siren="000000000")
    )
    repaired_df = with_confirmed_repairs(
        sites_df, legal_units_df, make_geolocation_df(dict(siret="00000000000012"))
    )
    assert repaired_df.columns == sites_df.columns
    assert collect_sorted_rows(
        repaired_df, "siret", "siren", "codePostalEtablissement"
    ) == [
        *[("00000000000012", "000000007", "01000")] * 2,
        ("13", " ", "1000"),
        ("sound", None, "01000"),
    ]
