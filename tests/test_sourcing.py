"""Test the sourcing job end to end, including staging and restarts."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from sitebook import Snapshots, SourcingRun
from sitebook.layout import EXPORT_COLUMNS
from sitebook.plans.jobs import extract_without_labels, sourcing_extract_by_department
from sitebook.sinks.csv_files import read_spreadsheet_csv
from sitebook.sinks.export import Export
from sitebook.sources.staging import StagingArea, describe_copies
from sitebook.storage import Folder
from tests.support import assert_same_rows, collect_sorted_rows
from tests.tables import write_register_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_register_tables(
        tmp_path / "delivery",
        legal_units=[dict(name="ACME"), dict(name="ACME"), dict(siren=None)],
        establishments=[
            dict(siret="a"),
            dict(siret="b"),
            dict(siret="c", postal="01000"),
        ],
        geolocation=[dict(siret="a", zone="QN07801A")],
    )


@pytest.fixture
def run(data_dir, tmp_path):
    started_at = datetime(2026, 3, 9, 7, 5, 59)
    return SourcingRun(
        Snapshots.in_folder(data_dir), str(tmp_path / "out"), started_at=started_at
    )


def list_entry_names(folder) -> list[str]:
    return sorted(entry.name for entry in Path(folder).iterdir())


def raise_connection_error(*_, **__):
    raise ConnectionError("the cluster went away")


def test_csv_and_parquet_exports_have_run_name_and_same_rows(spark, run):
    export = run.execute(spark)

    assert list_entry_names(run.output_dir) == [
        "sourcing_78_20260309_0705.csv",
        "sourcing_78_20260309_0705.parquet",
    ]
    assert collect_sorted_rows(export.read(), "siret", "age_entreprise") == [
        ("a", 10.2),
        ("b", 10.2),
    ]
    assert_same_rows(
        read_spreadsheet_csv(spark, export.csv.path, export.read().schema),
        export.read(),
    )
    part_file = next(Path(export.parquet.path).glob("*.parquet"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_empty_department_exports_whole_country(spark, run):
    export = replace(run, department="").execute(spark)
    csv_path = str(Path(run.output_dir, "sourcing_FRANCE_20260309_0705.csv"))
    assert read_spreadsheet_csv(spark, csv_path, export.read().schema).count() == 3


def test_empty_csv_export_has_header(spark, run):
    (part_file,) = Path(replace(run, department="99").execute(spark).csv.path).glob(
        "*.csv"
    )
    assert (
        part_file.read_text(encoding="utf-8")
        == "\ufeff" + ";".join(EXPORT_COLUMNS) + "\n"
    )


def test_extract_without_labels_logs_missing_file_and_continues(
    spark, data_dir, caplog
):
    extract_df = extract_without_labels(spark, data_dir)
    assert collect_sorted_rows(extract_df, "siret", "nom_qpv") == [
        ("a", "QN07801A"),
        ("b", None),
    ]
    assert "No label file" in caplog.text


@pytest.mark.parametrize(
    ("content", "label"),
    [
        ("COD_VAR,Lib_Var\nQN07801A,Prés\n", "Prés"),
        ("a,b\nQN07801A,Prés\n", "QN07801A"),
        (None, "QN07801A"),
    ],
    ids=["usable", "unknown headers", "missing"],
)
def test_label_file_is_optional(spark, run, tmp_path, content, label):
    label_file = tmp_path / "labels.csv"
    if content:
        label_file.write_text(content, encoding="utf-8")
    export = replace(run, label_file=str(label_file)).execute(spark)
    assert export.read().filter("siret = 'a'").first().nom_qpv == label


def test_unreadable_label_file_fails_run_without_output(spark, run, tmp_path):
    label_file = tmp_path / "labels.csv"
    label_file.write_text("code_qp,lib_qp\nQN07801A,Prés\n", encoding="latin-1")
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        replace(run, label_file=str(label_file)).execute(spark)
    assert not list(Path(run.output_dir).glob("*"))


def test_exports_of_another_run_are_not_overwritten_or_reused(spark, run):
    run.execute(spark)
    conflicting_run = replace(run, mainland_only=False)
    for execute in (
        conflicting_run.execute,
        conflicting_run.execute_restartably,
        conflicting_run.execute_restartably,
    ):
        with pytest.raises(FileExistsError):
            execute(spark)


def test_rejects_path_as_department(run):
    with pytest.raises(ValueError, match="not a department"):
        replace(run, department="../78")


@pytest.mark.parametrize("step", ["write_parquet", "write_csv"])
def test_failed_run_resumes_from_staged_copies(spark, run, data_dir, monkeypatch, step):
    staging_dir = Path(urlparse(run.staging_folder(spark).path).path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Export, step, raise_connection_error)
        run.execute_restartably(spark)
    assert list_entry_names(staging_dir) == sorted(Snapshots._fields)

    write_register_tables(Path(data_dir), establishments=[dict(siret="republished")])
    export = replace(run).execute_restartably(spark)

    assert collect_sorted_rows(export.read(), "siret") == [("a",), ("b",)]
    assert_same_rows(
        read_spreadsheet_csv(spark, export.csv.path, export.read().schema),
        export.read(),
    )
    assert not staging_dir.exists()
    assert all(Path(source).exists() for source in run.snapshots)


def test_staging_reuses_complete_copies_and_restages_partial_ones(spark, run, tmp_path):
    class FailingStagingArea(StagingArea):
        def write(self, name, df, path):
            super().write(
                name, df if name == "legal_units" else df.filter("siret = 'a'"), path
            )
            if name == "establishments":
                raise_connection_error()

    staging_dir = tmp_path / "staging"
    with pytest.raises(ConnectionError):
        FailingStagingArea(Folder(spark, staging_dir)).stage(run.snapshots)
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (staging_dir / "legal_units").rglob("*")
    }

    copies = StagingArea(Folder(spark, staging_dir)).stage(run.snapshots)

    assert collect_sorted_rows(describe_copies(spark, copies)) == [
        ("establishments", "staged", 3, 3, 0),
        ("geolocation", "staged", 1, 1, 0),
        ("legal_units", "reused", 3, 1, 1),
    ]
    assert original_mtimes == {
        file: file.stat().st_mtime_ns
        for file in (staging_dir / "legal_units").rglob("*")
    }
    for copy, source_df in zip(copies, run.snapshots.read(spark)):
        assert_same_rows(spark.read.parquet(copy.path), source_df)


def test_staging_fails_on_missing_source_before_copying(spark, run, tmp_path):
    sources = run.snapshots._replace(geolocation=str(tmp_path / "absent.parquet"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        StagingArea(Folder(spark, tmp_path / "staging")).stage(sources)
    assert not (tmp_path / "staging").exists()


def test_writes_standalone_exports_per_department(spark, data_dir, tmp_path):
    output_dir = tmp_path / "out"
    result_df = sourcing_extract_by_department(
        spark, data_dir, output_dir=str(output_dir)
    )

    assert collect_sorted_rows(result_df, "department", "siret") == [
        ("01", "c"),
        ("78", "a"),
        ("78", "b"),
    ]
    (success_marker,) = output_dir.glob("_SUCCESS_*")
    timestamp = success_marker.name.removeprefix("_SUCCESS_")
    assert Folder(spark, output_dir).names() == [
        f"sourcing_{department}_{timestamp}.{extension}"
        for department in ("01", "78")
        for extension in ("csv", "parquet")
    ]
    (part_file,) = (output_dir / f"sourcing_01_{timestamp}.csv").glob("*.csv")
    assert part_file.read_bytes().startswith(b"\xef\xbb\xbfsiren;")
    header, row = csv.reader(
        part_file.read_text(encoding="utf-8-sig").splitlines(), delimiter=";"
    )
    assert (tuple(header), row[1]) == (EXPORT_COLUMNS, "c")
