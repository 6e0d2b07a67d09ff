"""Byte-level and round-trip tests for CSV and GeoJSON I/O."""

import json
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from sitebook.plans.jobs import resolve_label_files, spreadsheet_csv_round_trip
from sitebook.plans.labels import publish_atlas_labels
from sitebook.plans.steps import parquet_round_trip
from sitebook.sinks import csv_files
from sitebook.sinks.csv_files import (
    read_spreadsheet_csv,
    write_label_lookup,
    write_spreadsheet_csv,
)
from sitebook.sources.label_files import parse_label_entries, read_labels
from sitebook.statements import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_sample_dir,
)
from tests.tables import table

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Generate strings mostly from characters that tend to break CSV parsing.
edge_case_strings = st.none() | st.text(
    f" \t\r\n;,\"'\\#0aé\xa0\x01😀{BOM}", max_size=6
)
pairs = st.lists(
    st.tuples(edge_case_strings, edge_case_strings), min_size=30, max_size=60
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
EXPLICIT_CASES = [
    (None, None),
    ("", ""),
    ("#", "\r"),
    ("a\r\nb", '"'),
    (" 007 ", "\\"),
    ("x" * 9000, "\n"),
]


def test_spreadsheet_csv_matches_expected_bytes(spark, tmp_path):
    df = spark.createDataFrame(
        [
            ("007", 'ZA "EST"; É', True, date(2020, 1, 5), 10.0),
            (" a\\", "", False, None, None),
        ],
        "id string, text string, flag boolean, day date, age double",
    )
    write_spreadsheet_csv(df.coalesce(1), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("*.csv")
    expected_lines = [
        f"{BOM}id;text;flag;day;age",
        '007;"ZA ""EST""; É";true;2020-01-05;10.0',
        r' a\;"";false;;',
    ]
    assert part.read_bytes() == "".join(line + "\n" for line in expected_lines).encode()


@pytest.mark.parametrize(("rows", "files"), [(0, 1), (12, 4)])
def test_each_part_file_starts_with_single_bom_and_header(
    spark, tmp_path, monkeypatch, rows, files
):
    monkeypatch.setattr(csv_files, "SHEET_ROWS", 4)
    write_spreadsheet_csv(spark.range(0, rows, numPartitions=2), str(tmp_path / "out"))
    contents = [
        part.read_text(encoding="utf-8") for part in (tmp_path / "out").glob("*.csv")
    ]
    assert len(contents) == files
    assert all(
        text.startswith(f"{BOM}id\n") and text.count(BOM) == 1 for text in contents
    )


@pytest.mark.parametrize("record", ['A,"Nord, Est', 'A,"Nord" Est', '"A,Nord\nB,"Sud"'])
def test_read_labels_raises_on_malformed_quotes(spark, tmp_path, record):
    (tmp_path / "labels.csv").write_text(f"code_qp,lib_qp\n{record}\n")
    with pytest.raises(SparkRuntimeException, match="labels.csv is not closed"):
        read_labels(spark, str(tmp_path / "labels.csv")).collect()


def test_read_labels_raises_on_file_ignored_by_spark(spark, tmp_path):
    (tmp_path / "_labels.csv").write_text("code_qp,lib_qp\nA,Nord\n")
    with pytest.raises(ValueError, match="no readable file"):
        read_labels(spark, str(tmp_path / "_labels.csv"))


@few_examples
@given(values=pairs)
@example(values=EXPLICIT_CASES)
def test_spreadsheet_csv_round_trips_arbitrary_strings(spark, tmp_path_factory, values):
    df = spark.createDataFrame(values, "a string, b string")
    path = tmp_path_factory.mktemp("csv") / "out"
    write_spreadsheet_csv(df, str(path))
    assert_same_rows(read_spreadsheet_csv(spark, str(path), df.schema), values)


@few_examples
@given(values=pairs)
@example(values=EXPLICIT_CASES)
def test_label_lookup_round_trips_arbitrary_strings(spark, tmp_path_factory, values):
    path = str(tmp_path_factory.mktemp("lookup") / "out")
    write_label_lookup(
        spark.createDataFrame(values, "code_qp string, lib_qp string"), path
    )
    assert_same_rows(
        read_labels(spark, path), [pair for pair in values if pair[0] is not None]
    )


def test_establishments_round_trip_through_csv_and_parquet(spark, awkward_delivery):
    for data_dir in (get_sample_dir("sf0.01"), awkward_delivery):
        csv_df = spreadsheet_csv_round_trip(spark, data_dir)
        dated_sql = (
            f"SELECT *, {load_sql('sitebook', 'dated_columns')} FROM establishments"
        )
        typed_sql = f"SELECT * REPLACE (created AS dateCreationEtablissement) FROM ({dated_sql})"
        assert_matches_sql(
            csv_df, f"SELECT {', '.join(csv_df.columns)} FROM ({typed_sql})", data_dir
        )
        cleaned_sql = load_sql("sitebook.plans", "prepare_establishments")
        assert_matches_sql(parquet_round_trip(spark, data_dir), cleaned_sql, data_dir)


LABEL_FILES = {
    "plain": ("code_qp,lib_qp\n007, Nord \n", [("007", " Nord ")]),
    "mark, case and CRLF": (
        f'{BOM}"COD_VAR",Lib_Var\r\nA,"x\r\ny"\r\nB,z',
        [("A", "x\r\ny"), ("B", "z")],
    ),
    "quotes": (
        'qp,libQPV\nA,"""Sud"", 2"\nB,5" 6\n',
        [("A", '"Sud", 2'), ("B", '5" 6')],
    ),
    "empty fields": (
        'qp,lib_qp\nA,\nB,""\nC\n,x\n\n"",y\n',
        [("", "y"), ("A", None), ("B", ""), ("C", None)],
    ),
    "preferred headers": ("code_qpv,QP,lib_var,lib_qpv\n1,2,3,4\n", [("2", "4")]),
    "last of two spellings": ("code_qp,LIB_QP,lib_qp\n1,2,3\n", [("1", "3")]),
    "unknown label header": ("code_qp,nom\n1,2\n", []),
    "unknown code header": ("id,lib_qp\n1,2\n", []),
    "header only": ("code_qp,lib_qp", []),
    "nothing": ("", []),
}


def test_label_headers_are_resolved_per_file():
    files = (
        dict(name=name, content=content) for name, (content, _) in LABEL_FILES.items()
    )
    expected = [
        (name, *entry)
        for name, (_, entries) in LABEL_FILES.items()
        for entry in entries
    ]
    assert_same_rows(parse_label_entries(table("zone_label_files", *files)), expected)


def test_sample_label_parsing_matches_duckdb(spark, tmp_path):
    header_aliases = (
        ("code_qp", "qp", "cod_var", "codeqpv", "code_qpv"),
        ("lib_qp", "libqpv", "lib_qpv", "lib_var"),
    )
    expected = []
    with connect_duckdb(get_sample_dir("sf0.01")) as connection:
        for name, content in connection.sql("FROM zone_label_files").fetchall():
            (tmp_path / name).write_bytes(content.encode())
            header, *records = connection.sql(
                f"FROM read_csv('{tmp_path / name}', header = false, all_varchar = true, "
                """delim = ',', quote = '"', escape = '"', allow_quoted_nulls = false, """
                "null_padding = true, parallel = false)"
            ).fetchall()
            column_indices = {
                column.lower(): index for index, column in enumerate(header)
            }
            code_indices, label_indices = (
                [column_indices[alias] for alias in aliases if alias in column_indices]
                for aliases in header_aliases
            )
            if code_indices and label_indices:
                for code in {record[code_indices[0]] for record in records} - {None}:
                    labels = {
                        record[label_indices[0]]
                        for record in records
                        if record[code_indices[0]] == code
                    }
                    expected.append((name, code, min(labels - {None}, default=None)))
    assert expected
    assert_same_rows(resolve_label_files(spark, get_sample_dir("sf0.01")), expected)


FEATURES = [
    {"properties": {"code_qp": "A", "lib_qp": ' Prés, "Nord"'}, "geometry": None},
    {
        "properties": {"code_qp": "A"},
        "geometry": {"type": "Point", "coordinates": [2, 48]},
    },
    {"properties": None, "geometry": {"type": "GeometryCollection", "geometries": []}},
]


def test_published_atlas_labels_are_readable_as_lookup(spark, tmp_path):
    (tmp_path / "78.geojson").write_text(json.dumps({"features": FEATURES}, indent=2))
    (tmp_path / "01.geojson").write_text(json.dumps({"features": []}))
    lookup_path = tmp_path / "labels.csv"

    labels = publish_atlas_labels(spark, str(tmp_path / "*.geojson"), str(lookup_path))

    assert_same_rows(labels, [("A", ' Prés, "Nord"'), ("A", None), (None, None)])
    assert_same_rows(
        read_labels(spark, str(lookup_path)), [("A", ' Prés, "Nord"'), ("A", None)]
    )
    assert all(
        part.read_bytes().startswith(b"code_qp,lib_qp\n")
        for part in lookup_path.glob("*.csv")
    )
