"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from sitebook.statements import load_sql

# Maps the DuckDB types used in query results to Spark type names.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: dict[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            row_counts[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        elif name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name == "ReusedExchange":
            nodes.append(node.child())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(children.apply(i) for i in range(children.size()))
    return list(row_counts.values())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_duckdb(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the ``sites`` and ``located_sites`` CTEs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH {load_sql('sitebook', 'located_sites')} {query}"
        ).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        columns = connection.sql("DESCRIBE expected").fetchall()
        assert df.dtypes == [(name, _SPARK_TYPES[dtype]) for name, dtype, *_ in columns]
        assert_same_rows(df, connection.sql("FROM expected").fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_keys), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
