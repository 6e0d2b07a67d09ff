"""Read and write lossless, spreadsheet-compatible CSV files."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitebook.sources.text_files import BYTE_ORDER_MARK

# Maximum number of rows in a worksheet, excluding the header.
SHEET_ROWS = 1_048_575

# By default, Spark escapes quotes with a backslash and trims values on write.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_spreadsheet_csv(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> None:
    """Write ``;``-delimited files, each with a byte-order mark and at most ``SHEET_ROWS`` rows.

    Nulls are written as empty fields, and empty strings are quoted.
    """
    # Spark has no BOM option, so prepend it to the first column name, which starts every file.
    first_column = next(name for name in df.columns if name not in partition_by)
    writer = df.withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    ).write.partitionBy(*partition_by)
    writer.options(**_LOSSLESS_CSV_OPTIONS, sep=";", maxRecordsPerFile=SHEET_ROWS).csv(
        path
    )


def read_spreadsheet_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read files written by ``write_spreadsheet_csv``, failing on malformed records."""
    # By default, a quoted empty field is read as null. Setting nullValue to a random sentinel
    # ensures that only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        **_LOSSLESS_CSV_OPTIONS, sep=";", nullValue=uuid4().hex
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def write_label_lookup(labels: DataFrame, path: str) -> None:
    """Write ``code_qp`` and ``lib_qp`` as the comma-separated lookup that the extract reads."""
    labels.select("code_qp", "lib_qp").write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)
