"""Read small text files, such as lookups and boundaries, as one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, validate_utf8

BYTE_ORDER_MARK = "\ufeff"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``content`` from a file, directory or glob pattern.

    Invalid UTF-8 fails the job instead of silently corrupting accented characters.
    """
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_name").alias("file_name"),
        validate_utf8("value").alias("content"),
    )
