"""Parse district label lookups from CSV files whose headers vary by publisher.

Spark's CSV reader applies one header to all files, renames headers that differ only by case
and normalizes line endings inside quotes. Each lookup has its own header and its labels must
be preserved exactly, so column expressions are used to parse any number of files in one pass.
"""

import logging
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    transform,
    translate,
    when,
)

from sitebook.layout import LABEL_CODE_HEADERS, LABEL_NAME_HEADERS
from sitebook.sources.text_files import BYTE_ORDER_MARK, read_text_files
from sitebook.storage import Folder

log = logging.getLogger(__name__)

# Patterns for a field and a non-empty record, as defined by RFC 4180.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"(?![^,\r\n])|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_labels(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the entries of a label file, or return None if the file does not exist.

    Labels are optional, so a missing file only logs a warning. Any other error is raised.
    """
    if not path:
        return None
    if not Folder(spark, path).exists():
        log.warning(
            "No label file at %s: district codes will stand in for labels", path
        )
        return None
    files = read_text_files(spark, path)
    if not files.inputFiles():
        raise ValueError(
            f"no readable file at {path}: Spark skips names that start with _ or ."
        )
    return parse_label_entries(files).drop("file_name")


def parse_label_entries(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``qpv_code`` and ``nom_qpv`` for every record that has a code.

    All fields are untrimmed strings, which preserves leading zeros. A file with an unrecognised
    code or label header yields no rows, and one with a badly quoted field fails the job.
    """
    text = regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "")
    error_message = format_string(
        "a quoted field of %s is not closed properly", "file_name"
    )
    is_malformed = ~text.rlike(rf"\A{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*+\z")
    content = when(is_malformed, raise_error(error_message)).otherwise(text)
    header = translate(get("records", 0), ascii_uppercase, ascii_lowercase)
    code_idx = col("code_at")
    label_idx = col("label_at")
    records = (
        files.withColumn(
            "records", regexp_extract_all(content, lit(_RECORD_PATTERN), 0)
        )
        .withColumn("titles", transform(_split_raw_fields(header), _parse_field))
        .withColumn("code_at", _find_header_index(col("titles"), LABEL_CODE_HEADERS))
        .withColumn("label_at", _find_header_index(col("titles"), LABEL_NAME_HEADERS))
        .select(
            "file_name",
            code_idx,
            label_idx,
            posexplode("records").alias("line", "record"),
        )
    )
    fields = _split_raw_fields(col("record"))
    entries = records.filter((col("line") > 0) & label_idx.isNotNull()).select(
        "file_name",
        _parse_field(get(fields, code_idx)).alias("qpv_code"),
        _parse_field(get(fields, label_idx)).alias("nom_qpv"),
    )
    return entries.dropna(subset="qpv_code")


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _parse_field(raw: Column) -> Column:
    """Unquote and unescape a CSV field. An empty unquoted field becomes null."""
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.like('"%"'), unquoted).when(raw != "", raw)


def _find_header_index(headers: Column, candidates: Sequence[str]) -> Column:
    """Return the zero-based index of the first matching candidate's last occurrence."""
    matches = F.filter(
        lit(list(candidates)), lambda name: array_contains(headers, name)
    )
    return (size(headers) - array_position(reverse(headers), get(matches, 0))).cast(
        "int"
    )
