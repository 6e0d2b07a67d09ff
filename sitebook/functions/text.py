"""Column expressions for cleaning and formatting names and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    upper,
    when,
)

from sitebook.layout import MASKED


def as_text(name: str) -> Column:
    """Cast a column to string, regardless of its source type, without zero-padding."""
    return col(name).cast("string")


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including tabs and non-breaking spaces that ``trim`` keeps."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex, or false for null input."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def display_name(company: Column, surname: Column, first_name: Column) -> Column:
    """Return the company name, falling back to surname and first name if both are non-null."""
    return coalesce(company, concat(surname, lit(" "), first_name))


def street_address(number: Column, street: Column) -> Column:
    """Concatenate the number and street, returning an empty string if both are null."""
    return strip(concat_ws(" ", number, street))


def normalize_address_part(text: Column) -> Column:
    """Strip and uppercase an address component for matching. Return null if blank or masked."""
    cleaned = upper(strip(text))
    return when(~cleaned.isin("", MASKED), cleaned)


def normalize_name(name: Column) -> Column:
    """Uppercase a name and remove non-alphanumeric characters for fuzzy matching."""
    return regexp_replace(upper(name), r"[^\p{L}0-9]+", "")
