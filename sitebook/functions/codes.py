"""Column expressions for parsing and decoding register codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring, when

from sitebook.layout import BRANCH_LABEL, HEAD_OFFICE_LABEL, NO_DISTRICT_CODES


def establishment_type(is_head_office: Column) -> Column:
    """Return the extract's head office or branch label. A null flag is treated as a branch."""
    return when(is_head_office, HEAD_OFFICE_LABEL).otherwise(BRANCH_LABEL)


def is_district_code(code: Column) -> Column:
    """Check for a priority district code. Case- and whitespace-sensitive; never returns null."""
    return code.isNotNull() & ~code.isin(*NO_DISTRICT_CODES)


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, or to null if it is not in ``labels``."""
    return coalesce(*(when(code == key, label) for key, label in labels.items()))


def postal_department(postal_code: Column) -> Column:
    """Return a postal code's two-digit prefix, or null if it does not start with two digits."""
    return when(postal_code.rlike(r"\A[0-9]{2}"), substring(postal_code, 1, 2))


def commune_department(commune_code: Column) -> Column:
    """Return the first two characters of a commune code, such as ``78`` or Corsica's ``2A``."""
    return substring(commune_code, 1, 2)


def activity_division(activity_code: Column) -> Column:
    """Extract the division (broad industry) from an activity code, e.g. ``47`` from ``47.17K``."""
    return substring(activity_code, 1, 2)
