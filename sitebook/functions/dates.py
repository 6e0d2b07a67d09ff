"""Column expressions for dates, timestamps and ages."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    lit,
    make_dt_interval,
    rint,
    when,
)

from sitebook.functions.text import matches_pattern
from sitebook.layout import CLOSED

DAYS_PER_YEAR = 365.25


def try_parse_date(value: Column) -> Column:
    """Parse year-month-day with optional zero padding. Return null for malformed or invalid dates.

    A cast alone would also accept a bare year or a timestamp. Validating with a regex first is
    faster than format-based parsing and does not depend on the session's parser policy.
    """
    text = value.cast("string")
    return when(
        matches_pattern(text, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text.try_cast("date")
    )


def closure_date(state: Column, period_start: Column) -> Column:
    """Return the closure date (the current period's start) for closed sites, otherwise null."""
    return when(state == CLOSED, period_start)


def age_in_days(created: Column, closed: Column, as_of: date) -> Column:
    """Return the days from creation to closure, or to ``as_of`` if the closure date is null."""
    return datediff(coalesce(closed, lit(as_of)), created)


def days_to_years(days: Column) -> Column:
    """Convert days to years, rounded to one decimal place.

    Integer day counts never produce a rounding tie, so ``rint`` matches ``round`` while
    avoiding its decimal arithmetic. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(days * 10.0 / DAYS_PER_YEAR) / 10.0 + 0.0


def age_in_years(created: Column, closed: Column, as_of: date) -> Column:
    """Return the age in years at closure or ``as_of``. Future creation dates give negative ages."""
    return days_to_years(age_in_days(created, closed, as_of))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to Unix epoch seconds, rounded down.

    Subtraction avoids Spark's conversions, which depend on the session time zone and DST.
    Measuring from year 1 makes the cast round down for timestamps before 1970 too.
    """
    elapsed = timestamp - lit(date.min.isoformat()).cast("timestamp_ntz")
    return elapsed.cast("long") - _whole_seconds(date(1970, 1, 1) - date.min)


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval, rounded down to whole seconds."""
    return make_dt_interval(secs=lit(_whole_seconds(duration)))


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor(epoch_seconds(timestamp) / _whole_seconds(bucket_width))


def _whole_seconds(duration: timedelta) -> int:
    return duration // timedelta(seconds=1)
