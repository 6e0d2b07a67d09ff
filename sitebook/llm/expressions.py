"""Column expressions and small DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from sitebook.operators.joins import estimate_size_bytes

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A table below this size per core is likely to be a single row group.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 1024 * 1024


def null_to_empty(text: Column | str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a higher-order function, Spark re-evaluates an expression for every reference and
    every element. Binding it to a lambda argument is the only way to reuse the result.
    """
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return ``array[start:end]`` at a cost independent of the full array's length."""
    elements = transform(sequence(start, end - 1), lambda index: array[index])
    return when(start < end, elements).otherwise(F.array())


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    The accumulator array is copied at every step, so the input is split into about sqrt(n)
    chunks of sqrt(n) elements. ``combine`` must be associative.
    """

    def scan_array(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            F.array(initial),
            lambda acc, x: concat(acc, F.array(combine(element_at(acc, -1), x))),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_chunks(values: Column) -> Column:
        count = size(values)
        chunk_size = sqrt(count).cast("int") + 1
        return transform(
            sequence(lit(0), count, chunk_size),
            lambda start: slice_array(values, start, least(start + chunk_size, count)),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        return flatten(zip_with(chunks, scan_array(totals, lit(0)), scan_array))

    return let(let(numbers, split_into_chunks), scan_chunks)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the table is small enough to be read by a single task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df
