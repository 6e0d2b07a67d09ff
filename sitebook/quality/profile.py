"""Data profiling for the string columns of a delivery."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, length, lit, posexplode, when

from sitebook.functions.text import strip
from sitebook.layout import MASKED
from sitebook.operators.columns import literal_column


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank, masked and distinct counts and the maximum length per string column."""
    profiles = (
        _profile_table(df).select(lit(name).alias("source_table"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_table(df: DataFrame) -> DataFrame:
    """Count each column's values in one scan, then run the checks once per distinct value."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    values = array(*map(literal_column, string_columns)).cast("array<string>")
    value_counts = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the report.
    zero_counts = df.sparkSession.range(0, len(string_columns), numPartitions=1).select(
        col("id").cast("int"), lit(None).cast("string"), lit(0)
    )

    value = col("value")

    def count_rows_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.union(zero_counts)
        .groupBy("position")
        .agg(
            get(lit(string_columns).cast("array<string>"), "position").alias(
                "column_name"
            ),
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(strip(value) == "").alias("blank_count"),
            count_rows_where(value == MASKED).alias("masked_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
        .drop("position")
    )
