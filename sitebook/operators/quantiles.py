"""Exact quantiles for groups that are too large for a single task.

Spark's exact ``percentile`` buffers all distinct values of a group in one task's memory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from sitebook.functions.geometry import slice_number
from sitebook.operators.joins import skew_aware_join
from sitebook.storage import materialize

MEDIAN_BINS = 2**16


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], bin_expr: Column, *aggregates: Column
) -> DataFrame:
    """Build a cumulative histogram per group.

    Each row has the bin (``level``), its cumulative count (``up_to``), the ``group_size`` and any
    extra aggregates. Keep the number of bins low, since one task processes all bins of a group.
    """
    counts_df = df.groupBy(*keys, bin_expr.alias("level")).agg(
        count("*").alias("rows"), *aggregates
    )
    running_window = Window.partitionBy(*keys).orderBy("level")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "up_to": F.sum("rows").over(running_window),
            "group_size": F.sum("rows").over(group_window),
        }
    )


def value_at_position(position: Column, column: str = "level") -> Column:
    """Return an aggregate that finds the cumulative histogram bin containing a 1-based position.

    ``column`` can be any column that increases monotonically with ``level``.
    """
    return F.min(when(col("up_to") >= position, col(column)))


def exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, num_bins: int = MEDIAN_BINS
) -> DataFrame:
    """Compute the exact ``median`` per group. Values must be finite and keys non-null.

    Each iteration builds a histogram over the range known to contain the median, then narrows
    the range to the median's bin. Values outside the range only need to be counted. Every group
    converges in a few iterations, and no task receives more than one row per bin of a group.
    """
    value = col(column)
    low = col("low")
    high = col("high")
    min_max_aggs = F.min(value).alias("low"), F.max(value).alias("high")
    in_range_bin = slice_number(value, low, high, lit(num_bins))
    bin_expr = (
        when(value < low, -1).when(value > high, num_bins).otherwise(in_range_bin)
    )

    # If the two middle values are in different bins, they are one bin's max and the next bin's min.
    lower_rank = ceil(col("group_size") / 2)
    upper_rank = floor(col("group_size") / 2) + 1
    lower_value = value_at_position(lower_rank, "high")
    upper_value = value_at_position(upper_rank, "low")
    median = when(lower_value <= upper_value, lower_value / 2 + upper_value / 2).alias(
        "median"
    )
    median_bounds = [
        value_at_position(lower_rank, bound).alias(bound) for bound in ("low", "high")
    ]

    iteration_dfs = []
    ranges_df = materialize(df.groupBy(*keys).agg(*min_max_aggs))
    while True:
        joined_df = skew_aware_join(df, ranges_df, keys, "inner", spread_by=[column])
        histogram_df = cumulative_histogram(joined_df, keys, bin_expr, *min_max_aggs)
        iteration_dfs.append(
            materialize(histogram_df.groupBy(*keys).agg(*median_bounds, median))
        )
        ranges_df = iteration_dfs[-1].filter(col("median").isNull()).drop("median")
        if ranges_df.isEmpty():
            return (
                reduce(DataFrame.union, iteration_dfs)
                .dropna(subset="median")
                .select(*keys, "median")
            )
