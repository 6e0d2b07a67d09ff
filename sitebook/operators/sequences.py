"""Running aggregates per key that avoid sorting a hot key in a single task.

A standard window sends all rows of a key to one task, which is only a problem for hot keys.
Their rows are range partitioned into blocks of similar size, regardless of their distribution.
One window runs within each block, and a second window over one summary row per block adds the
contribution of the other blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from sitebook.operators.joins import get_shuffle_partitions, estimate_salt_buckets
from sitebook.storage import materialize

# Blocks are hash partitioned, so they must be smaller than a partition to balance out.
_BLOCKS_PER_PARTITION = 4

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """A window aggregate over the preceding rows, or the following rows if ``backwards`` is set."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Reverse the sort order to aggregate following rows. Spark evaluates a preceding frame
        # in one pass, but would recompute an unbounded following frame for every row.
        sort_exprs = map(desc if self.backwards else asc, order)
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_exprs)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        return self.aggregate(value).over(window)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum non-null value over preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum non-null value over following rows, or null if there is none."""
    return RunningAggregate(value, F.min, least, backwards=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or 0 if there are none."""
    return sum_before(value)._replace(backwards=True)


def count_before() -> RunningAggregate:
    """Return the number of preceding rows."""
    return sum_before(lit(1))


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    keys: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns, computed per key.

    Args:
        key: the non-null column to partition by.
        order: columns that uniquely order the rows within a key, nulls first.
        keys: a DataFrame with the same hot keys that is cheaper to scan than ``rows``.
    """
    window_exprs = {
        name: agg.merge(lit(None), agg.over(agg.value, [key], order))
        for name, agg in columns.items()
    }
    num_buckets = estimate_salt_buckets(rows if keys is None else keys, [key])
    if num_buckets is None:
        return rows.withColumns(window_exprs)
    skewed_df = _with_blockwise_aggregates(
        rows.filter(num_buckets > 1), key, order, columns
    )
    return (
        rows.filter(num_buckets == 1).withColumns(window_exprs).unionByName(skewed_df)
    )


def _with_blockwise_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    # Range boundaries are sampled, so materialize to give both downstream steps the same blocks.
    partitioned_df = materialize(
        rows.repartitionByRange(num_blocks, key, *order).withColumn(
            "_block", spark_partition_id()
        )
    )
    block_keys = [key, "_block"]
    summary_df = partitioned_df.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    cross_block_df = summary_df.withColumns(
        {name: agg.over(col(name), [key], ["_block"]) for name, agg in columns.items()}
    )
    merged_exprs = {
        name: agg.merge(col(name), agg.over(agg.value, block_keys, order))
        for name, agg in columns.items()
    }
    return (
        partitioned_df.join(cross_block_df, block_keys)
        .withColumns(merged_exprs)
        .drop("_block")
    )
