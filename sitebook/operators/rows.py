"""Row selection: prefix filtering, deduplication by key and top N per group.

The grouped operators reduce each input partition before the shuffle, so even a heavily
skewed key sends only a few rows per partition to its reduce task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from sitebook.functions.text import as_text


def filter_by_prefix(df: DataFrame, column: str, prefix: str | None) -> DataFrame:
    """Keep rows where ``column``, as text, starts with ``prefix``, or all rows if none is given."""
    return df.filter(as_text(column).startswith(prefix)) if prefix else df


def min_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key, using the minimum non-null value so the result is deterministic."""
    return df.groupBy(*keys).agg(F.min(value_col).alias(value_col))


def last_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Return the full row with the greatest ``order`` value for each key."""
    value_cols = [name for name in df.columns if name != key]
    last_row = max_by(struct(*value_cols), order).alias("_last")
    return df.groupBy(key).agg(last_row).select(key, "_last.*")


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark rewrites the row number filter as a limit before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
