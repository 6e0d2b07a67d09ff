"""Equi-joins that handle data skew, where one join key holds a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
and never splits the right side of a left join. Most joins here have an aggregate on the right, and
a single owner accounts for 10% of the register, so hot keys are salted explicitly.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sitebook.storage import materialize

# Broadcast threshold, in bytes, for lookup tables that do not grow with the register.
LOOKUP_BROADCAST_LIMIT = 32 * 1024 * 1024

# Size estimates come from compressed files and can be far too low. A join side estimated above the
# first threshold is measured, and is not broadcast if its uncompressed size exceeds the second.
_SKIP_MEASUREMENT_BYTES = 2 * 1024 * 1024
_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Hot keys are detected from a sample, which only affects partitioning, never the join result.
# Small tables use a higher fraction so the sample is still large enough to detect skew.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_BYTES = 128 * 1024
_MIN_SAMPLED_ROWS = 20

# Salt buckets are hash partitioned, so they must be much smaller than a partition to balance out.
_SPLITS_PER_PARTITION = 16

# Maximum size of the key bitmap in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**19

# Below this size, shuffling the table is faster than building a bitmap.
_WORTH_NARROWING_BYTES = 2 * 1024 * 1024

# Below this size, rescanning the table is faster than materializing a subset of it.
_WORTH_WRITING_BYTES = 16 * 1024 * 1024

# Maximum number of keys to collect and push down to the scan as a filter.
_MAX_PUSHDOWN_KEYS = 1000

# Even 1% of this many bytes of keys would saturate the bitmap.
_BITMAP_SATURATION_BYTES = 128 * 1024**3


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(rows: DataFrame) -> int:
    """Approximate the uncompressed size as text length plus 8 bytes per field. Triggers a job."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(rows.columns)
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0]


def fits_broadcast(rows: DataFrame, limit: int | None = None) -> bool:
    """Check if the size estimate is within ``limit`` bytes (default: the broadcast threshold)."""
    if limit is None:
        limit = (
            rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return estimate_size_bytes(rows) <= limit


def materialize_if_large(subset_df: DataFrame) -> DataFrame:
    """Materialize a small subset of a table if the source table is large.

    Spark estimates a filtered table at its unfiltered size. Materializing gives the broadcast
    check an accurate size and avoids rescanning the source to look up the subset's keys.
    """
    is_large = estimate_size_bytes(subset_df) > _WORTH_WRITING_BYTES
    return materialize(subset_df) if is_large else subset_df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    left_keys: DataFrame | None = None,
    right_repeats: bool = False,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, distributing hot keys across tasks.

    The right side is broadcast if it passes the size check. Otherwise each hot key is salted
    into multiple buckets, and the matching rows on the other side are replicated to each bucket.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: left columns that vary within a key, hashed to distribute the salt evenly.
        left_keys: a DataFrame with the left side's keys that is cheaper to scan than ``left``.
        right_repeats: whether the right side of a left or inner join may also have hot keys.
        broadcast_limit: overrides the session's broadcast threshold, in bytes.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right, broadcast_limit):
        if _is_small_uncompressed(right):
            return left.join(broadcast(right), keys, how)
        # Force a sort-merge join, or Spark would auto-broadcast based on the same estimate.
        right = right.hint("shuffle_merge")
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise ValueError(f"the join keys {keys} must have the same types on both sides")

    for key in keys:
        right = right.filter(col(key).isNotNull())
    left_buckets = estimate_salt_buckets(left if left_keys is None else left_keys, keys)
    right_buckets = estimate_salt_buckets(right, keys) if right_repeats else None
    right_value_cols = [name for name in right.columns if name not in keys]

    salt_cols = []
    if left_buckets is not None:
        salt_cols.append("_left_salt")
        left = left.withColumn("_left_salt", _assign_salt(left_buckets, spread_by))
        right = right.withColumn("_left_salt", _explode_salts(left_buckets))
    if right_buckets is None:
        return left.join(right, keys + salt_cols, how).drop(*salt_cols)

    salt_cols.append("_right_salt")
    left = left.withColumn("_right_salt", _explode_salts(right_buckets))
    right = right.withColumn(
        "_right_salt", _assign_salt(right_buckets, right_value_cols)
    )
    joined_df = left.join(
        right.withColumn("_matched", lit(True)), keys + salt_cols, how
    )
    # A key that is hot on the right always has a match, so drop its unmatched left replicas.
    should_keep = col("_matched").isNotNull() | (right_buckets == 1)
    return joined_df.filter(should_keep).drop(*salt_cols, "_matched")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df`` during the scan, before any shuffle.

    Use this ahead of a join on the same key: all matching rows are kept, but false positives are
    possible. The keys are hashed into a fixed-size bitmap (a Bloom filter with one hash
    function), which is always safe to broadcast. It is effective up to ten million keys.
    """
    return (
        _filter_by_bitmap(rows, keys_df, key, "left_semi")
        if _should_use_bitmap(rows, keys_df, key)
        else rows
    )


def prefilter_sorted_by_keys(
    sorted_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Prefilter like ``prefilter_by_keys``, for files written with ``sort_for_write``.

    A small key set is pushed down as a predicate so Parquet can skip files and pages.
    A large key set would touch most pages anyway.
    """
    if estimate_size_bytes(sorted_df) < _WORTH_NARROWING_BYTES:
        return sorted_df
    key_values = [
        row[0]
        for row in keys_df.select(key).dropna().distinct().take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        return prefilter_by_keys(sorted_df, keys_df, key)
    return sorted_df.filter(col(key).isin(key_values))


def sort_for_write(rows: DataFrame, key: str) -> DataFrame:
    """Sort partitions by key, range partitioning large inputs so files have disjoint key ranges."""
    if estimate_size_bytes(rows) > _WORTH_WRITING_BYTES:
        rows = rows.repartitionByRange(key)
    return rows.sortWithinPartitions(key)


def exclude_keys(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or not in ``excluded_df``, with minimal shuffling.

    If there are too many keys to broadcast, rows that miss the key bitmap bypass the shuffle,
    and only the possible matches go through the anti-join.
    """
    keys = excluded_df.select(col(key).alias("_unwanted"))
    is_excluded = col(key) == keys["_unwanted"]
    if fits_broadcast(keys):
        strategy = "broadcast" if _is_small_uncompressed(keys) else "shuffle_merge"
        return rows.join(keys.hint(strategy), is_excluded, "left_anti")
    if not _should_use_bitmap(rows, excluded_df, key):
        return rows.join(keys, is_excluded, "left_anti")
    false_positives_df = _filter_by_bitmap(rows, excluded_df, key, "left_semi").join(
        keys, is_excluded, "left_anti"
    )
    return _filter_by_bitmap(rows, excluded_df, key, "left_anti").union(
        false_positives_df
    )


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Compute ``rows.distinct()``, optimized for wide tables with few duplicate keys.

    Only the key column is shuffled to find duplicate keys. Rows that miss the bitmap of those
    keys are unique and bypass the shuffle; the rest are deduplicated on all columns.
    """
    if estimate_size_bytes(rows) < _WORTH_NARROWING_BYTES:
        return rows.distinct()
    duplicate_keys_df = materialize(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    deduplicated_df = _filter_by_bitmap(
        rows, duplicate_keys_df, key, "left_semi"
    ).distinct()
    return _filter_by_bitmap(rows, duplicate_keys_df, key, "left_anti").union(
        deduplicated_df
    )


def _is_small_uncompressed(rows: DataFrame) -> bool:
    skip_measurement = estimate_size_bytes(rows) <= _SKIP_MEASUREMENT_BYTES
    return skip_measurement or measure_size_bytes(rows) <= _MAX_BROADCAST_BYTES


def _should_use_bitmap(rows: DataFrame, keys_df: DataFrame, key: str) -> bool:
    size = estimate_size_bytes(rows)
    if size < _WORTH_NARROWING_BYTES:
        return False
    return (
        size <= _BITMAP_SATURATION_BYTES
        or estimate_size_bytes(keys_df.select(key)) <= _BITMAP_SATURATION_BYTES
    )


def _filter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = xxhash64(col(key).cast("string"))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == bitmap_df["_word"]) & (
        bitmap_df["_bits"].bitwiseAND(bit_mask) != 0
    )
    return rows.join(broadcast(bitmap_df), is_set, how)


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if no salting is needed.

    A key is hot if it alone would fill half a shuffle partition, so there are at most twice as
    many hot keys as partitions. Each gets buckets in proportion to its row count.
    """
    if fits_broadcast(rows):
        return None
    key_hash = xxhash64(*keys)
    fraction = max(
        _SAMPLE_FRACTION,
        _MIN_SAMPLED_BYTES / max(estimate_size_bytes(rows), _MIN_SAMPLED_BYTES),
    )
    sample_df = rows.select(key_hash.alias("key")).sample(fraction, seed=0)
    counts_df = sample_df.rollup("key").count().orderBy(desc("count"), "key")
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    top_counts = dict(counts_df.take(2 * num_partitions + 1))
    rows_per_partition = top_counts.pop(None, 0) / num_partitions

    # Round up to powers of two to keep the expression short: one set lookup per bucket count.
    keys_by_bucket_count = defaultdict(list)
    for key, count in top_counts.items():
        if count >= max(rows_per_partition / 2, _MIN_SAMPLED_ROWS):
            keys_by_bucket_count[
                2 ** ceil(log2(_SPLITS_PER_PARTITION * count / rows_per_partition))
            ].append(key)
    cases = [
        when(key_hash.isin(hot_keys), num_buckets)
        for num_buckets, hot_keys in keys_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _assign_salt(num_buckets: Column, spread_by: Sequence[str]) -> Column:
    # The partition id spreads exact duplicates across buckets and, unlike a random number,
    # stays the same when a task is retried.
    return pmod(F.hash(spark_partition_id(), *spread_by), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
