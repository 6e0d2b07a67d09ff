"""Similarity self-join that finds all text pairs within edit distance 2 without a cross join.

When a text is split into three segments, two edits leave at least one segment unchanged, and it
can occur at only a few offsets in the edited text. Texts are therefore bucketed by segment and
compared only within a bucket, as in Li et al., "Pass-Join" (2011). Common words still cause
skewed buckets, but two similar texts remain similar once their shared segment is removed. Each
oversized bucket is split by stripping the common prefix and suffix of its remainders and
segmenting them again, until no bucket is oversized. This introduces no false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    split,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sitebook.operators.joins import skew_aware_join
from sitebook.storage import materialize

MAX_EDITS = 2
MAX_BUCKET_TEXTS = 32

_NUM_SEGMENTS = MAX_EDITS + 1


def find_similar_text_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    max_bucket_size: int = MAX_BUCKET_TEXTS,
) -> DataFrame:
    """Find pairs of texts in the same group that are at most ``MAX_EDITS`` edits apart.

    Returns ``group_cols``, ``text_a``, ``text_b`` and ``edits``. Each pair appears once, and a
    text that occurs in multiple rows is paired with itself. Buckets with more than
    ``max_bucket_size`` index entries are split.
    """
    texts = df.groupBy(*group_cols, col(text_col).alias("text")).agg(
        count("*").alias("bearers")
    )
    texts = materialize(texts.withColumn("id", monotonically_increasing_id()))
    # Each text gets one index entry (null growth), plus probe entries that match texts
    # 0, 1 or 2 characters shorter.
    length_diffs = lit([None, *range(MAX_EDITS + 1)])
    entries = texts.select(
        "id",
        explode(length_diffs).alias("growth"),
        xxhash64(*group_cols).alias("bucket"),
        col("text").alias("rest"),
    )
    is_index_entry = col("growth").isNull()

    finalized_dfs = []
    while True:
        entries = _bucket_by_segment(entries)
        # Remainders too short to segment are all within two edits of each other anyway.
        bucket_sizes = (
            entries.filter(is_index_entry & (length("rest") >= _NUM_SEGMENTS))
            .groupBy("bucket")
            .count()
        )
        oversized = materialize(
            bucket_sizes.filter(col("count") > max_bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            break
        finalized_dfs.append(
            skew_aware_join(entries, oversized, "bucket", "left_anti", spread_by=["id"])
        )
        entries = skew_aware_join(
            entries, oversized, "bucket", "left_semi", spread_by=["id"]
        )
        entries = materialize(_strip_common_affixes(materialize(entries)))
    entries = reduce(DataFrame.unionByName, finalized_dfs, entries)

    index_df = entries.filter(is_index_entry).selectExpr(
        "bucket", "id AS a", "rest AS filed_rest"
    )
    probe_df = entries.filter(~is_index_entry).withColumnRenamed("id", "b")
    is_ordered = (col("growth") > 0) | (col("a") < col("b"))
    # Disable broadcasting because Spark's size estimate ignores the rows added by explode.
    candidates = skew_aware_join(
        probe_df,
        index_df.hint("shuffle_merge"),
        "bucket",
        "inner",
        spread_by=["b"],
        broadcast_limit=-1,
    )
    matches = candidates.filter(
        is_ordered & (levenshtein("rest", "filed_rest", MAX_EDITS) >= 0)
    )
    pairs = (
        matches.select("a", "b")
        .distinct()
        .join(
            texts.select(
                *group_cols, col("id").alias("a"), col("text").alias("text_a")
            ),
            "a",
        )
        .join(texts.selectExpr("id AS b", "text AS text_b"), "b")
        .withColumn("edits", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter(col("edits") >= 0)
        .select(*group_cols, "text_a", "text_b", "edits")
    )
    duplicates = texts.filter(col("bearers") > 1)
    return pairs.union(duplicates.select(*group_cols, "text", "text", lit(0)))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, preserving edit distances."""
    remainder = col("rest")
    affix_lengths = entries.groupBy("bucket").agg(
        _common_prefix_length(remainder).alias("head"),
        _common_prefix_length(reverse(remainder)).alias("tail"),
        F.min(length(remainder)).alias("shortest"),
    )
    trim_length = least(col("head") + col("tail"), "shortest")
    trimmed = remainder.substr(col("head") + 1, length(remainder) - trim_length)
    joined = skew_aware_join(
        entries, affix_lengths, "bucket", "inner", spread_by=["id"]
    )
    return joined.withColumn("rest", trimmed).select(*entries.columns)


def _common_prefix_length(text: Column) -> Column:
    """Aggregate texts to their common prefix length by comparing the minimum and maximum."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Explode entries into one bucket per candidate segment, removing it from ``rest``."""
    text = col("rest")
    length_diff = col("growth")
    segment_idx = col("piece")
    indexed_length = length(text) - zeroifnull(length_diff)

    # An unchanged first segment keeps its offset, and an unchanged last segment shifts by the
    # length difference. The middle segment is needed only when the other two have one edit each.
    shifts = (
        when(length_diff.isNull() | (segment_idx == 0), array(lit(0)))
        .when(segment_idx == _NUM_SEGMENTS - 1, array(length_diff))
        .otherwise(sequence(length_diff - 1, lit(1)))
    )
    start, end = (
        floor(n * indexed_length / _NUM_SEGMENTS).cast("int")
        for n in (segment_idx, segment_idx + 1)
    )
    shift = col("shift")
    segment = text.substr(start + shift + 1, end - start)
    remainder = concat(
        left(text, start + shift), text.substr(end + shift + 1, length(text))
    )
    return (
        entries.filter(indexed_length >= 0)
        .withColumn("piece", explode(lit(list(range(_NUM_SEGMENTS)))))
        .withColumn("shift", explode(shifts))
        .withColumns(
            {
                "bucket": xxhash64("bucket", indexed_length, segment_idx, segment),
                "rest": remainder,
            }
        )
        .drop("piece", "shift")
    )
