"""Test that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from sitebook.operators.joins import (
    skew_aware_join,
    fits_broadcast,
    prefilter_by_keys,
    exclude_keys,
)
from sitebook.operators.rows import first_per_group
from sitebook.storage import materialize
from tests.support import get_physical_plan, override_spark_conf


def make_skewed_df(spark, hot_key: int | None, value_col: str):
    """Build 60,000 rows where about a third have ``hot_key`` and a tenth have a null key."""
    row_id = col("id")
    key = (
        when(row_id % 10 == 1, None)
        .when(row_id % 3 == 0, hot_key)
        .otherwise(row_id % 30_000)
    )
    return spark.range(0, 60_000, numPartitions=6).select(
        key.alias("key"), row_id.alias(value_col)
    )


def assert_dataframes_equal(actual, expected):
    assert actual.columns == expected.columns
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def get_max_partition_share(spark, df) -> float:
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [2, -1], ids=["matched", "unmatched"])
def test_salted_join_matches_plain_join_with_hot_left_key(
    spark, no_broadcast, how, hot
):
    left = make_skewed_df(spark, hot, "a")
    right = spark.range(20_000).selectExpr("id AS key", "-id AS b")
    assert_dataframes_equal(
        skew_aware_join(left, right, "key", how, spread_by=["a"]),
        left.join(right, "key", how),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_reduces_skew_with_hot_keys_on_both_sides(spark, no_broadcast, how):
    left = make_skewed_df(spark, 2, "a")
    right = make_skewed_df(spark, 5, "b")
    joined = skew_aware_join(
        left, right, "key", how, spread_by=["a"], right_repeats=True
    )
    assert_dataframes_equal(joined, left.join(right, "key", how))
    assert (
        get_max_partition_share(spark, joined)
        < 0.25
        < get_max_partition_share(spark, left.join(right, "key", how))
    )


def test_salted_join_handles_shared_hot_key_with_duplicate_rows(spark, no_broadcast):
    duplicates = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "least(id, 1) AS key"
    )
    joined = skew_aware_join(
        duplicates, duplicates.withColumn("b", lit(1)), "key", right_repeats=True
    )
    assert "_left_salt" in get_physical_plan(
        joined
    ) and "_right_salt" in get_physical_plan(joined)
    assert tuple(joined.agg(count("*"), count("b")).first()) == (
        3_999**2 + 1,
        3_999**2 + 1,
    )


def test_join_broadcasts_only_within_size_limit(spark, no_broadcast):
    left, right = spark.range(10), spark.range(1_000)
    assert "Broadcast" in get_physical_plan(
        skew_aware_join(left, right, "id", broadcast_limit=8_000)
    )
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(left, right, "id", broadcast_limit=7_999)
    )


@pytest.mark.parametrize(("padding", "is_broadcast"), [(0, True), (900, False)])
def test_join_skips_broadcast_when_uncompressed_size_is_too_large(
    spark, padding, is_broadcast
):
    key = concat(sha2(col("id").cast("string"), 256), lit(" " * padding)).alias("key")
    with override_spark_conf(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        right = materialize(spark.range(90_000).select(key))
    left = spark.range(89_990, 90_005).select(key)
    assert fits_broadcast(right)
    for unmatched in (
        skew_aware_join(left, right, "key", "left_anti"),
        exclude_keys(left, right, "key"),
    ):
        assert ("Broadcast" in get_physical_plan(unmatched)) == is_broadcast
        assert unmatched.count() == 5


def test_join_rejects_mismatched_key_types(spark, no_broadcast):
    with pytest.raises(ValueError, match="same types"):
        skew_aware_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id"
        )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(500_000).selectExpr("string(id) AS key")
    filter_keys = spark.range(0, 500_000, 50).selectExpr("id AS key")
    filtered = prefilter_by_keys(df, filter_keys, "key")
    assert filtered.filter("key % 50 = 0").count() == 10_000
    assert filtered.count() < 10_500


def test_prefilter_is_skipped_when_keys_would_saturate_bitmap(spark):
    df = spark.range(10**12)
    assert prefilter_by_keys(df, spark.range(10**11), "id") is df
    assert prefilter_by_keys(df, spark.range(10**6), "id") is not df


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        first_per_group(make_skewed_df(spark, 2, "a"), ["key"], ["a"], 3, "rank")
    )
    assert "row_number(), 3, Partial" in plan
