"""Test atomic publishing, materialization and the tables used by incremental jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from sitebook.operators import joins
from sitebook.sinks.tables import AppendLog, KeyedTable
from sitebook.storage import (
    Folder,
    materialize,
    atomic_publish,
    shared_folder,
    materialization_scope,
)
from tests.support import get_physical_plan, collect_sorted_rows, override_spark_conf


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key string, value int")


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(KeyError), atomic_publish(
        Folder(spark, tmp_path / "table")
    ) as path:
        spark.range(3).write.parquet(path)
        raise KeyError
    assert not list(tmp_path.iterdir())


def test_publish_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError), atomic_publish(Folder(spark, tmp_path)):
        pass


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert files and all(shared_path in file for file in files)


def test_materialization_scope_cleans_up_only_its_own_tables(spark):
    before_df = materialize(spark.range(3))
    with materialization_scope():
        scoped_files = materialize(before_df).inputFiles()
    after_df = materialize(before_df)

    assert scoped_files and not any(
        Folder(spark, file).exists() for file in scoped_files
    )
    assert before_df.count() == after_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), "key", max_change_sets=2)
    table.rewrite(rows(spark, ("a", 1), ("a", 2), ("b", 1)))
    table.replace(rows(spark, ("a", 3), ("c", 1)))
    table.replace(rows(spark, ("c", 2), ("c", 2)))
    assert table.superseded() == []
    table.replace(rows(spark, ("b", None)))
    table.replace(rows(spark, ("a", 4)))

    reopened = KeyedTable(Folder(spark, tmp_path), "key")
    assert collect_sorted_rows(reopened.read()) == [
        ("a", 4),
        ("b", None),
        ("c", 2),
        ("c", 2),
    ]
    assert collect_sorted_rows(reopened.read(before=2)) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]
    assert [Path(path) for path in reopened.superseded()] == sorted(tmp_path.iterdir())[
        :3
    ]


def test_failed_upsert_leaves_last_version_readable(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), "key")
    table.rewrite(rows(spark, ("a", 1)))
    failing_expr = when(col("key") == "b", raise_error("lost")).otherwise(col("value"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            rows(spark, ("a", 2), ("b", 2))
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_log_ignores_duplicate_version(spark, tmp_path):
    log = AppendLog(Folder(spark, tmp_path / "log"))
    with pytest.raises(FileNotFoundError):
        log.read()
    for version in (1, 1, 2):
        log.append(rows(spark, ("a", version)), version)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 2)]


@pytest.fixture
def large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "_WORTH_NARROWING_BYTES", 0)
    monkeypatch.setattr(joins, "_WORTH_WRITING_BYTES", 0)
    table = KeyedTable(Folder(spark, tmp_path), "key")
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.rewrite(
            spark.range(20_000).selectExpr("id * 7919 % 20000 AS key", "0 AS value")
        )
        table.replace(spark.range(10).selectExpr("id AS key", "1 AS value"))
        yield table


def test_small_changes_are_compacted_without_rewriting_full_snapshot(spark, tmp_path):
    def make_batch_df(start: int, end: int, seed: int):
        keys_df = spark.range(start, end, numPartitions=1)
        return keys_df.select(
            col("id").alias("key"), xxhash64("id", lit(seed)).alias("value")
        )

    table = KeyedTable(Folder(spark, tmp_path), "key", max_change_sets=2)
    expected = {}
    history = []
    key_ranges = [
        (0, 20_000),
        (0, 5),
        (3, 8),
        (4, 6),
        (19_999, 20_002),
        (5, 7),
        (6, 15_000),
        (0, 1),
    ]
    for version, key_range in enumerate(key_ranges):
        # The second call simulates a retry of the same batch.
        table.replace(make_batch_df(*key_range, version), version)
        table.replace(make_batch_df(*key_range, -1), version)
        expected |= dict(make_batch_df(*key_range, version).collect())
        history.append(sorted(expected.items()))

    version_dirs = sorted(tmp_path.iterdir())
    version_types = " ".join(folder.name.partition("-")[2] for folder in version_dirs)
    assert version_types == "full changes changes merged changes merged changes full"
    assert [Path(path) for path in table.superseded()] == version_dirs[:-1]
    for version in (3, 4, 5, 7):
        assert sorted(table.read(before=version + 1).collect()) == history[version]


def test_compaction_supersedes_change_sets_but_not_full_snapshot(
    spark, large_table, tmp_path
):
    large_table.max_change_sets = 1
    large_table.replace(spark.range(5, 15).selectExpr("id AS key", "2 AS value"))
    large_table.remove_own_superseded()
    assert Folder(spark, tmp_path).names() == ["0000000000-full", "0000000002-merged"]
    assert dict(large_table.read().groupBy("value").count().collect()) == {
        0: 19_985,
        1: 5,
        2: 10,
    }


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(count_shuffled_rows, children)
    )


def test_keyed_table_read_does_not_shuffle_unchanged_rows(large_table, no_broadcast):
    current_df = large_table.read()
    assert sorted(current_df.collect()) == [
        (key, int(key < 10)) for key in range(20_000)
    ]
    assert (
        0 < count_shuffled_rows(current_df._jdf.queryExecution().executedPlan()) < 200
    )


def test_prefilter_uses_pushdown_for_few_keys_and_bitmap_for_many(
    spark, large_table, tmp_path
):
    stored_df = large_table.read_with_replaced()
    filtered_df = joins.prefilter_sorted_by_keys(
        stored_df, spark.range(9, 11).toDF("key"), "key"
    )
    assert "PushedFilters: [In(key" in get_physical_plan(filtered_df)
    assert sorted(filtered_df.collect()) == [(9, 0), (9, 1), (10, 0)]
    assert (
        2_010
        <= joins.prefilter_sorted_by_keys(
            stored_df, spark.range(2_000).toDF("key"), "key"
        ).count()
        < 2_100
    )

    grouped_by_file = spark.read.parquet(str(min(tmp_path.iterdir()))).groupBy(
        "_metadata.file_name"
    )
    key_ranges = sorted(
        row[1:] for row in grouped_by_file.agg(F.min("key"), F.max("key")).collect()
    )
    assert len(key_ranges) > 1 and all(
        a[1] < b[0] for a, b in zip(key_ranges, key_ranges[1:])
    )
