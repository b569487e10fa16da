"""Tests for stored tables under failed, retried and partial writes."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tachbook import storage
from tachbook.sinks import tables
from tachbook.sinks.tables import KeyedTable, PartitionedTable, StoredTable
from tests.support import assert_rows_equal


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert_rows_equal(table.read(), [])
    table.replace(spark.range(2))
    failing_df = spark.range(0, 10, numPartitions=2).filter(
        assert_true(col("id") < 9).isNull()
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_overwriting_table_from_itself_preserves_snapshot_for_existing_readers(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    snapshot_df = table.read()
    old_dirs = table.folders()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert table.superseded() == old_dirs
    assert all(Path(old_dir).is_dir() for old_dir in old_dirs)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.read_last_write(), [(1,)])


def test_write_lists_only_latest_commit_markers_regardless_of_history_length(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "id bigint", max_changes=None)
    with patch.object(tables, "_FLAGS_PER_FOLDER", 2):
        for batch_id in range(5):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        with patch.object(
            storage, "child_names", wraps=storage.child_names
        ) as listing_spy:
            table.append(spark.range(5, 6), 5)
        assert_rows_equal(table.read(), [(i,) for i in range(6)])
    assert {Path(call.args[1]).name for call in listing_spy.call_args_list} == {
        "_commits",
        "0000002",
    }


def test_compacting_appends_preserves_rows_and_last_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", max_changes=2)
    for batch_id in (0, 1, 2, 2):
        table.append(spark.range(1), batch_id)
    assert (len(table.folders()), table.last_batch()) == (1, 2)
    assert_rows_equal(table.read(), [(0,)] * 3)


def test_compacting_small_writes_avoids_rewriting_base_and_listing_old_commit_markers(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "id bigint", max_changes=4)
    with patch.object(tables, "_FLAGS_PER_FOLDER", 2):
        table.replace(spark.range(-50_000, 0, numPartitions=1))
        [base_dir] = table.folders()
        for batch_id in range(20):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
            assert len(table.folders()) <= 4
        with patch.object(
            storage, "child_names", wraps=storage.child_names
        ) as listing_spy:
            assert table.folders()[0] == base_dir
        assert listing_spy.call_count <= 5
        assert table.last_batch() == 19
        assert_rows_equal(
            table.read().filter("id >= -1"), [(i,) for i in range(-1, 20)]
        )


def test_compacting_small_writes_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], max_changes=2)
    table.replace(spark.range(50_000, numPartitions=1))
    [base_dir] = table.folders()
    for key in range(3):
        table.merge(
            spark.range(key, key + 1, numPartitions=1).withColumn("removed", lit(True))
        )
    assert table.folders()[0] == base_dir
    assert_rows_equal(table.read().filter("id < 4"), [(3,)])


def test_slower_concurrent_writer_fails_with_commit_conflict(spark, tmp_path):
    slow_writer, fast_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    original_write = slow_writer._write

    def write_with_conflict(df, commit):
        original_write(df, commit)
        fast_writer.append(df, batch=0)

    with patch.object(slow_writer, "_write", write_with_conflict), pytest.raises(
        RuntimeError, match="Another writer"
    ):
        slow_writer.append(spark.range(3), batch=0)
    assert slow_writer.read().count() == 3


def test_only_the_written_partitions_are_replaced(spark, tmp_path):
    monday = date(2024, 7, 1)
    tuesday = date(2024, 7, 2)
    table = PartitionedTable(spark, str(tmp_path), "day date, note string", by="day")
    for rows in (
        [(monday, "old"), (tuesday, "old"), (None, "old")],
        [(tuesday, "new")],
        [],
    ):
        table.replace_partitions(spark.createDataFrame(rows, table.schema))
    assert_rows_equal(table.read(), [(monday, "old"), (tuesday, "new"), (None, "old")])
    table.replace_partitions(spark.createDataFrame([], table.schema), also=[monday])
    assert_rows_equal(table.read(), [(tuesday, "new"), (None, "old")])


@pytest.mark.parametrize("max_changes", [1, 32])
def test_keys_are_inserted_updated_and_deleted(spark, tmp_path, max_changes):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_changes=max_changes
    )
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False), (None, 1, False)],
        [("a", None, False), ("b", 1, True), ("c", 1, True), (None, 2, False)],
        [("c", 3, False), ("d", 3, True)],
    ]
    for batch_id, changes in enumerate(batches):
        table.merge(
            spark.createDataFrame(changes, "key string, value int, removed boolean"),
            batch_id,
        )
    assert_rows_equal(table.read(), [("a", None), ("c", 3), (None, 2)])
    assert_rows_equal(
        table.read(spark.createDataFrame([("b",), ("c",)], "key string")), [("c", 3)]
    )
    assert len(table.folders()) == min(max_changes, 3)
    assert table.last_batch() == 2


def test_stale_versions_are_ignored_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, version int",
        ["key"],
        "version",
        max_changes=1,
    )
    for changes in (
        [("a", 5, False), ("b", 5, False)],
        [("a", 5, True)],
        [("a", 4, False), ("b", 4, True)],
    ):
        table.merge(
            spark.createDataFrame(changes, "key string, version int, removed boolean")
        )
    assert_rows_equal(table.read(), [("b", 5)])
