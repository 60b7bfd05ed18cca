"""Tests for commits, restart recovery and file layout of warehouse tables."""

import dataclasses
import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, raise_error, when

from playmart.functions.clock import DAY_MS
from playmart.schema import Field, Table
from playmart.storage.buckets import extract_bucket_id, read_for_grouping
from playmart.storage.scratch import Scratch, checkpoint_root
from playmart.storage.warehouse import Warehouse
from tests.building import MONDAY, MONDAY_MS, collect_multiset, get_final_plan, make_df

PLAIN_TABLE = Table("things", (Field("id", "bigint"), Field("value", "bigint")))
KEYED_TABLE = dataclasses.replace(PLAIN_TABLE, key=("id",))
BUCKETED_TABLE = dataclasses.replace(PLAIN_TABLE, distribute_by="id", sort_by="value")


def things(spark, *rows):
    return make_df(spark, "id bigint, value bigint", rows)


def reopen(warehouse):
    """Open a new Warehouse at the same location to simulate another process."""
    return Warehouse(
        warehouse.spark, str(warehouse.location), f"{warehouse.name}_again", buckets=7
    )


def local(path):
    return Path(str(path).removeprefix("file:"))


def test_append_matches_columns_by_name_and_is_idempotent(spark, warehouse):
    table = warehouse.table(PLAIN_TABLE)
    table.append(things(spark, (1, 10)).select("value", "id"), "monday")
    table.append(things(spark, (1, 10)), "monday")
    reopen(warehouse).table(PLAIN_TABLE).append(things(spark, (1, 10)), "monday")
    assert collect_multiset(table.read()) == {(1, 10): 1}


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table(PLAIN_TABLE)
    table.append(things(spark, (1, 10)))
    failing_col = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, write)(
            spark.range(100, numPartitions=4).withColumn("value", failing_col), "next"
        )
    assert (
        collect_multiset(table.read())
        == collect_multiset(reopen(warehouse).table(PLAIN_TABLE).read())
        == {(1, 10): 1}
    )

    table.append(things(spark, (2, 20)), "next")
    assert collect_multiset(warehouse.sql("SELECT * FROM things")) == {
        (1, 10): 1,
        (2, 20): 1,
    }


def test_uncommitted_files_are_not_visible_to_readers(spark, warehouse):
    def assert_non_negative(table, folder):
        assert spark.read.parquet(folder).where("value < 0").isEmpty()

    warehouse.audits.append(assert_non_negative)
    table = warehouse.table(PLAIN_TABLE)
    table.append(things(spark, (1, 10)))
    with pytest.raises(AssertionError):
        table.append(things(spark, (2, -1)))
    table.append(things(spark, (3, 30)))
    for reader in (warehouse, reopen(warehouse)):
        assert collect_multiset(reader.sql("SELECT id FROM things")) == {
            (1,): 1,
            (3,): 1,
        }


def test_load_is_not_committed_if_callback_fails(spark, warehouse):
    with pytest.raises(ZeroDivisionError):
        warehouse.table(PLAIN_TABLE).append(
            things(spark, (1, 10)), meanwhile=lambda: 1 / 0
        )
    assert reopen(warehouse).table(PLAIN_TABLE).loads() == []


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table(PLAIN_TABLE)
    table.append(things(spark, (1, 10)))
    snapshot_df = table.read()
    table.replace(things(spark, (2, 20)))
    assert (collect_multiset(snapshot_df), collect_multiset(table.read())) == (
        {(1, 10): 1},
        {(2, 20): 1},
    )


def test_upserts_and_deletes_apply_by_key_and_survive_compaction(spark, warehouse):
    table = warehouse.table(KEYED_TABLE)
    table.append(things(spark, (1, 10), (2, 20), (None, 30)), "first")
    changes_df = things(spark, (2, 0), (None, 31))
    table.append(changes_df.withColumn("is_deleted", col("value") == 0))
    expected = {(1, 10): 1, (None, 31): 1}
    assert collect_multiset(table.read()) == expected

    table.compact()
    reopened = reopen(warehouse).table(KEYED_TABLE)
    assert (
        collect_multiset(reopened.read()),
        len(reopened.loads()),
        reopened.has_load("first"),
    ) == (expected, 1, True)


def test_drop_hides_rows_and_load_names_without_deleting_files(spark, warehouse):
    warehouse.drop(PLAIN_TABLE)
    warehouse.table(PLAIN_TABLE).append(things(spark, (1, 10)), "first")
    files = set(local(warehouse.location).rglob("*"))
    warehouse.drop(PLAIN_TABLE)

    assert reopen(warehouse).find(PLAIN_TABLE.name) is None
    assert not spark.catalog.tableExists(f"{warehouse.name}.things")
    assert warehouse.table(PLAIN_TABLE).read().isEmpty() and not warehouse.table(
        PLAIN_TABLE
    ).has_load("first")
    assert files <= set(local(warehouse.location).rglob("*"))


def test_vacuum_deletes_only_obsolete_directories_written_by_same_instance(
    spark, warehouse
):
    reopen(warehouse).table(PLAIN_TABLE).append(things(spark, (1, 10)))
    table = warehouse.table(PLAIN_TABLE)
    table.append(things(spark, (2, 20)))
    other_writer_dir, owned_dir = table.load_folders()
    table.compact()
    (local(table.folder) / "notes.txt").write_text("kept by an operator")
    paths_before = set(local(warehouse.location).rglob("*"))

    assert warehouse.free() == warehouse.free() == [other_writer_dir]
    deleted_paths = paths_before - set(local(warehouse.location).rglob("*"))
    assert deleted_paths and all(
        path.is_relative_to(local(owned_dir)) for path in deleted_paths
    )
    assert collect_multiset(reopen(warehouse).table(PLAIN_TABLE).read()) == {
        (1, 10): 1,
        (2, 20): 1,
    }


def test_compact_recent_preserves_tombstones_for_older_rows(spark, warehouse):
    table = warehouse.table(KEYED_TABLE)
    changes = [(1, 10), (2, 20), (3, 30), (4, 40), (1, 0), (2, 21)]
    for batch_id, change in enumerate(changes):
        batch_df = things(spark, change).withColumn("is_deleted", col("value") == 0)
        table.append(batch_df, f"batch-{batch_id}")
        table.compact_recent(fan_in=2)
    reopened = reopen(warehouse).table(KEYED_TABLE)
    assert [len(names) for names in reopened.journal.origins.values()] == [4, 2]
    assert collect_multiset(reopened.read()) == {
        (2, 21): 1,
        (3, 30): 1,
        (4, 40): 1,
    } and reopened.has_load("batch-0")


def test_rejects_conflicting_definitions_and_duplicate_or_invalid_names(
    spark, warehouse, tmp_path
):
    warehouse.table(PLAIN_TABLE)
    with pytest.raises(ValueError, match="another definition"):
        warehouse.table(KEYED_TABLE)
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name)
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse(spark, str(tmp_path), "two words")


def test_sql_binds_parameters_and_preserves_current_database(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's warehouse"))
    warehouse.table(BUCKETED_TABLE).append(
        things(spark, (1, 10), (2, 20)), "a load/with:odd-name"
    )
    result_df = reopen(warehouse).sql(
        "SELECT value FROM things WHERE id = :id", {"id": 2}
    )
    assert (collect_multiset(result_df), spark.catalog.currentDatabase()) == (
        {(20,): 1},
        "default",
    )


def test_reopened_table_groups_by_bucket_key_without_shuffle(spark, warehouse):
    df = spark.range(1000).select(
        (col("id") % 50).alias("id"), F.hash("id").alias("value")
    )
    warehouse.table(BUCKETED_TABLE).append(df)
    table = reopen(warehouse).find(BUCKETED_TABLE.name)

    counts_df = read_for_grouping(table).groupBy("id").count()
    assert "Exchange" not in get_final_plan(counts_df)
    assert collect_multiset(counts_df, "count") == {(20,): 50}
    for path in local(table.folder).rglob("*.parquet"):
        values = pq.ParquetFile(path).read()["value"].to_pylist()
        assert values == sorted(values)


def test_skewed_bucket_is_written_and_read_by_multiple_tasks(
    spark, warehouse, as_if_large
):
    skewed_key = when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("id")
    table = warehouse.table(BUCKETED_TABLE)
    table.append(
        spark.range(20_000, numPartitions=8).select(
            skewed_key, F.hash("id").alias("value")
        )
    )

    files_df = (
        table.read().where("id = 7").select(input_file_name().alias("path")).distinct()
    )
    ((_, file_count),) = collect_multiset(
        files_df.select(extract_bucket_id("path").alias("bucket"))
    ).items()
    assert file_count > 1

    counts_df = read_for_grouping(table, harmless_bytes=0).groupBy("id").count()
    assert "Exchange" in get_final_plan(counts_df)
    assert collect_multiset(counts_df, "count") == {(1,): 9_999, (10_001,): 1}


def test_sorted_files_have_non_overlapping_ranges(spark, warehouse, as_if_large):
    table = warehouse.table(dataclasses.replace(PLAIN_TABLE, sort_by="value"))
    table.append(spark.range(1000).withColumn("value", F.hash("id")))
    paths = sorted(local(table.folder).rglob("*.parquet"))
    values = [
        value
        for path in paths
        for value in pq.ParquetFile(path).read()["value"].to_pylist()
    ]
    assert len(paths) > 1 and len(values) == 1000 and values == sorted(values)


def test_reading_selected_weeks_prunes_partitions(spark, warehouse):
    table = warehouse.table(dataclasses.replace(PLAIN_TABLE, event_time="value"))
    table.append(
        things(spark, (1, MONDAY_MS - 1), (2, MONDAY_MS), (3, MONDAY_MS + 7 * DAY_MS))
    )
    week_df = table.read(periods=[MONDAY, dt.date(1999, 1, 4)])
    assert (collect_multiset(week_df, "id"), len(week_df.inputFiles())) == (
        {(2,): 1},
        1,
    )
    assert table.read(periods=[]).isEmpty()


def test_scratch_dir_is_under_checkpoint_root_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert local(scratch.folder).parent == local(checkpoint_root(spark))
    assert not scratch.folder.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
