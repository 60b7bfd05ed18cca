"""Tests that large tables are written without shuffles or intermediate copies."""

import pytest
from pyspark.sql.functions import input_file_name

from playmart.plans import facts
from playmart.plans.deliveries import load_deliveries_strictly
from playmart.plans.drills import count_ids
from playmart.plans.incremental import add_songplays
from playmart.plans.refresh import load_typed
from playmart.plans.upkeep import erase
from playmart.schema import SONGPLAYS, STAGING_EVENTS
from playmart.storage import layout
from tests.building import (
    collect_multiset,
    make_catalog_df,
    get_final_plan,
    make_df,
    make_log_df,
)


@pytest.fixture
def writes(monkeypatch, as_if_large):
    """Capture each bucketed table's last write plan, or None if the writer had to shuffle."""
    original_writer = layout.arranged_writer
    plans = {}

    def writer_spy(rows, table, buckets, gathered=False):
        if table.distribute_by:
            plans[table] = get_final_plan(rows) if gathered else None
        return original_writer(rows, table, buckets, gathered)

    monkeypatch.setattr(layout, "arranged_writer", writer_spy)
    return plans


def assert_join_without_shuffle(plan):
    assert plan and "SortMergeJoin" in plan
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]


def create_play_log(spark, num_plays):
    return make_log_df(
        spark, *[{"ts": 1000 * n, "user_id": n % 2} for n in range(num_plays)]
    )


def create_large_catalog(spark):
    return make_catalog_df(spark, *[{"song_id": f"SO{n}"} for n in range(10)])


def test_fact_table_is_built_in_bounded_partitions_without_shuffle(
    spark, warehouse, writes, monkeypatch
):
    monkeypatch.setattr(facts, "ROWS_PER_PART", 500, raising=False)
    fact_df = facts.append_facts(
        warehouse, create_play_log(spark, 400), create_large_catalog(spark)
    ).read()

    assert_join_without_shuffle(writes[SONGPLAYS])
    assert (
        max(collect_multiset(fact_df.select(input_file_name().alias("path"))).values())
        < 1000
    )
    assert collect_multiset(fact_df, "songplay_id") == {
        (songplay_id,): 1 for songplay_id in range(4000)
    }


def test_duplicate_ids_are_counted_once(spark):
    ids = [("a", row_id) for row_id in (0, 0, 31, 32, 63, 63, 64, 2**40)] + [("b", 0)]
    counts_df = count_ids(make_df(spark, "table_name string, id long", ids))
    assert collect_multiset(counts_df) == {("a", 6, 2**40): 1, ("b", 1, 0): 1}


def test_incremental_load_deduplicates_against_fact_table_within_partitions(
    spark, warehouse, writes
):
    for num_plays in (30, 50):
        add_songplays(
            warehouse, create_play_log(spark, num_plays), create_large_catalog(spark)
        )

    assert_join_without_shuffle(writes[SONGPLAYS])
    fact_df = warehouse.table(SONGPLAYS).read()
    assert collect_multiset(fact_df, "songplay_id") == {
        (songplay_id,): 1 for songplay_id in range(500)
    }
    assert len(collect_multiset(fact_df, *SONGPLAYS.data_columns)) == 500


def test_user_erasure_does_not_shuffle_log_or_fact_table(spark, warehouse, writes):
    load_typed(warehouse, create_play_log(spark, 20), create_large_catalog(spark))
    tables = [warehouse.table(table) for table in (STAGING_EVENTS, SONGPLAYS)]
    retained_rows = [
        collect_multiset(table.read().where("user_id = '1'")) for table in tables
    ]
    writes.clear()
    erase(warehouse, make_df(spark, "user_id long", [(0,)]))

    assert (
        all(retained_rows)
        and [collect_multiset(table.read()) for table in tables] == retained_rows
    )
    for table in tables:
        assert writes[table.declared] and " Exchange " not in writes[table.declared]


def test_published_table_uses_zstd_compression(spark, warehouse):
    published_df = warehouse.publish("numbers", spark.range(10))
    assert published_df.count() == 10
    assert all(path.endswith(".zstd.parquet") for path in published_df.inputFiles())


def test_strict_deliveries_write_fact_partitions_without_shuffle(
    spark, warehouse, writes
):
    load_deliveries_strictly(
        warehouse, create_play_log(spark, 20), create_large_catalog(spark)
    )
    assert_join_without_shuffle(writes[SONGPLAYS])
    assert warehouse.table(SONGPLAYS).read().count() == 200
