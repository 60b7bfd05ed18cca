"""Test that incremental loads match a full warehouse rebuild. All records are synthetic."""

import datetime as dt

import pytest

from playmart.plans import arrivals, refresh, upkeep
from playmart.plans.builds import fill_star
from playmart.plans.deliveries import split_log_by_date_range
from playmart.plans.incremental import add_log_days
from playmart.reports.top import stored_top_songs, stored_top_users
from playmart.schema import (
    QUARANTINE,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources import datasets
from playmart.storage.warehouse import Warehouse
from tests.building import (
    LAYOUTS,
    MONDAY,
    MONDAY_MS,
    collect_multiset,
    make_catalog_df,
    make_song_files_df,
    make_log_lines_df,
    make_log_line,
    make_log_df,
    make_song_file,
)
from tests.failing import MadeUpCrash, crash_before_commit


def snapshot_tables(warehouse, tables=STAR_TABLES):
    """Return the tables' rows, excluding surrogate keys, and their rejected rows."""
    rows = {
        table.name: collect_multiset(warehouse.table(table).read(), *table.data_columns)
        for table in tables
    }
    rejected_df = warehouse.table(REJECTED_ROWS).read()
    return rows, collect_multiset(
        rejected_df.where(rejected_df.table_name.isin(list(rows))),
        "table_name",
        "record",
    )


def rebuild_warehouse(log, catalog):
    warehouse = Warehouse.temporary(log.sparkSession)
    fill_star(warehouse, log, catalog)
    return warehouse


def test_backfills_and_updates_are_idempotent_and_match_full_rebuild(spark, warehouse):
    tuesday = {"log_date": MONDAY + dt.timedelta(1)}
    first_batch = make_log_df(
        spark, {}, {"user_id": None}, {"artist": "Newcomer", "ts": 0}
    )
    second_batch = make_log_df(
        spark, tuesday, {**tuesday, "user_id": None}, {**tuesday, "user_id": 2}
    )
    catalog = make_catalog_df(spark, {"artist_latitude": "10.1"})
    catalog_updates = make_catalog_df(
        spark,
        {"song_id": "SO2", "title": "Beta", "artist_latitude": "10.2"},
        {
            "song_id": "SO3",
            "artist_name": "Newcomer",
            "year": None,
            "artist_latitude": "north",
        },
    )
    refresh.load_typed(warehouse, first_batch, catalog)
    for attempt in ("once", "again"):
        arrivals.ingest_catalog_records(warehouse, catalog_updates)
        arrivals.add_log_rows(warehouse, second_batch, load=attempt)

    rebuilt = rebuild_warehouse(
        first_batch.union(second_batch), catalog.union(catalog_updates)
    )
    assert snapshot_tables(warehouse) == snapshot_tables(rebuilt)
    for report in (stored_top_songs, stored_top_users):
        assert report(warehouse).collect() == report(rebuilt).collect()


def test_incremental_log_loads_match_full_rebuild(spark, warehouse, awkward_dir):
    log, catalog = datasets.log_and_catalog(spark, awkward_dir)
    for batch in split_log_by_date_range(log).values():
        add_log_days(warehouse, batch, catalog)
    tables = [SONGPLAYS, USERS, TIME]
    assert snapshot_tables(warehouse, tables) == snapshot_tables(
        rebuild_warehouse(log, catalog), tables
    )


def test_interrupted_ingestion_recovers_without_data_loss_or_duplicates(
    spark, warehouse
):
    lines_df = make_log_lines_df(
        spark, make_log_line(), make_log_line(userId=None), b"cut {"
    )
    raw_inputs = (lines_df, LAYOUTS, make_song_files_df(spark, make_song_file(), b""))
    for table in (STAGING_EVENTS, SONGPLAYS, TIME):
        crash_before_commit(warehouse, table)
        with pytest.raises(MadeUpCrash):
            arrivals.ingest_new_files(warehouse, *raw_inputs)
    arrivals.ingest_new_files(warehouse, *raw_inputs)

    report = (
        refresh.build_load_report(warehouse, WAREHOUSE_TABLES)
        .orderBy("load_order")
        .collect()
    )
    assert [row.rows_written for row in report] == [2, 1, 1, 1, 1, 1, 1]
    assert [row.rows_rejected for row in report] == [1, 1, 1, 1, 0, 0, 0]


def test_quarantine_retry_is_idempotent_after_crash_between_commits(spark, warehouse):
    refresh.stage_log_lines(
        warehouse, make_log_lines_df(spark, make_log_line(), b"cut {"), {}
    )
    crash_before_commit(warehouse, QUARANTINE)
    with pytest.raises(MadeUpCrash):
        arrivals.retry_quarantine(warehouse, LAYOUTS)
    arrivals.retry_quarantine(warehouse, LAYOUTS)
    assert collect_multiset(warehouse.table(STAGING_EVENTS).read(), "event_id") == {
        (0,): 1
    }
    assert collect_multiset(
        warehouse.table(QUARANTINE).read(), "line_no", "reason"
    ) == {(2, "bad_json"): 1}


def test_rejects_out_of_range_timestamps_and_loads_valid_plays(spark, warehouse):
    timestamps = [MONDAY_MS, MONDAY_MS * 1000, MONDAY_MS * 10**6, 2**63 - 1, -(2**63)]
    lines_df = make_log_lines_df(
        spark, *[make_log_line(ts=ts, sessionId=n) for n, ts in enumerate(timestamps)]
    )
    report = refresh.refresh(
        warehouse, lines_df, LAYOUTS, make_song_files_df(spark, make_song_file())
    )

    counts = {
        row.table_name: (row.rows_written, row.rows_rejected)
        for row in report.collect()
    }
    assert [counts[name] for name in ("staging_events", "songplays")] == [
        (5, 0),
        (2, 3),
    ]
    violations_df = warehouse.sql(
        "SELECT DISTINCT inline(violations) FROM rejected_rows"
    )
    assert collect_multiset(violations_df) == {("start_time", "clock"): 1}


def test_erasure_purges_user_from_all_files_and_preserves_other_ids(spark, warehouse):
    log = make_log_df(
        spark, {"ts": 0}, {"level": None}, {"user_id": 2}, {"user_id": None}
    )
    refresh.load_typed(warehouse, log, make_catalog_df(spark, {}))
    other_user_plays = collect_multiset(
        warehouse.table(SONGPLAYS).read().where("user_id = '2'")
    )
    crash_before_commit(warehouse, USERS)
    with pytest.raises(MadeUpCrash):
        upkeep.erase(warehouse, log.where("user_id = 1"))

    assert upkeep.erase(warehouse, log.where("user_id = 1")) == []
    assert collect_multiset(warehouse.table(SONGPLAYS).read()) == other_user_plays
    rebuilt = rebuild_warehouse(
        log.where("user_id IS DISTINCT FROM 1"), make_catalog_df(spark, {})
    )
    assert snapshot_tables(warehouse) == snapshot_tables(rebuilt)
    tables = [*WAREHOUSE_TABLES, REJECTED_ROWS]
    physical_counts_df = upkeep.rows_in_files(warehouse, tables, "rows")
    assert collect_multiset(physical_counts_df) == collect_multiset(
        warehouse.row_counts(tables, "rows")
    )
