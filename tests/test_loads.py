"""Tests for staging, resets, restarts, incremental loads and merges. Bad records are synthetic."""

import datetime as dt

import pytest

from playmart.functions.clock import DAY_MS
from playmart.plans import refresh, staging, star
from playmart.plans.facts import append_facts
from playmart.plans.incremental import add_songplays, backfill_songplays
from playmart.plans.loading import LoadRefused
from playmart.schema import (
    QUARANTINE,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    WAREHOUSE_TABLES,
)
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


def test_staging_quarantines_malformed_lines_and_continues_ids_across_loads(
    spark, warehouse
):
    for lines in (
        [make_log_line(), b"\xff", make_log_line()],
        [b"cut {"],
        [make_log_line()],
    ):
        events_table = staging.stage_log_lines(
            warehouse, make_log_lines_df(spark, *lines), LAYOUTS
        )

    assert collect_multiset(events_table.read(), "event_id") == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }
    quarantined = collect_multiset(
        warehouse.table(QUARANTINE).read(), "line_no", "reason", "content"
    )
    assert quarantined == {
        (2, "bad_encoding", b"\xff"): 1,
        (1, "bad_json", b"cut {"): 1,
    }
    column_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {events_table.files_name} event_id").collect()
    )
    assert column_stats["max"] == "2"


def test_strict_staging_reports_error_and_writes_nothing(spark, warehouse):
    lines_df = make_log_lines_df(spark, make_log_line(), make_log_line(ts=None))
    with pytest.raises(
        LoadRefused, match="staging_events.ts: missing_value at a.json:2"
    ):
        staging.stage_log_lines(warehouse, lines_df, LAYOUTS, strict=True)
    with pytest.raises(LoadRefused, match="staging_songs: bad_json"):
        staging.stage_song_files(
            warehouse, make_song_files_df(spark, make_song_file(), b""), strict=True
        )
    assert not any(table.loads() for table in warehouse.tables())


def test_rows_from_rejected_file_are_not_staged(spark, warehouse):
    lines_df = make_log_lines_df(spark, make_log_line(ts=1), b"[]", path="bad.json")
    staging.stage_valid_log_files(
        warehouse,
        lines_df.union(make_log_lines_df(spark, make_log_line(ts=2))),
        LAYOUTS,
    )
    assert collect_multiset(
        warehouse.table(STAGING_EVENTS).read(), "event_id", "ts"
    ) == {(0, 2): 1}
    quarantined = collect_multiset(
        warehouse.table(QUARANTINE).read(), "file_path", "line_no", "reason"
    )
    assert quarantined == {("bad.json", 2, "bad_json"): 1}


def test_reset_attempts_all_statements_before_raising(spark, warehouse, monkeypatch):
    warehouse.table(STAGING_EVENTS).append(make_log_df(spark, {}))
    warehouse.table(STAGING_SONGS).append(make_catalog_df(spark, {}))
    original_drop = warehouse.drop

    def drop_all_but_events(table):
        if table == STAGING_EVENTS:
            raise PermissionError("made-up refusal")
        original_drop(table)

    monkeypatch.setattr(warehouse, "drop", drop_all_but_events)
    with pytest.raises(ExceptionGroup) as exc_info:
        refresh.reset(warehouse)

    assert [type(error) for error in exc_info.value.exceptions] == [PermissionError]
    counts_df = warehouse.row_counts(WAREHOUSE_TABLES, "rows").where("rows > 0")
    assert dict(counts_df.collect()) == {"staging_events": 1}


def test_resumed_load_does_not_rewrite_files_or_duplicate_rows(spark, warehouse):
    lines_df = make_log_lines_df(
        spark, make_log_line(), make_log_line(userId=None), b"cut {"
    )
    raw_inputs = (lines_df, LAYOUTS, make_song_files_df(spark, make_song_file()))
    crash_before_commit(warehouse, USERS)
    with pytest.raises(MadeUpCrash):
        refresh.refresh(warehouse, *raw_inputs, load="nightly")
    fact_files = warehouse.table(SONGPLAYS).read().inputFiles()

    restarted = Warehouse(spark, str(warehouse.location), f"{warehouse.name}_restarted")
    refresh.load_json(restarted, *raw_inputs, load="nightly")

    assert restarted.table(SONGPLAYS).read().inputFiles() == fact_files
    report = (
        refresh.build_load_report(restarted, WAREHOUSE_TABLES)
        .orderBy("load_order")
        .collect()
    )
    assert [row.rows_written for row in report] == [2, 1, 1, 1, 1, 1, 1]
    assert [row.rows_rejected for row in report] == [1, 0, 1, 1, 0, 0, 0]


def test_incremental_load_appends_only_new_facts_and_preserves_ids(spark, warehouse):
    catalog = make_catalog_df(spark, {})
    fact_table = warehouse.table(SONGPLAYS)
    add_songplays(warehouse, make_log_df(spark, {}, {"ts": 5}), catalog)
    existing_rows = collect_multiset(fact_table.read(hidden=True))

    date_override = {"log_date": MONDAY + dt.timedelta(30)}
    batch_df = make_log_df(
        spark,
        date_override,
        {**date_override, "ts": 7},
        {**date_override, "ts": MONDAY_MS + 30 * DAY_MS},
    )
    for load in ("run", "the same run under another name"):
        add_songplays(warehouse, batch_df, catalog, load=load)
        assert existing_rows < collect_multiset(fact_table.read(hidden=True))
        assert collect_multiset(fact_table.read(), "songplay_id") == {
            (0,): 1,
            (1,): 1,
            (2,): 1,
        }


def test_far_future_timestamp_is_stored_and_deduplicated(spark, warehouse):
    for _ in range(2):
        add_songplays(
            warehouse,
            make_log_df(spark, {"ts": MONDAY_MS * 1000}),
            make_catalog_df(spark, {}),
        )
    assert collect_multiset(
        warehouse.sql("SELECT year(start_time) FROM songplays")
    ) == {(52_807,): 1}


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    log = make_log_df(spark, {}, {"artist": "Alias"}, {"artist": "Newcomer"})
    catalog = make_catalog_df(spark, {})
    additions_df = make_catalog_df(
        spark,
        {},
        {"artist_name": "Alias"},
        {"artist_name": "Newcomer", "song_id": "SO9"},
    )
    add_songplays(warehouse, log, catalog)
    expected = collect_multiset(
        star.build_songplay_rows(log, catalog.union(additions_df)),
        *SONGPLAYS.data_columns,
    )
    for _ in range(2):
        backfill_songplays(warehouse, log, catalog, additions_df)
        assert (
            collect_multiset(warehouse.table(SONGPLAYS).read(), *SONGPLAYS.data_columns)
            == expected
        )
    assert len(expected) == 2


def test_parallel_fact_write_has_unique_rows_and_contiguous_ids(
    spark, warehouse, as_if_large
):
    user_ids = [7 if second % 3 else second for second in range(3000)]
    plays = [
        {"ts": 1000 * second, "user_id": user_id}
        for second, user_id in enumerate(user_ids)
    ]
    log = make_log_df(spark, *plays, *[{**play, "artist": "Alias"} for play in plays])
    catalog = make_catalog_df(spark, {}, {"artist_name": "Alias"}, {"song_id": "SO2"})
    fact_df = append_facts(warehouse, log, catalog).read()
    assert len(fact_df.inputFiles()) > warehouse.buckets
    assert collect_multiset(fact_df, "songplay_id") == {
        (songplay_id,): 1 for songplay_id in range(6000)
    }
    assert set(collect_multiset(fact_df, "start_time", "song_id").values()) == {1}
