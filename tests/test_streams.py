"""Tests that streams match batch results in any arrival order and recover from mid-batch crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.clock import DAY_MS
from playmart.plans import star_sql
from playmart.plans.incremental import add_songplays
from playmart.schema import SONGPLAYS, STAGING_EVENTS, Field, Table
from playmart.sources import datasets
from playmart.streaming import (
    counts,
    counts_sql,
    feedback,
    feedback_sql,
    tables,
    tables_sql,
    visits,
    visits_sql,
)
from playmart.streaming.runner import read_parquet_stream, split_by_hash, start_stream
from tests.building import MONDAY_MS, collect_multiset, make_log_df
from tests.comparing import assert_matches_sql
from tests.failing import crash_before_commit


@pytest.fixture
def stream(spark, warehouse, tmp_path):
    """Stream rows in three hash-split micro-batches, crashing the second before its last commit."""

    def run_stream(df, split_key, batch_handler, last_table):
        source_dir = str(tmp_path / "inbox")

        def process_available():
            source_df = read_parquet_stream(spark, source_dir, df.schema)
            start_stream(warehouse, "test", source_df, batch_handler).awaitTermination()

        for batch_index, batch_df in enumerate(split_by_hash(df, split_key, 3)):
            batch_df.write.mode("append").parquet(source_dir)
            if batch_index == 1:
                crash_before_commit(warehouse, last_table)
                with pytest.raises(StreamingQueryException, match="MadeUpCrash"):
                    process_available()
            process_available()
        return warehouse.table(last_table).read()

    return run_stream


def assert_contiguous_ids(df, column):
    ids = sorted(row[column] for row in df.select(column).collect())
    assert ids == list(range(len(ids)))


@pytest.mark.parametrize(
    ("handle", "table", "sql"),
    [
        (
            counts.count_hourly_activity,
            counts.HOURLY_ACTIVITY,
            counts_sql.HOURLY_ACTIVITY,
        ),
        (visits.update_visits, visits.VISITS, visits_sql.VISITS),
        (feedback.update_feedback, feedback.PLAY_FEEDBACK, feedback_sql.MATCHED_VOTES),
    ],
    ids=["hourly", "visits", "feedback"],
)
def test_log_stream(spark, awkward_dir, stream, handle, table, sql):
    result_df = stream(
        datasets.activity_log(spark, awkward_dir), "event_id", handle, table
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_trending_stream(spark, awkward_dir, warehouse, stream):
    log_df = datasets.activity_log(spark, awkward_dir)
    stream(log_df, "event_id", counts.count_artist_windows, counts.ARTIST_WINDOWS)
    assert_matches_sql(
        counts.trending_artists(warehouse), counts_sql.TRENDING_ARTISTS, awkward_dir
    )


def test_fact_stream(spark, awkward_dir, stream):
    log_df, catalog_df = datasets.log_and_catalog(spark, awkward_dir)
    fact_df = stream(
        log_df, "event_id", partial(add_songplays, catalog=catalog_df), SONGPLAYS
    )
    assert_matches_sql(fact_df, star_sql.SONGPLAYS, awkward_dir)
    assert_contiguous_ids(fact_df, "songplay_id")


def test_ingest_stream(spark, awkward_dir, warehouse, stream):
    lines_df, layouts, _ = datasets.raw_json(spark, awkward_dir)
    ingest = partial(tables.ingest_log_lines, layouts=layouts)
    events_df = stream(lines_df, "line_no", ingest, STAGING_EVENTS)
    assert_matches_sql(
        tables.summarise_ingest(warehouse), tables_sql.INGESTED_FILES, awkward_dir
    )
    assert_contiguous_ids(events_df, "event_id")


def test_artist_stream(spark, awkward_dir, stream):
    updates_df = datasets.catalog_updates(spark, awkward_dir)
    artists_df = stream(
        updates_df, "update_id", tables.merge_artists, tables.CURRENT_ARTISTS
    )
    assert_matches_sql(artists_df, tables_sql.CURRENT_ARTISTS, awkward_dir)


def test_load_names_include_checkpointed_query_id_and_batch_id(
    spark, warehouse, tmp_path
):
    load_names = []
    spark.range(1).write.parquet(str(tmp_path / "inbox"))
    source_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "id bigint")
    query = start_stream(
        warehouse, "test", source_df, lambda *args, load: load_names.append(load)
    )
    query.awaitTermination()
    assert load_names == [f"test-{query.id}-0"]


def test_small_micro_batches_are_compacted(spark, warehouse, tmp_path):
    log_df = make_log_df(spark, *[{"ts": MONDAY_MS + n} for n in range(30)]).select(
        "ts"
    )
    log_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "inbox")
    )
    latest_table = Table(
        "latest", (Field("id", "bigint"), Field("ts", "bigint")), key=("id",)
    )

    def upsert_batch(warehouse, batch_df, *, load):
        warehouse.table(latest_table).append(
            batch_df.withColumn("id", batch_df.ts % 10), load
        )

    reader = spark.readStream.schema(log_df.schema).option("maxFilesPerTrigger", 1)
    source_df = reader.parquet(str(tmp_path / "inbox"))
    start_stream(warehouse, "test", source_df, upsert_batch).awaitTermination()
    table = warehouse.table(latest_table)
    assert (
        sum(map(len, table.journal.origins.values())) == 30 and len(table.loads()) <= 10
    )
    assert collect_multiset(table.read(), "id") == {(n,): 1 for n in range(10)}


@pytest.mark.parametrize(
    ("handle", "table", "rows"),
    [
        (counts.count_hourly_activity, counts.HOURLY_ACTIVITY, 2),
        (counts.count_artist_windows, counts.ARTIST_WINDOWS, 4),
        (visits.update_visits, visits.VISITS, 4),
        (feedback.update_feedback, feedback.PLAY_FEEDBACK, 4),
    ],
    ids=["hourly", "trending", "visits", "feedback"],
)
def test_batch_handlers_tolerate_out_of_range_timestamps(
    spark, warehouse, handle, table, rows
):
    timestamps = [MONDAY_MS, MONDAY_MS * 10**6, 2**63 - 1, -(2**63)]
    for page in ("NextSong", "Like"):
        handle(
            warehouse,
            make_log_df(spark, *[{"ts": ts, "page": page} for ts in timestamps]),
            load=page,
        )
    assert warehouse.table(table).read().count() == rows


def test_late_event_merges_two_visits_across_week_boundary(spark, warehouse):
    before_ts = MONDAY_MS - visits.IDLE_TIMEOUT_MS
    after_ts = MONDAY_MS + visits.IDLE_TIMEOUT_MS
    next_visit_ts = after_ts + visits.IDLE_TIMEOUT_MS + 1
    for batch_id, timestamps in enumerate(
        [(before_ts, after_ts, next_visit_ts), (MONDAY_MS,)]
    ):
        batch_df = make_log_df(spark, *[{"ts": ts} for ts in timestamps])
        visits.update_visits(warehouse, batch_df, load=str(batch_id))
    actual = collect_multiset(
        warehouse.table(visits.VISITS).read(), "first_ts", "last_ts", "events"
    )
    assert actual == {(before_ts, after_ts, 3): 1, (next_visit_ts, next_visit_ts, 1): 1}


def test_multi_week_visit_can_be_extended(spark, warehouse):
    timestamps = range(MONDAY_MS, MONDAY_MS + 20 * DAY_MS, visits.IDLE_TIMEOUT_MS)
    for batch_id, batch in enumerate(
        [timestamps[1:3], timestamps[3:-1], timestamps[-1:], timestamps[:1]]
    ):
        visits.update_visits(
            warehouse,
            make_log_df(spark, *[{"ts": ts} for ts in batch]),
            load=str(batch_id),
        )
    actual = collect_multiset(
        warehouse.table(visits.VISITS).read(), "first_ts", "last_ts", "events"
    )
    assert actual == {(timestamps[0], timestamps[-1], len(timestamps)): 1}


def test_late_arriving_play_matches_votes_within_inclusive_window(spark, warehouse):
    played_at = MONDAY_MS - 1
    votes = [
        {"page": "Like", "ts": played_at + offset_ms}
        for offset_ms in (-1, 0, 1_800_000, 1_800_001)
    ]
    tied_plays = [{"ts": played_at, "event_id": n, "song": f"Song {n}"} for n in (9, 8)]
    for batch_id, rows in enumerate([votes, tied_plays[:1], tied_plays[1:]]):
        feedback.update_feedback(
            warehouse, make_log_df(spark, *rows), load=str(batch_id)
        )
    matched = (
        warehouse.table(feedback.PLAY_FEEDBACK).read().orderBy("vote_ts").collect()
    )
    assert [row.song for row in matched] == [None, "Song 9", "Song 9", None]
