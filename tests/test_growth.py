"""The data a load shuffles, sorts or broadcasts stays bounded by its input size."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    input_file_name,
    length,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from playmart.operators.joins import narrow_to_keys
from playmart.plans import builds, facts, incremental, refresh, star
from playmart.plans.builds import fill_star
from playmart.plans.drills import SimulatedFailure, resume_after_stop
from playmart.plans.loading import append_all_with_ids
from playmart.plans.refresh import load_typed
from playmart.plans.stored import summarise_fact_users
from playmart.plans.stored_sql import MONTHLY_ARTIST_LISTENING
from playmart.schema import (
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Field,
    Table,
)
from playmart.storage import buckets
from playmart.storage.buckets import read_for_grouping
from playmart.storage.scratch import Scratch, materialize
from playmart.streaming.runner import replay
from tests.building import (
    MONDAY,
    collect_multiset,
    make_catalog_df,
    get_final_plan,
    make_log_df,
)

BANDS, SONGS, FACTS = 50, 100, 400


@pytest.fixture
def log(spark):
    """Activity log in which a single user plays each artist four times."""
    return make_log_df(
        spark, *[{"ts": 1000 * n, "artist": f"Band {n % BANDS}"} for n in range(200)]
    )


@pytest.fixture
def catalog(spark):
    songs = [
        {"song_id": f"SO{n}", "artist_name": f"Band {n % BANDS}"} for n in range(SONGS)
    ]
    return make_catalog_df(spark, *songs)


@pytest.fixture
def songs_sent(monkeypatch):
    """Force small partitions and record how many song rows each load replicates to them."""
    songs_by_part = facts._songs_by_part
    row_counts = []

    def songs_by_part_spy(plays_df, song_artists_df):
        songs_df = songs_by_part(plays_df, song_artists_df)
        row_counts.append(songs_df.count())
        return songs_df

    monkeypatch.setattr(facts, "ROWS_PER_PART", 130)
    monkeypatch.setattr(facts, "_songs_by_part", songs_by_part_spy)
    return row_counts


@contextmanager
def rows_moved(spark):
    """Sum stage metrics for the block: rows ``shuffled``, rows ``written`` and peak ``memory``."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        n for job_id in job_ids for n in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )
            metrics.update(memory=stage.peakExecutionMemory())


def test_song_is_replicated_once_per_bucket_regardless_of_partition_count(
    warehouse, log, catalog, songs_sent
):
    load_typed(warehouse, log, catalog)
    rows_per_file = collect_multiset(
        warehouse.table(SONGPLAYS).read().select(input_file_name().alias("path"))
    )
    assert len(rows_per_file) == 4 and rows_per_file.total() == FACTS
    assert songs_sent == [SONGS]


def test_monthly_listening_aggregates_before_shuffle(spark, warehouse, as_if_large):
    december_start_ms = 1_606_780_800_000
    log = make_log_df(
        spark, *[{"ts": december_start_ms + 1000 * n} for n in (-2, -1, 0)]
    )
    fill_star(warehouse, log, make_catalog_df(spark, {}, {"song_id": "SO2"}))
    monthly_df = warehouse.sql(MONTHLY_ARTIST_LISTENING)

    assert collect_multiset(monthly_df) == {
        (2020, 11, "AR1", "Band A", 4, 2, 2001): 1,
        (2020, 12, "AR1", "Band A", 2, 2, 2001): 1,
    }
    assert "hashpartitioning(start_time" not in get_final_plan(monthly_df)


def test_backfill_shuffles_existing_songs_only_if_redelivered(
    spark, warehouse, log, catalog, monkeypatch
):
    original_narrow_to_keys = incremental.narrow_to_keys
    filtered_dfs = []

    def narrow_to_keys_spy(history_df, batch_df, keys):
        filtered_dfs.append(original_narrow_to_keys(history_df, batch_df, keys))
        return filtered_dfs[-1]

    fact_table = facts.append_facts(warehouse, log, catalog)
    monkeypatch.setattr(incremental, "narrow_to_keys", narrow_to_keys_spy)
    incoming_songs = [
        {"song_id": song_id, "artist_name": "Band 0"} for song_id in ("SO0", "late")
    ]
    incremental.backfill_songplays(
        warehouse, log, catalog, make_catalog_df(spark, *incoming_songs), load="b"
    )

    assert collect_multiset(fact_table.read(load="b"), "song_id") == {("late",): 4}
    assert collect_multiset(filtered_dfs[0]) == {("Band 0", "SO0", "AR1"): 1}


def test_rows_for_same_user_and_song_are_colocated_in_one_file(
    warehouse, log, catalog, songs_sent
):
    fact_table = facts.append_facts(warehouse, log, catalog)
    summary_df = summarise_fact_users(read_for_grouping(fact_table))
    assert collect_multiset(
        summary_df, "user_id", "fact_rows", "sessions", "songs"
    ) == {("1", FACTS, 1, SONGS): 1}
    assert (
        len(
            collect_multiset(
                fact_table.read().select("song_id", input_file_name().alias("path"))
            )
        )
        == SONGS
    )


def test_facts_and_rejects_are_deduplicated_when_artist_aliases_span_partitions(
    spark, warehouse, songs_sent
):
    aliases = [f"Band {n}" for n in range(BANDS)]
    variants = [{"ts": 0}, {"ts": 1000}, {"ts": 2000}, {"ts": 3000, "level": None}]
    events = [{"artist": alias, **variant} for alias in aliases for variant in variants]
    events[0]["log_date"] = sunday = MONDAY.replace(day=1)
    catalog = make_catalog_df(spark, *[{"artist_name": alias} for alias in aliases])
    fact_df = facts.append_facts(warehouse, make_log_df(spark, *events), catalog).read(
        hidden=True
    )

    assert collect_multiset(fact_df, "songplay_id") == {(0,): 1, (1,): 1, (2,): 1}
    assert collect_multiset(fact_df, "first_log_date") == {(sunday,): 1, (MONDAY,): 2}
    assert warehouse.table(REJECTED_ROWS).read().count() == 1
    assert songs_sent == [BANDS]


def test_resumed_load_replicates_each_song_once(warehouse, log, catalog, songs_sent):
    def fail_on_users_table(table, folder):
        if table.declared == USERS:
            raise SimulatedFailure(folder)

    warehouse.audits.append(fail_on_users_table)
    with pytest.raises(SimulatedFailure):
        load_typed(warehouse, log, catalog, load="nightly")
    warehouse.audits.clear()
    load_typed(warehouse, log, catalog, load="nightly")

    counts_df = warehouse.row_counts([SONGPLAYS, USERS], "rows")
    assert collect_multiset(counts_df) == {("songplays", FACTS): 1, ("users", 1): 1}
    assert songs_sent == [SONGS]


def test_only_songs_of_skewed_artists_are_replicated_across_partitions(
    spark, warehouse, log, catalog, songs_sent
):
    skewed_plays_df = make_log_df(
        spark, *[{"ts": 1000 * n, "artist": "Band 0"} for n in range(200, 260)]
    )
    fill_star(warehouse, log.union(skewed_plays_df), catalog)

    ids = collect_multiset(warehouse.table(SONGPLAYS).read(), "songplay_id")
    assert ids == {(songplay_id,): 1 for songplay_id in range(FACTS + 120)}
    assert songs_sent == [SONGS + 2 * 3]


def test_key_filter_broadcasts_far_fewer_rows_than_keys(spark, monkeypatch):
    original_broadcast = broadcast
    broadcast_counts = []

    def broadcast_spy(df):
        broadcast_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    filtered_df = narrow_to_keys(spark.range(1_200_000), spark.range(200_000), ["id"])

    assert filtered_df.where("id < 200000").count() == 200_000
    assert filtered_df.where("id >= 200000").count() < 10_000
    assert 0 < sum(broadcast_counts) < 65_000


def test_concurrent_loads_commit_in_order_and_are_resumable(spark, warehouse):
    def fail_on_second_load(table, folder):
        if table.loads():
            raise SimulatedFailure(folder)

    fields = Field("number", "bigint"), Field("id", "bigint")
    table = warehouse.table(
        Table("numbers", fields, generated_id="number", distribute_by="id")
    )
    with Scratch(spark) as scratch:
        loads = scratch.divide(spark.range(60), expr("id div 10"))
        warehouse.audits.append(fail_on_second_load)
        with pytest.raises(SimulatedFailure):
            append_all_with_ids(table, loads)
        assert table.read().count() == 10
        warehouse.audits.clear()
        for _ in range(2):
            append_all_with_ids(table, loads)

    assert table.loads() == list("012345")
    assert warehouse.free() == [] and warehouse.retired_folders() == []
    assert collect_multiset(table.read()) == {
        (number, number): 1 for number in range(60)
    }


def test_valid_and_invalid_rows_are_split_without_sorting(spark):
    with Scratch(spark) as scratch:
        valid_df, invalid_df = scratch.split(spark.range(100), col("id") % 10 == 0)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        plan = executions.last().physicalPlanDescription()

        assert "WriteFiles" in plan and "Sort" not in plan
        assert (valid_df.count(), invalid_df.count()) == (90, 10)


def test_micro_batches_are_built_in_bounded_partitions(spark, log, catalog, songs_sent):
    def process_batch(warehouse, batch_df, *, load):
        incremental.add_songplays(warehouse, batch_df, catalog, load=load)

    next_batch_df = log.withColumn("ts", col("ts") + 150_000)
    fact_df = replay(spark, [log, next_batch_df], process_batch).table(SONGPLAYS).read()

    assert collect_multiset(fact_df, "songplay_id") == {
        (songplay_id,): 1 for songplay_id in range(700)
    }
    assert (
        max(collect_multiset(fact_df.select(input_file_name().alias("path"))).values())
        < 200
    )
    assert songs_sent[0] == SONGS


def test_user_summary_shuffles_only_the_skewed_bucket(spark, warehouse):
    fact_table = warehouse.table(SONGPLAYS)
    columns = dict.fromkeys(SONGPLAYS.columns, lit("1")) | {
        "songplay_id": col("id"),
        "start_time": timestamp_seconds("id"),
        "user_id": when(col("id") < 4000, col("id") % 40).otherwise(0),
        "song_id": when(col("id") < 4000, col("id")).otherwise(0),
    }
    fact_table.append(spark.range(40_000).withColumns(columns))
    with rows_moved(spark) as metrics:
        summary = collect_multiset(
            buckets.aggregate_buckets(
                fact_table, summarise_fact_users, harmless_bytes=0
            )
        )
    with rows_moved(spark) as full_shuffle_metrics:
        expected = collect_multiset(
            summarise_fact_users(read_for_grouping(fact_table, harmless_bytes=0))
        )

    assert summary == expected and len(summary) == 40
    assert 100 < metrics["shuffled"] < 2000 < 4000 < full_shuffle_metrics["shuffled"]


def test_played_artist_names_are_shuffled_once_unless_salted(spark, monkeypatch):
    df = spark.range(4000).selectExpr(
        "int(id % 4) AS part", "string(id div 4) AS artist"
    )
    song_artists_df = spark.range(30).selectExpr(
        "string(id % 10) AS artist", "id AS song_id"
    )
    plays_df = df.repartitionById(4, "part").cache()
    columns = ("part", "artist", "song_id")
    plays_df.count()
    with rows_moved(spark) as metrics:
        unsalted = collect_multiset(
            facts._songs_by_part(plays_df, song_artists_df), *columns
        )
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 5, raising=False)
    salted = collect_multiset(facts._songs_by_part(plays_df, song_artists_df), *columns)
    plays_df.unpersist()

    assert (
        unsalted
        == salted
        == {(part, str(n % 10), n): 1 for part in range(4) for n in range(30)}
    )
    assert 4000 <= metrics["shuffled"] < 4200


def test_resumed_load_writes_file_based_log_once(spark, catalog, tmp_path):
    make_log_df(spark, {}, *[{"page": "Home"}] * 999).write.parquet(
        f"{tmp_path}/activity_log.parquet"
    )
    catalog.write.parquet(f"{tmp_path}/song_catalog.parquet")
    with rows_moved(spark) as metrics:
        report_df = resume_after_stop(spark, str(tmp_path))

    assert ("staging_events", 1000, 1, 1000) in collect_multiset(report_df)
    assert 1000 < metrics["written"] < 2000


@pytest.mark.parametrize(
    ("names", "condition", "most_rows", "writes"),
    [
        ("ab", "true", 200, 1),
        ("aa", "true", 200, 2),
        ("ab", "ts > 0", 200, 2),
        ("a", "true", 9, 2),
    ],
)
def test_log_files_are_copied_only_if_ids_cannot_be_assigned_in_place(
    spark,
    warehouse,
    log,
    catalog,
    tmp_path,
    monkeypatch,
    names,
    condition,
    most_rows,
    writes,
):
    for index, name in enumerate(names):
        (folder := tmp_path / f"log/{index}").mkdir(parents=True)
        pq.write_table(log.toArrow(), folder / f"{name}.parquet")
    source_df = spark.read.parquet(f"{tmp_path}/log", recursiveFileLookup=True).where(
        condition
    )
    monkeypatch.setattr(refresh, "DENSE_FILE_ROWS", most_rows)
    monkeypatch.setattr(refresh, "fill_star", lambda *args, **kwargs: None)
    with rows_moved(spark) as metrics:
        load_typed(warehouse, source_df, catalog, from_files=True)

    staged_df = warehouse.table(STAGING_EVENTS).read()
    expected = collect_multiset(source_df, "ts", "artist")
    assert collect_multiset(staged_df, "ts", "artist") == expected
    assert collect_multiset(staged_df, "event_id") == {
        (event_id,): 1 for event_id in range(expected.total())
    }
    assert metrics["written"] == writes * expected.total() + SONGS


def test_artist_alias_detection_shuffles_catalog_once(spark, warehouse, as_if_large):
    songs = [{"song_id": f"SO{n}", "artist_name": "Unplayed"} for n in range(3000)]
    with rows_moved(spark) as metrics:
        fact_table = facts.append_facts(
            warehouse, make_log_df(spark, {}), make_catalog_df(spark, *songs, {}, {})
        )

    assert collect_multiset(fact_table.read(), "song_id") == {("SO1",): 1}
    # One shuffle by song, and one by artist name for the join with plays.
    assert len(songs) < metrics["shuffled"] < 2.1 * len(songs)


def create_wide_facts_df(spark, num_rows):
    """Build a single partition of fact rows, about 500 bytes each, with distinct song IDs."""
    columns = dict.fromkeys(SONGPLAYS.data_columns, lit("x" * 40)) | {
        "start_time": timestamp_seconds(col("id") % 100),
        "song_id": col("id").cast("string"),
        "location": when(col("id") % 2 == 0, ""),
        "user_agent": lit("x" * 255),
        "part": lit(0),
    }
    return materialize(
        spark.range(num_rows).withColumns(columns).drop("id")
    ).repartition(1)


def test_anti_join_with_existing_rows_does_not_buffer_batch_twice(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    batch_df = create_wide_facts_df(spark, 400_000)
    existing_df = create_wide_facts_df(spark, 10)
    with rows_moved(spark) as metrics:
        new_df = materialize(facts._not_among(batch_df, existing_df))

    assert new_df.count() == 399_990
    assert 200e6 < metrics["memory"] < 400e6


def test_anti_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: length("level"))
    new_df = facts._not_among(
        create_wide_facts_df(spark, 6), create_wide_facts_df(spark, 4).replace("", None)
    )
    assert collect_multiset(new_df, "song_id") == {(song_id,): 1 for song_id in "0245"}


@pytest.mark.parametrize(("slice_bytes", "is_shuffled"), [(2**12, False), (1, True)])
def test_large_bucket_aggregation_is_split_across_tasks(
    spark, warehouse, as_if_large, monkeypatch, slice_bytes, is_shuffled
):
    fact_table = warehouse.table(SONGPLAYS)
    columns = dict.fromkeys(SONGPLAYS.columns, lit("1")) | {
        "songplay_id": col("id"),
        "start_time": timestamp_seconds(lit(0)),
        "user_id": col("id") % 800,
        "song_id": xxhash64(col("id") % 2400),
    }
    fact_table.append(spark.range(4000).withColumns(columns))
    monkeypatch.setattr(buckets, "SLICE_BYTES", slice_bytes, raising=False)
    with rows_moved(spark) as metrics:
        summary_df = materialize(
            buckets.aggregate_buckets(fact_table, summarise_fact_users)
        )

    expected = {(str(user_id), 5, 1, 3): 1 for user_id in range(800)}
    assert (
        collect_multiset(summary_df, "user_id", "fact_rows", "sessions", "songs")
        == expected
    )
    assert (
        max(
            collect_multiset(
                summary_df.select(input_file_name().alias("path"))
            ).values()
        )
        < 150
    )
    assert (metrics["shuffled"] > 800) == is_shuffled


def test_plays_without_catalog_match_are_not_shuffled(spark, warehouse):
    unmatched_plays = [{"ts": 1000 * n, "artist": "Unknown"} for n in range(2000)]
    with rows_moved(spark) as metrics:
        fact_table = facts.append_facts(
            warehouse,
            make_log_df(spark, {}, *unmatched_plays),
            make_catalog_df(spark, {}),
        )

    assert collect_multiset(fact_table.read(), "songplay_id", "song_id") == {
        (0, "SO1"): 1
    }
    assert 0 < metrics["shuffled"] < 200


def test_catalog_is_staged_into_buckets_without_shuffle(spark, warehouse, monkeypatch):
    songs = [{"song_id": f"SO{n}", "artist_id": f"AR{n % BANDS}"} for n in range(2000)]
    monkeypatch.setattr(refresh, "fill_star", lambda *args, **kwargs: None)
    with rows_moved(spark) as metrics:
        load_typed(warehouse, make_log_df(spark, {}), make_catalog_df(spark, *songs))

    artist_counts_df = (
        warehouse.table(STAGING_SONGS).read().groupBy("artist_id").count()
    )
    assert collect_multiset(artist_counts_df) == {
        (f"AR{n}", 40): 1 for n in range(BANDS)
    }
    assert "Exchange" not in get_final_plan(artist_counts_df)
    assert metrics["shuffled"] < 100


def test_time_dimension_does_not_shuffle_individual_timestamps(
    spark, warehouse, monkeypatch
):
    timestamps = [
        *range(-2_000_000, 2_000_000, 1300),
        0,
        1,
        2**62,
        2**62 + 1000,
        -(2**62),
        None,
    ]
    log = make_log_df(spark, *[{"ts": ts} for ts in timestamps])
    monkeypatch.setattr(builds, "append_facts", lambda *args, **kwargs: None)
    with rows_moved(spark) as metrics:
        fill_star(warehouse, log, make_catalog_df(spark, {}))

    time_df = warehouse.table(TIME).read()
    assert collect_multiset(time_df) == collect_multiset(
        star.build_time_rows(log).where("start_time IS NOT NULL")
    )
    assert collect_multiset(warehouse.table(REJECTED_ROWS).read(), "table_name") == {
        ("time",): 4
    }
    times_per_file = sorted(
        pq.read_table(path)["start_time"].to_pylist() for path in time_df.inputFiles()
    )
    start_times = [
        start_time for file_times in times_per_file for start_time in file_times
    ]
    assert len(times_per_file) > 1 and start_times == sorted(start_times)
    assert 0 < metrics["shuffled"] < len(timestamps) / 5


def test_micro_batch_deduplication_sorts_only_candidate_duplicates(
    spark, log, catalog, songs_sent, monkeypatch
):
    anti_join, candidate_counts = facts._not_among, []

    def anti_join_spy(candidates_df, existing_df):
        candidate_counts.append(candidates_df.count())
        return anti_join(candidates_df, existing_df)

    def process_batch(warehouse, batch_df, *, load):
        incremental.add_songplays(warehouse, batch_df, catalog, load=load)

    monkeypatch.setattr(facts, "_not_among", anti_join_spy)
    next_batch_df = log.withColumn("ts", col("ts") + 200_000).union(
        log.where("ts < 5000")
    )
    other_artist_df = make_log_df(spark, {"ts": 0, "artist": "Band 7"})
    fact_df = (
        replay(spark, [log, next_batch_df.union(other_artist_df)], process_batch)
        .table(SONGPLAYS)
        .read()
    )

    assert collect_multiset(fact_df, "songplay_id") == {
        (songplay_id,): 1 for songplay_id in range(2 * FACTS + 2)
    }
    assert len(collect_multiset(fact_df, *SONGPLAYS.data_columns)) == 2 * FACTS + 2
    assert sum(candidate_counts) == 12
    # The six artists with a fifth play are also hot keys, so their songs go to up to three partitions.
    assert songs_sent == [SONGS, SONGS + 22]
