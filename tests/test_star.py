"""Tests for the star schema and its two reports against hand-computed results."""

import datetime as dt
import itertools
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from playmart.plans import star
from playmart.plans.builds import fill_star
from playmart.plans.deliveries import load_deliveries_strictly
from playmart.plans.loading import LoadRefused, validate_and_append
from playmart.reports import top
from playmart.schema import (
    ARTISTS,
    REJECTED_ROWS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.storage.warehouse import Warehouse
from tests.building import (
    MONDAY,
    MONDAY_MS,
    collect_multiset,
    make_catalog_df,
    make_df,
    make_log_df,
)


@pytest.fixture(scope="module")
def log(spark):
    return make_log_df(
        spark,
        {"ts": 1_546_214_400_100},
        {"ts": 1_546_214_400_900},
        {"ts": 1_609_675_200_000, "level": "paid", "artist": "Solo B"},
        {"ts": 1_541_106_106_796, "user_id": 2, "artist": "band a"},
        {"ts": 1_541_106_406_000, "user_id": 2, "song": "Not in the catalog"},
        {"ts": 1_541_106_500_000, "user_id": None, "page": "Home"},
        {"ts": 1_541_106_600_000, "user_id": 3, "level": "paid", "artist": None},
        {"ts": 1_541_106_700_000, "user_id": 2, "artist": "Band A feat. C"},
    )


@pytest.fixture(scope="module")
def catalog(spark):
    band = {"artist_latitude": "59.5", "artist_longitude": "10.49"}
    solo = {"artist_id": "AR2", "artist_name": "Solo B", "artist_longitude": "-70.6"}
    return make_catalog_df(
        spark,
        band,
        band,
        {**band, "song_id": "SO2", "title": "Beta"},
        {**solo, "song_id": "SO3", "title": "Gamma", "artist_latitude": "-33.5"},
        {**solo, "song_id": "SO4", "title": "Delta", "artist_latitude": "-33.6"},
        {"song_id": "SO5", "title": "Echo", "artist_name": "Band A feat. C"},
    )


@pytest.fixture(scope="module")
def filled(spark, log, catalog):
    warehouse = Warehouse.temporary(spark)
    fill_star(warehouse, log, catalog, strict=True)
    return warehouse


def test_play_joins_to_every_song_with_matching_artist_name(filled):
    fact_df = filled.table(SONGPLAYS).read()
    songs_by_user = {"1": ["SO1", "SO2", "SO3", "SO4"], "2": ["SO1", "SO2", "SO5"]}
    assert collect_multiset(fact_df, "user_id", "song_id") == {
        (u, song): 1 for u in songs_by_user for song in songs_by_user[u]
    }
    assert collect_multiset(fact_df, "songplay_id") == {
        (songplay_id,): 1 for songplay_id in range(7)
    }


def test_dimensions_keep_every_variant(filled):
    users = collect_multiset(filled.table(USERS).read(), "user_id", "level")
    assert users == {(1, "free"): 1, (1, "paid"): 1, (2, "free"): 1, (3, "paid"): 1}
    assert filled.table(SONGS).read().count() == 5
    assert collect_multiset(
        filled.table(ARTISTS).read(), "name", "latitude", "longitude"
    ) == {
        ("Band A", Decimal(60), Decimal(10)): 1,
        ("Band A feat. C", None, None): 1,
        ("Solo B", Decimal(-34), Decimal(-71)): 2,
    }


def test_week_is_iso_and_weekday_defaults_to_week_number(filled, log):
    time_rows = {row[0]: row[1:] for row in filled.table(TIME).read().collect()}
    monday = dt.datetime(2018, 12, 31)
    sunday = dt.datetime(2021, 1, 3, 12)
    assert len(time_rows) == 6
    assert (time_rows[monday], time_rows[sunday]) == (
        (0, 31, 1, 12, 2018, 1),
        (12, 3, 53, 1, 2021, 53),
    )

    weekdays = {
        row.start_time: row.weekday
        for row in star.build_time_rows(log, real_weekday=True).collect()
    }
    assert (weekdays[monday], weekdays[sunday]) == (1, 0)


def test_reports_on_stored_star_schema_count_joined_rows(filled):
    users = top.stored_top_users(filled).collect()
    assert [(row.user_id, row.count_songplays) for row in users] == [(1, 8), (2, 3)]
    songs = top.stored_top_songs(filled).collect()
    assert [(row.title, row.count_songplays) for row in songs] == [
        *[(title, 2) for title in ("Alpha", "Alpha", "Beta", "Beta", "Delta", "Gamma")],
        *[("Echo", 1)] * 2,
    ]


def test_sql_joins_numeric_and_string_user_ids_without_explicit_cast(filled):
    query = "SELECT user_id, count(*) FROM users JOIN songplays USING (user_id) GROUP BY user_id"
    assert sorted(filled.sql(query).collect()) == [(1, 8), (2, 3)]


def test_rank_users_breaks_ties_by_lowest_id(spark):
    counts_df = make_df(
        spark, "user_id string, facts bigint", [(str(n), 5) for n in range(1, 12)]
    )
    users_df = star.build_user_rows(
        make_log_df(spark, *[{"user_id": n} for n in range(1, 12)])
    )
    assert [
        row.user_id for row in top.rank_users(counts_df, users_df).collect()
    ] == list(range(1, 11))


@pytest.mark.parametrize("most_facts", [1, 9])
def test_top_songs_match_brute_force_join(spark, most_facts):
    rng = random.Random(most_facts)
    artist_ids = ["hot"] * 4 + list("abcdefgh")
    songs = [
        (n, f"T{rng.randrange(60)}", rng.randrange(2), rng.choice(artist_ids))
        for n in range(150)
    ]
    artists = [
        (rng.choice(artist_ids), rng.choice([None, *"pqrstuvwxyz"])) for _ in range(60)
    ]
    fact_counts = {song[0]: rng.randint(1, most_facts) for song in songs}

    totals = Counter()
    for (song_id, title, year, song_artist_id), (artist_id, name) in itertools.product(
        songs, artists
    ):
        totals[title, name, year] += fact_counts[song_id] * (
            song_artist_id == artist_id
        )
    top_keys = sorted(
        totals, key=lambda key: (-totals[key], key[0], key[1] or "~", key[2])
    )[:10]

    report_df = top.rank_songs(
        make_df(spark, "song_id int, facts bigint", fact_counts.items()),
        make_df(spark, "song_id int, title string, year int, artist_id string", songs),
        make_df(spark, "artist_id string, name string", artists),
    )
    assert report_df.collect() == [(*key, totals[key]) for key in top_keys]


def test_songplays_are_deduplicated_per_second_across_artist_aliases(spark):
    log_df = make_log_df(spark, {"ts": -999}, {"ts": 999, "artist": "Alias"})
    songplay_join = star.SongplayJoin.of(
        log_df, make_catalog_df(spark, {}, {"artist_name": "Alias"})
    )
    assert collect_multiset(songplay_join.rows(), "start_time", "song_id") == {
        (dt.datetime(1970, 1, 1), "SO1"): 1
    }
    assert collect_multiset(songplay_join.counts("song_id")) == {("SO1", 1): 1}


def test_rejected_rows_store_full_record_and_all_violations(spark, warehouse):
    catalog = make_catalog_df(
        spark, {}, {"artist_id": "a" * 51, "artist_latitude": "north"}
    )
    assert (
        validate_and_append(warehouse, ARTISTS, star.artist_rows(catalog))
        .read()
        .count()
        == 1
    )

    (rejected,) = warehouse.table(REJECTED_ROWS).read().collect()
    assert rejected.violations == [("artist_id", "max_length"), ("latitude", "number")]
    record = json.loads(rejected.record)
    assert (record["artist_id"], record["latitude"]) == ("a" * 51, "north")


@pytest.mark.parametrize(
    ("play", "song", "culprit", "committed"),
    [
        ({"location": "x" * 101}, {}, "songplays.location", 0),
        ({"user_id": None, "artist": "Unknown"}, {}, "users.user_id", 1),
        ({"location": "\u00e9" * 100}, {"title": None}, "songs.title", 2),
        ({}, {"artist_latitude": "north"}, "artists.latitude", 3),
    ],
)
def test_strict_load_stops_at_first_table_failing_validation(
    spark, warehouse, play, song, culprit, committed
):
    with pytest.raises(LoadRefused, match=culprit):
        fill_star(
            warehouse,
            make_log_df(spark, {}, play),
            make_catalog_df(spark, {}, song),
            strict=True,
        )
    loaded_tables = [
        table for table in STAR_TABLES if not warehouse.table(table).read().isEmpty()
    ]
    assert loaded_tables == list(STAR_TABLES[:committed])


def test_strict_deliveries_commit_only_successfully_loaded_tables(spark, warehouse):
    days = [MONDAY + dt.timedelta(offset) for offset in range(3)]
    log_df = make_log_df(
        spark,
        {"log_date": days[0]},
        {"log_date": days[1], "first_name": "x" * 51},
        {"log_date": days[2], "ts": MONDAY_MS + 5000},
        {"log_date": days[2], "level": None},
    )
    load_results_df = load_deliveries_strictly(
        warehouse, log_df, make_catalog_df(spark, {})
    )

    row_counts_df = warehouse.row_counts([SONGPLAYS, USERS, TIME], "rows")
    assert dict(row_counts_df.collect()) == {"songplays": 2, "users": 1, "time": 1}
    failures = load_results_df.where("status = 'failed'").orderBy("log_date").collect()
    assert [(row.table_name, row.violations) for row in failures] == [
        ("users", [("first_name", "max_length")]),
        ("songplays", [("level", "not_null")]),
    ]
