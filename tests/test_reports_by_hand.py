"""Report tests on small synthetic inputs, with results hand-computed from each definition."""

import datetime as dt

import pytest

from playmart.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS
from playmart.jobs import all_jobs
from playmart.reports.listeners import find_shared_accounts
from tests.building import MONDAY, MONDAY_MS, make_catalog_df, make_log_df

WEEK_MS = 7 * DAY_MS


def at(offset_ms, **overrides):
    return {"ts": MONDAY_MS + offset_ms, **overrides}


def day(offset_days):
    return MONDAY + dt.timedelta(offset_days)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on log events and collects its rows in output order."""

    def run_job(job_name, *events, catalog=({},)):
        make_log_df(spark, *events).write.parquet(
            str(tmp_path / "activity_log.parquet")
        )
        make_catalog_df(spark, *catalog).write.parquet(
            str(tmp_path / "song_catalog.parquet")
        )
        return [
            tuple(row)
            for row in all_jobs()[job_name].run(spark, str(tmp_path)).collect()
        ]

    return run_job


def generate_user_plays(play_counts):
    return [
        at(n * SECOND_MS, user_id=user)
        for user, plays in play_counts.items()
        for n in range(plays)
    ]


def test_full_ranking_is_sorted_by_count_descending(report, as_if_large):
    actual = report("order_desc", *generate_user_plays({1: 1, 2: 4, 3: 2, 4: 3, 5: 2}))
    assert [(row[0], row[-1]) for row in actual] == [
        (2, 4),
        (4, 3),
        (3, 2),
        (5, 2),
        (1, 1),
    ]


def test_listeners_are_sorted_by_plays_descending_and_ties_share_rank(
    report, as_if_large
):
    actual = report(
        "listener_ranking", *generate_user_plays({1: 1, 2: 5, 3: 2, 4: 2}), at(999)
    )
    assert [row[1:] for row in actual] == [
        (5, 1, 0.5),
        (2, 2, 0.9),
        (2, 2, 0.9),
        (1, 4, 1.0),
    ]


@pytest.mark.parametrize(
    "first_session",
    [
        [at(0), at(5 * SECOND_MS, page="Logout")],
        [at(0), at(5 * SECOND_MS, song="Next")],
        [at(0)],
    ],
    ids=["logout", "skip", "abandoned"],
)
def test_sequential_sessions_are_not_flagged_as_account_sharing(spark, first_session):
    second_session = [at(n * MINUTE_MS, session_id=11) for n in (1, 4, 7)]
    log_df = make_log_df(spark, *first_session, *second_session)
    assert find_shared_accounts(log_df, min_minutes=1, min_fraction=0).collect() == []


def test_interleaved_sessions_are_flagged_as_account_sharing(report):
    # One session runs from minute 0 to 57, the other from minute 1 to 58.
    plays = [
        at((3 * n + offset) * MINUTE_MS, session_id=offset)
        for n in range(20)
        for offset in (0, 1)
    ]
    assert report("shared_accounts", *plays) == [(1, 58, 56, 56 / 58)]


def test_cohort_retention_counts_user_returning_after_inactive_week(report):
    actual = report(
        "cohort_retention", at(0), at(WEEK_MS - 1, user_id=2), at(2 * WEEK_MS)
    )
    assert sorted(actual) == [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 2, 1, 2, 0.5)]


def test_funnel_counts_steps_only_in_strict_time_order(report):
    converted = [
        at(0),
        at(10, page="Plans"),
        at(30, page="Upgrade"),
        at(70, level="paid"),
    ]
    out_of_order = [
        at(0),
        at(0, page="Plans"),
        at(5, page="Upgrade"),
        at(15, page="Plans"),
    ]
    actual = report(
        "upgrade_funnel", *converted, *[{**row, "user_id": 2} for row in out_of_order]
    )
    assert actual == [
        (1, 2, None, None),
        (2, 2, 1.0, 12.5),
        (3, 1, 0.5, 20.0),
        (4, 1, 1.0, 40.0),
    ]


def test_longest_streak_ties_break_by_earliest_start(report):
    actual = report("listening_streaks", *[at(n * DAY_MS) for n in (0, 2, 3, 3, 5, 6)])
    assert actual == [(1, 3, 2, day(2), day(3))]


def test_weekly_active_users_use_seven_day_rolling_window(report):
    actual = report(
        "active_users_rolling", at(0), *[at(n * DAY_MS, user_id=2) for n in (6, 7, 28)]
    )
    assert sorted(actual) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 1, 2, 0),
        (day(28), 1, 1, 1, 0),
    ]


def test_previous_chart_rank_uses_only_preceding_week(report):
    weeks = ["AAB", "BC", "", "A"]
    plays = [
        at(n * WEEK_MS, artist=name) for n, names in enumerate(weeks) for name in names
    ]
    assert sorted(report("weekly_artist_chart", *plays)) == [
        (day(0), 1, "A", 2, 1, None),
        (day(0), 2, "B", 1, 1, None),
        (day(7), 1, "B", 1, 1, 2),
        (day(7), 2, "C", 1, 1, None),
        (day(21), 1, "A", 1, 1, None),
    ]


def test_returning_listener_requires_plays_on_two_distinct_days(report):
    other_plays = [at(0, user_id=2, gender="M", level="paid"), at(0, user_id=None)]
    actual = report(
        "artist_audience", at(0, gender="F"), at(0), at(DAY_MS), *other_plays
    )
    assert actual == [("Band A", 4, 2, 1, 1, 1, 2, 0.25, 0.75)]


def test_listening_profile_sums_only_valid_lengths(report):
    plays = [at(0, length="100", artist="B"), at(DAY_MS, length="201", artist="A")]
    actual = report("user_listening_profile", *plays, at(0, length="3:45", artist=None))
    assert actual == [(1, 3, 1, 2, 2, 301.0, 150.5, "A")]


def test_top_songs_per_location_rank_by_listeners_before_plays(report):
    song_user_pairs = [("A", 1), ("A", 1), ("A", 1), ("B", 1), ("B", 2)]
    plays = [
        at(0, location="Town", song=song, user_id=user)
        for song, user in song_user_pairs
    ]
    actual = report("top_songs_per_location", *plays, at(0))
    assert sorted(actual) == [
        ("Town", 1, "Band A", "B", 2, 2),
        ("Town", 2, "Band A", "A", 1, 3),
    ]


def test_release_decade_uses_earliest_known_year(report):
    songs = [{"year": year} for year in (0, 1999, 2001)]
    actual = report(
        "plays_by_release_decade", at(0), at(0, song="Other"), catalog=songs
    )
    assert set(actual) == {(day(-1), 1990, 1, 1, 0.5), (day(-1), None, 1, 1, 0.5)}


def test_song_counts_as_played_if_any_catalog_record_matches(report):
    songs = [{}, {"title": "Renamed"}, {"song_id": "SO2", "title": "alpha"}]
    assert report("unplayed_songs", at(0), catalog=songs) == [("SO2", "alpha", True)]


def test_missing_songs_distinguish_unknown_title_from_unknown_artist(report):
    actual = report(
        "missing_catalog_songs", at(0), at(0, song=""), at(0, artist="band a")
    )
    assert sorted(row[:4] for row in actual) == [
        ("Band A", "", "unknown_title", 1),
        ("band a", "Alpha", "unknown_artist", 1),
    ]
