"""Test that estimates stay within their stated error bounds of the exact results."""

import bisect
import unicodedata

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, pmod, when, xxhash64

from playmart.quality.profile import staging_statistics
from playmart.reports.artists import suggest_artist_names
from tests.building import MONDAY_MS, collect_multiset, make_catalog_df, make_log_df
from tests.comparing import edit_distance, query_duckdb


@pytest.fixture(scope="module")
def log(spark):
    """Build a synthetic log with enough distinct users and songs to put every sketch in estimation mode."""

    def uniform(seed, size):
        return pmod(xxhash64("id", lit(seed)), lit(size))

    def long_tailed(seed, size):
        return floor(F.pow(lit(size), uniform(seed, 10**6) / 10**6))

    song = long_tailed(1, 10**6)
    return spark.range(200_000, numPartitions=6).select(
        when(uniform(2, 10) > 0, "NextSong").alias("page"),
        when(song != 2, (song % 300).cast("string")).alias("artist"),
        when(song != 3, concat(lit('","'), song.cast("string"))).alias("song"),
        when(uniform(3, 20) > 0, uniform(4, 80_000)).alias("user_id"),
        when(uniform(5, 5) == 0, "paid").alias("level"),
        uniform(6, 50_000).alias("session_id"),
        (uniform(7, 4 * 10**9) + MONDAY_MS).alias("ts"),
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    sources = {"staging_events": "activity_log", "staging_songs": "song_catalog"}
    exact_counts = {
        table: query_duckdb(
            f"SELECT count(DISTINCT COLUMNS(*)) FROM {source}", data_dir
        )
        for table, source in sources.items()
    }
    for row in staging_statistics(spark, data_dir).collect():
        expected = exact_counts[row.table_name][row.column_name][0].as_py()
        assert row.distinct_estimate == pytest.approx(expected, rel=0.2, abs=2)


def test_name_suggestions_match_brute_force(spark):
    catalog_names = ["The Band", "THE BAND", "The Bend", "Caf\u00e9", "X", " "]
    catalog_names += ["\U0001f3b5 Duo", "y" * 300]
    log_names = [
        "The Band",
        " the  band ",
        "The Bond",
        "he Bend",
        "Cafe\u0301",
        "Cafe",
        "Z",
        "",
        "  ",
    ]
    log_names += ["\U0001f3b6 duo", "Teh Band", "The\tBand", "y" * 301, "y" * 302]

    def normalize(name):
        return " ".join(
            filter(None, unicodedata.normalize("NFC", name).lower().split(" "))
        )

    expected = {}
    for artist in set(log_names) - set(catalog_names):
        candidates = [
            (edit_distance(normalize(artist), normalize(n)), n)
            for n in catalog_names
            if normalize(n)
        ]
        distance, name = min(candidates)
        match = (
            (name, distance) if normalize(artist) and distance <= 1 else (None, None)
        )
        expected[(artist, 2, *match)] = 1

    log = make_log_df(spark, *[{"artist": name} for name in [*log_names, None] * 2])
    catalog = make_catalog_df(
        spark, *[{"artist_name": name} for name in [*catalog_names, None]]
    )
    assert collect_multiset(suggest_artist_names(log, catalog)) == expected
