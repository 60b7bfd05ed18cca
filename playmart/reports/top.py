"""The warehouse's two standard reports: top users and top songs by fact row count.

Dimensions are not deduplicated, so duplicate keys fan out the counts. Facts are pre-aggregated by
key before any join. When running directly on the inputs, the fact table is never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playmart.jobs import job
from playmart.operators import rules
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.operators.ranking import top_n
from playmart.plans import star
from playmart.reports import top_sql
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, USERS
from playmart.sources import datasets
from playmart.storage.buckets import read_for_grouping
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

REPORT_SIZE = 10


def join_users(fact_counts: DataFrame, users: DataFrame) -> DataFrame:
    """Join user rows to fact counts on ``user_id``, which the fact table stores as a string."""
    user_names = users.select(col("user_id").cast("string"), "first_name", "last_name")
    return skew_join(user_names, fact_counts, "user_id").withColumn(
        "user_id", col("user_id").cast("bigint")
    )


def count_songplays_per_user(fact_counts: DataFrame, users: DataFrame) -> DataFrame:
    """Count joined fact rows per user and name, given the ``facts`` count per ``user_id``."""
    grouped = join_users(fact_counts, users).groupBy(
        "user_id", "first_name", "last_name"
    )
    return grouped.agg(F.sum("facts").alias("count_songplays"))


def rank_users(
    fact_counts: DataFrame, users: DataFrame, limit: int | None = REPORT_SIZE
) -> DataFrame:
    """Return the top user and name combinations by joined fact row count."""
    return top_n(count_songplays_per_user(fact_counts, users), "count_songplays", limit)


def _count_rows_per_artist_name(artists: DataFrame) -> DataFrame:
    return artists.groupBy("artist_id", col("name").alias("artist_name")).count()


def join_songs_and_artists(
    fact_counts: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join song rows to fact counts and compute the fan-out from each song's ``artist_id``.

    ``joined_rows`` is the song row's total row count after the artist join, and ``most_per_name``
    is the count for the artist's most frequent name.
    """
    artist_fanout = (
        _count_rows_per_artist_name(artists)
        .groupBy("artist_id")
        .agg(F.sum("count").alias("artist_rows"), F.max("count").alias("name_rows"))
    )
    song_counts = skew_join(
        songs.select("song_id", "title", "year", "artist_id"), fact_counts, "song_id"
    )
    return skew_join(song_counts, artist_fanout, "artist_id").select(
        *song_counts.columns,
        (col("facts") * col("artist_rows")).alias("joined_rows"),
        (col("facts") * col("name_rows")).alias("most_per_name"),
    )


def rank_songs(
    fact_counts: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    limit: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top (title, artist name, year) groups by joined fact row count.

    An artist id with many songs and many names would produce their Cartesian product. To limit
    this, first compute lower and upper bounds on the highest per-name count for each (title, year).
    Candidates whose upper bound cannot reach the ``limit``-th highest lower bound are pruned
    before joining artist names, which does not change the result.
    """
    release_keys = ["title", "year"]
    song_counts = materialize(join_songs_and_artists(fact_counts, songs, artists))
    candidates = song_counts.groupBy(*release_keys).agg(
        F.max("most_per_name").alias("at_least"),
        F.sum("most_per_name").alias("at_most"),
    )
    top_by_lower_bound = top_n(candidates, "at_least", limit).collect()
    if top_by_lower_bound and len(top_by_lower_bound) == limit:
        cutoff = top_by_lower_bound[-1]
        upper_bound = col("at_most")
        passes_tiebreak = (upper_bound == cutoff.at_least) & (
            col("title") <= cutoff.title
        )
        candidates = candidates.where((upper_bound > cutoff.at_least) | passes_tiebreak)
        song_counts = skew_join(song_counts, candidates, release_keys, "semi")

    counts_per_artist = song_counts.groupBy(*release_keys, "artist_id").agg(
        F.sum("facts").alias("facts")
    )
    totals = (
        skew_join(counts_per_artist, _count_rows_per_artist_name(artists), "artist_id")
        .groupBy("title", "artist_name", "year")
        .agg(F.sum(col("facts") * col("count")).alias("count_songplays"))
    )
    return top_n(totals, "count_songplays", limit)


def build_user_report_inputs(
    log: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build per-user fact counts and the user dimension from the log and catalog."""
    fact_counts = star.SongplayJoin.of(log, catalog).accepted().counts("user_id")
    return fact_counts, rules.accepted(star.build_user_rows(log), USERS)


def build_song_report_inputs(
    log: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build per-song fact counts and the song and artist dimensions from the log and catalog."""
    return (
        star.SongplayJoin.of(log, catalog).accepted().counts("song_id"),
        rules.accepted(star.build_song_rows(catalog), SONGS),
        rules.accepted(star.artist_rows(catalog), ARTISTS),
    )


def _count_stored_facts(warehouse: Warehouse, key: str) -> DataFrame:
    songplays = read_for_grouping(warehouse.table(SONGPLAYS))
    return songplays.groupBy(key).agg(count("*").alias("facts"))


def stored_top_users(warehouse: Warehouse, limit: int = REPORT_SIZE) -> DataFrame:
    """Build the top-users report from the stored ``songplays`` and ``users``."""
    users = broadcast_if_small(warehouse.table(USERS).read())
    return rank_users(_count_stored_facts(warehouse, "user_id"), users, limit)


def stored_top_songs(warehouse: Warehouse, limit: int = REPORT_SIZE) -> DataFrame:
    """Build the top-songs report from the stored ``songplays``, ``songs`` and ``artists``."""
    songs = warehouse.table(SONGS).read()
    artists = warehouse.table(ARTISTS).read()
    return rank_songs(_count_stored_facts(warehouse, "song_id"), songs, artists, limit)


@job(top_sql.TOP_USERS)
def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten users with the most songplay rows in the star schema."""
    return rank_users(
        *build_user_report_inputs(*datasets.log_and_catalog(spark, data_dir))
    )


@job(top_sql.TOP_SONGS)
def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten songs with the most songplay rows in the star schema."""
    return rank_songs(
        *build_song_report_inputs(*datasets.log_and_catalog(spark, data_dir))
    )
