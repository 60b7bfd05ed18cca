"""Song reports: popularity by location and release decade, and catalog coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    size,
    trunc,
    when,
)

from playmart.functions.clock import utc_date, to_epoch_seconds
from playmart.functions.events import SONG_KEY_COLUMNS, plays
from playmart.jobs import job
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_n, top_n_per_group
from playmart.plans.star import rename_catalog_join_keys
from playmart.reports import songs_sql
from playmart.sources import datasets


def _flag_distinct_keys(df: DataFrame, flag_column: str, *keys: str) -> DataFrame:
    """Return distinct keys with a true flag, which is null for unmatched rows after a left join."""
    return df.select(*keys).distinct().withColumn(flag_column, lit(True))


def rank_songs_by_location(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top songs by distinct listener count for each listener location."""
    counts = (
        plays(log, "location", *SONG_KEY_COLUMNS)
        .groupBy("location", *SONG_KEY_COLUMNS)
        .agg(count_distinct("user_id").alias("listeners"), count("*").alias("plays"))
    )
    ranked = top_n_per_group(
        counts,
        ["location"],
        [desc("listeners"), desc("plays"), *SONG_KEY_COLUMNS],
        limit,
    )
    return ranked.select(
        "location", "position", *SONG_KEY_COLUMNS, "listeners", "plays"
    )


def rank_songs_by_real_plays(
    log: DataFrame, catalog: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top catalog songs by deduplicated play count, joining on artist and title."""
    catalog_songs = (
        rename_catalog_join_keys(catalog)
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(F.min("song_id").alias("song_id"))
    )
    counts = (
        plays(log, *SONG_KEY_COLUMNS)
        .select(
            *SONG_KEY_COLUMNS,
            "user_id",
            "session_id",
            to_epoch_seconds("ts").alias("second"),
        )
        .distinct()
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(count("*").alias("plays"))
    )
    return top_n(catalog_songs.join(counts, list(SONG_KEY_COLUMNS)), "plays", limit)


def split_by_release_decade(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate monthly plays by each song's earliest known release decade (null if unknown)."""
    earliest_year = F.min("year")
    decades = (
        rename_catalog_join_keys(catalog)
        .where(col("year") > 0)
        .groupBy(*SONG_KEY_COLUMNS)
        .agg((earliest_year - earliest_year % 10).alias("decade"))
    )
    month = trunc(utc_date("ts"), "month").alias("month_start")
    monthly_plays = F.sum("plays").over(Window.partitionBy("month_start"))
    return (
        skew_join(
            plays(log).select(month, "user_id", *SONG_KEY_COLUMNS),
            decades,
            SONG_KEY_COLUMNS,
            "left",
        )
        .groupBy("month_start", "decade")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
        .withColumn("share", col("plays") / monthly_plays)
    )


def find_unplayed_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return song ids with no played record, flagging whether any of their artists has plays."""
    # Explode both sides into artist-level and song-level join keys so one join checks both.
    artist_key = array("artist")
    song_key = array(*SONG_KEY_COLUMNS)
    join_keys = explode(array(artist_key, song_key)).alias("key")
    played_keys = _flag_distinct_keys(
        plays(log, "artist").select(*SONG_KEY_COLUMNS).distinct().select(join_keys),
        "played",
        "key",
    )
    catalog_keys = rename_catalog_join_keys(catalog).select(
        "song_id", "song", join_keys
    )
    is_song_played = col("played") & (size("key") == 2) & col("song").isNotNull()
    return (
        skew_join(catalog_keys, played_keys, "key", "left")
        .groupBy("song_id")
        .agg(
            F.min("song").alias("title"),
            (count("played") > 0).alias("artist_played"),
            count_if(is_song_played).alias("played_records"),
        )
        .where(col("played_records") == 0)
        .drop("played_records")
    )


def find_missing_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return play metrics for songs missing from the catalog, and whether the artist is known."""
    catalog_keys = (
        rename_catalog_join_keys(catalog).select(*SONG_KEY_COLUMNS).distinct()
    )
    unmatched_songs = (
        skew_join(plays(log, *SONG_KEY_COLUMNS), catalog_keys, SONG_KEY_COLUMNS, "anti")
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    reason = when(col("artist_known"), "unknown_title").otherwise("unknown_artist")
    return skew_join(
        unmatched_songs,
        _flag_distinct_keys(catalog_keys, "artist_known", "artist"),
        "artist",
        "left",
    ).select(
        *SONG_KEY_COLUMNS,
        reason.alias("reason"),
        "plays",
        "listeners",
        "first_ts",
        "last_ts",
    )


@job(songs_sql.TOP_SONGS_PER_LOCATION)
def top_songs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten songs with the most listeners in each listener location."""
    return rank_songs_by_location(datasets.activity_log(spark, data_dir))


@job(songs_sql.TOP_SONGS_BY_REAL_PLAYS)
def top_songs_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most played songs, avoiding the star schema's join on artist name alone."""
    return rank_songs_by_real_plays(*datasets.log_and_catalog(spark, data_dir))


@job(songs_sql.PLAYS_BY_RELEASE_DECADE)
def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show monthly plays broken down by release decade."""
    return split_by_release_decade(*datasets.log_and_catalog(spark, data_dir))


@job(songs_sql.UNPLAYED_SONGS)
def unplayed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unplayed catalog songs, even if the fact table attributes plays to them."""
    return find_unplayed_songs(*datasets.log_and_catalog(spark, data_dir))


@job(songs_sql.MISSING_SONGS)
def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs missing from the catalog, with play and listener counts."""
    return find_missing_songs(*datasets.log_and_catalog(spark, data_dir))
