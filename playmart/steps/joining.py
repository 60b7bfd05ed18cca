"""Join, aggregation and sort steps for the fact table and the top-users and top-songs reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.events import plays
from playmart.jobs import job
from playmart.operators.ranking import top_n
from playmart.operators.salting import spread_join
from playmart.plans import star
from playmart.reports import top, top_sql
from playmart.sources import datasets
from playmart.steps import steps_sql


@job(steps_sql.PLAYS_WITH_CATALOG_RECORDS)
def join_plays_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show plays joined to catalog records on artist name, including duplicates."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    play_events = plays(log).select("artist", "event_id")
    return spread_join(play_events, star.select_song_artists(catalog), "artist")


@job(steps_sql.FACTS_PER_USER_ROW)
def join_fact_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each user row with its number of matching fact rows."""
    return top.join_users(
        *top.build_user_report_inputs(*datasets.log_and_catalog(spark, data_dir))
    )


@job(steps_sql.FACTS_PER_SONG_ROW)
def join_fact_songs_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each song row with its fact count and the fan-out from the artist join."""
    inputs = top.build_song_report_inputs(*datasets.log_and_catalog(spark, data_dir))
    return top.join_songs_and_artists(*inputs)


@job(top_sql.SONGPLAYS_PER_USER)
def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the joined fact row count per user and name, before ranking."""
    inputs = top.build_user_report_inputs(*datasets.log_and_catalog(spark, data_dir))
    return top.count_songplays_per_user(*inputs)


@job(top_sql.SONGPLAYS_PER_USER)
def order_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the full top-users ranking, sorted by count in descending order."""
    inputs = top.build_user_report_inputs(*datasets.log_and_catalog(spark, data_dir))
    return top.rank_users(*inputs, limit=None)


@job(steps_sql.TOP_ARTIST_IDS)
def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the ten artist ids with the most fact rows, which dominate the top-songs report."""
    songplay_join = star.SongplayJoin.of(
        *datasets.log_and_catalog(spark, data_dir)
    ).accepted()
    return top_n(songplay_join.counts("artist_id"), "facts", top.REPORT_SIZE)
