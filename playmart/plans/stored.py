"""Queries on stored tables that take advantage of their physical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    struct,
)

from playmart.functions.events import is_play
from playmart.jobs import job
from playmart.plans import stored_sql
from playmart.plans.builds import fill_star
from playmart.plans.facts import append_facts
from playmart.schema import STAGING_EVENTS
from playmart.sources import datasets
from playmart.storage.buckets import aggregate_buckets
from playmart.storage.warehouse import Warehouse


def summarise_fact_users(songplays: DataFrame) -> DataFrame:
    """Return each user's row count, distinct session and song counts, and first and last play."""
    # Two distinct counts in one aggregate would shuffle a table that is already bucketed by user.
    user_stats = songplays.groupBy("user_id").agg(
        count("*").alias("fact_rows"),
        count_distinct("session_id").alias("sessions"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    song_counts = songplays.groupBy("user_id").agg(
        count_distinct("song_id").alias("songs")
    )
    return user_stats.join(song_counts, "user_id").select(
        "user_id", "fact_rows", "sessions", "songs", "first_start", "last_start"
    )


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's event, play and user counts, time range, and entry and exit pages."""
    sort_key = struct("ts", "event_id")
    return events.groupBy("session_id").agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_distinct("user_id").alias("user_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        min_by("page", sort_key).alias("entry_page"),
        max_by("page", sort_key).alias("exit_page"),
    )


@job(stored_sql.FACT_USER_SUMMARIES)
def fact_stored_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table bucketed by user, then summarise each user from the stored table."""
    songplays = append_facts(
        Warehouse.temporary(spark), *datasets.log_and_catalog(spark, data_dir)
    )
    return aggregate_buckets(songplays, summarise_fact_users)


@job(stored_sql.SESSION_SUMMARIES)
def log_stored_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log bucketed and sorted by session, then summarise each session from that table."""
    events = Warehouse.temporary(spark).table(STAGING_EVENTS)
    events.append(datasets.activity_log(spark, data_dir))
    return aggregate_buckets(events, summarise_sessions)


@job(stored_sql.MONTHLY_ARTIST_LISTENING_FROM_INPUTS)
def run_star_sql(
    spark: SparkSession, data_dir: str, query: str = stored_sql.MONTHLY_ARTIST_LISTENING
) -> DataFrame:
    """Load the star schema and run ``query`` on its tables (default: monthly listening by artist).

    To query a warehouse that is already loaded, call :meth:`Warehouse.sql` or use the ``sql``
    command.
    """
    warehouse = Warehouse.temporary(spark)
    fill_star(warehouse, *datasets.log_and_catalog(spark, data_dir))
    return warehouse.sql(query)
