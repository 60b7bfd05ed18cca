"""Streaming windowed counts that support arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from playmart.functions.clock import HOUR_MS, slot_start
from playmart.functions.events import is_play, plays
from playmart.jobs import job
from playmart.operators.ranking import top_n_per_group
from playmart.plans.loading import append_new_keys, merge_into
from playmart.schema import STAGING_EVENTS, Field, Table
from playmart.sources import datasets
from playmart.storage.warehouse import StoredTable, Warehouse
from playmart.streaming import counts_sql
from playmart.streaming.runner import split_by_log_date, replay

# Deduplication state: one narrow row per distinct event, used to detect redeliveries.
SEEN_EVENTS = Table(
    "seen_events",
    (
        Field("digest", "binary"),
        Field("hour_start", "timestamp_ntz"),
        Field("level"),
        Field("is_play", "boolean"),
        Field("is_error", "boolean"),
    ),
    distribute_by="digest",
    event_time="hour_start",
)

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    (
        Field("hour_start", "timestamp_ntz"),
        Field("level"),
        Field("events", "bigint"),
        Field("plays", "bigint"),
        Field("errors", "bigint"),
    ),
    event_time="hour_start",
    key=("hour_start", "level"),
)

ARTIST_WINDOWS = Table(
    "artist_windows",
    (Field("window_start", "timestamp_ntz"), Field("artist"), Field("plays", "bigint")),
    distribute_by="artist",
    event_time="window_start",
    key=("window_start", "artist"),
)

TREND_WINDOW_HOURS = 24
TREND_SLIDE_HOURS = 6


def _add_counts(table: StoredTable, counts_df: DataFrame, load: str) -> None:
    key_cols = table.declared.key
    sum_exprs = [
        F.sum(name).alias(name)
        for name in table.declared.columns
        if name not in key_cols
    ]
    merge_into(table, counts_df, lambda df: df.groupBy(*key_cols).agg(*sum_exprs), load)


def count_hourly_activity(warehouse: Warehouse, log: DataFrame, *, load: str) -> None:
    """Deduplicate a batch of events and add the counts of new ones to ``hourly_activity``.

    Rows are duplicates if they match on every column except ``event_id`` and ``log_date``.
    """
    hash_cols = [col(name).cast("string") for name in STAGING_EVENTS.data_columns]
    events_df = log.select(
        unhex(sha2(to_json(array(*hash_cols)), 256)).alias("digest"),
        slot_start("ts", HOUR_MS).alias("hour_start"),
        "level",
        is_play().alias("is_play"),
        (col("status") >= 400).alias("is_error"),
    )
    dedup_table = warehouse.table(SEEN_EVENTS)
    append_new_keys(dedup_table, events_df.distinct(), load)
    # Count from the committed load to keep the two tables consistent across a restart.
    new_events_df = dedup_table.read(load=load).select(
        "hour_start",
        "level",
        lit(1).alias("events"),
        when(col("is_play"), 1).otherwise(0).alias("plays"),
        when(col("is_error"), 1).otherwise(0).alias("errors"),
    )
    _add_counts(warehouse.table(HOURLY_ACTIVITY), new_events_df, load)


def count_artist_windows(warehouse: Warehouse, log: DataFrame, *, load: str) -> None:
    """Add a batch's plays to every sliding window in ``artist_windows`` that contains them."""
    window = F.window(
        "slide", f"{TREND_WINDOW_HOURS} hours", f"{TREND_SLIDE_HOURS} hours"
    )
    counts_df = (
        plays(log, "artist")
        .groupBy(slot_start("ts", TREND_SLIDE_HOURS * HOUR_MS).alias("slide"), "artist")
        .agg(count("*").alias("plays"))
        .select(window["start"].alias("window_start"), "artist", "plays")
    )
    _add_counts(warehouse.table(ARTIST_WINDOWS), counts_df, load)


def trending_artists(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the most played artists per window, based on the batches processed so far."""
    counts_df = warehouse.table(ARTIST_WINDOWS).read()
    ranked_df = top_n_per_group(
        counts_df, ["window_start"], [desc("plays"), "artist"], limit
    )
    return ranked_df.select("window_start", "position", "artist", "plays")


@job(counts_sql.HOURLY_ACTIVITY)
def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of requests, plays and errors per plan, ignoring duplicate events."""
    batches = split_by_log_date(
        datasets.activity_log(spark, data_dir), *STAGING_EVENTS.data_columns
    )
    return replay(spark, batches, count_hourly_activity).table(HOURLY_ACTIVITY).read()


@job(counts_sql.TRENDING_ARTISTS)
def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most played artists over 24-hour windows that slide by six hours."""
    batches = split_by_log_date(
        datasets.activity_log(spark, data_dir), "page", "ts", "artist"
    )
    return trending_artists(replay(spark, batches, count_artist_windows))
