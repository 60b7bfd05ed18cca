"""Star schema transformations: filtering, renaming, time columns and column constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from playmart.functions.clock import (
    calendar_parts,
    seconds_to_timestamp_ntz,
    to_epoch_seconds,
)
from playmart.functions.events import plays
from playmart.jobs import job
from playmart.operators import rules
from playmart.plans import star
from playmart.schema import ARTISTS, SONGS, USERS, Table
from playmart.sources import datasets
from playmart.steps import steps_sql


def _read_log_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        datasets.activity_log(spark, data_dir)
        .withColumn("epoch_seconds", to_epoch_seconds("ts"))
        .withColumn("start_time", seconds_to_timestamp_ntz("epoch_seconds"))
        .withColumns(calendar_parts("start_time"))
    )


def _filter_by_rule(rows: DataFrame, table: Table, rule: str) -> DataFrame:
    return rows.where(~array_contains(rules.violations(rows, table)["rule"], rule))


@job(steps_sql.PLAYS)
def filter_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the activity log to song play events."""
    return plays(datasets.activity_log(spark, data_dir))


@job(steps_sql.RENAMED_ARTIST_COLUMNS)
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's artist columns and rename them to match the artist dimension."""
    return star.select_artist_columns(datasets.song_catalog(spark, data_dir))


@job(steps_sql.USER_CANDIDATES)
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated user rows before validation, treating nulls as equal."""
    return star.build_user_rows(datasets.activity_log(spark, data_dir))


@job(steps_sql.EPOCH_SECONDS)
def epoch_ms_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each request's epoch milliseconds to epoch seconds."""
    return _read_log_with_timestamps(spark, data_dir).select(
        "event_id", "ts", "epoch_seconds"
    )


@job(steps_sql.START_TIMES)
def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's epoch time to the UTC timestamp stored in the star schema."""
    return _read_log_with_timestamps(spark, data_dir).select(
        "event_id", "ts", "start_time"
    )


@job(steps_sql.CALENDAR_PARTS)
def extract_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's hour, day, month and year."""
    return _read_log_with_timestamps(spark, data_dir).select(
        "event_id", "hour", "day", "month", "year"
    )


@job(steps_sql.WEEK_NUMBERS)
def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's ISO week number."""
    return _read_log_with_timestamps(spark, data_dir).select(
        "event_id", "start_time", "week"
    )


@job(steps_sql.TIME_WITH_REAL_WEEKDAY)
def project_lateral_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive all calendar parts from the computed start time, including the actual day of week."""
    return star.build_time_rows(
        datasets.activity_log(spark, data_dir), real_weekday=True
    )


@job(steps_sql.SONGS_WITHOUT_NULLS)
def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song rows that satisfy all NOT NULL constraints."""
    songs = star.build_song_rows(datasets.song_catalog(spark, data_dir))
    return _filter_by_rule(songs, SONGS, rules.NOT_NULL)


@job(steps_sql.USERS_WITHIN_LENGTHS)
def enforce_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows that satisfy all length constraints; strings are never truncated."""
    users = star.build_user_rows(datasets.activity_log(spark, data_dir))
    return _filter_by_rule(users, USERS, rules.MAX_LENGTH)


@job(steps_sql.CONVERTED_ARTISTS)
def assignment_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast artist rows to the table schema; invalid coordinates become null."""
    return rules.cast_to_schema(
        star.artist_rows(datasets.song_catalog(spark, data_dir)), ARTISTS
    )
