"""Predicates, filters and derived columns for the activity log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

PLAY_PAGE = "NextSong"
MAX_SONG_SECONDS = 86_400

# The log has no song ids, so these columns form a song's natural key.
SONG_KEY_COLUMNS = ("artist", "song")


def is_play() -> Column:
    """Return true for song play events."""
    return col("page") == PLAY_PAGE


def is_paid() -> Column:
    """Return true for events from paid-tier users."""
    return col("level") == "paid"


def plays(log_df: DataFrame, *required_columns: str) -> DataFrame:
    """Return the play events that have no nulls in ``required_columns``."""
    plays_df = log_df.where(is_play())
    for column in required_columns:
        plays_df = plays_df.where(col(column).isNotNull())
    return plays_df


def song_seconds() -> Column:
    """Parse the played song's duration in seconds.

    Return null unless ``length`` consists of ASCII digits with an optional fractional part and is
    between one second and one day.
    """
    length = col("length")
    seconds = length.try_cast("double")
    is_valid = length.rlike(r"\A[0-9]+(\.[0-9]+)?\z") & seconds.between(
        1, MAX_SONG_SECONDS
    )
    return when(is_valid, seconds)
