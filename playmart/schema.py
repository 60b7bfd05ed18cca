"""Table definitions: schemas, column constraints and physical layout.

This module defines the two staging tables, five star schema tables and two reject tables.
Derived tables are defined alongside the job that writes them.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``max_length`` is in characters. A ``hidden`` column holds internal metadata for the jobs that
    maintain the table: it is stored, defaults to null, and is excluded from the table's view. If
    ``text_of`` names another column, this field preserves that column's raw value before casting.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    hidden: bool = False
    text_of: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        generated_id: Surrogate key column, populated with 0, 1, 2, ... and continued across loads.
        distribute_by: Column used for hash bucketing.
        sort_by: Column used to sort rows within each file.
        event_time: Column (epoch milliseconds, timestamp or date) used to partition the table by
            period, so that incremental jobs read only the affected partitions.
        period: Partition granularity: ``week`` or ``month``.
        key: Optional upsert key. A row replaces the row with the same key from an earlier load.
        compression: Parquet codec for new files, overriding the session default. Spark chooses
            broadcast joins by file size, so avoid high-compression codecs for lookup tables.
    """

    name: str
    fields: tuple[Field, ...]
    generated_id: str | None = None
    distribute_by: str | None = None
    sort_by: str | None = None
    event_time: str | None = None
    period: str = "week"
    key: tuple[str, ...] = ()
    compression: str | None = dataclasses.field(default=None, compare=False)

    @property
    def columns(self) -> list[str]:
        """Names of the visible columns."""
        return [field.name for field in self.fields if not field.hidden]

    @property
    def data_columns(self) -> list[str]:
        """Names of the visible columns supplied by a load, excluding the generated id."""
        return [name for name in self.columns if name != self.generated_id]

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return {field.name: field for field in self.fields}[name]


WHOLE_NUMBER = "decimal(9,0)"

STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("event_id", "bigint", required=True),
        Field("artist"),
        Field("auth"),
        Field("first_name"),
        Field("gender"),
        Field("item_in_session"),
        Field("last_name"),
        Field("length"),
        Field("level"),
        Field("location"),
        Field("method"),
        Field("page"),
        Field("registration"),
        Field("session_id", "bigint", required=True),
        Field("song"),
        Field("status", "int"),
        Field("ts", "bigint", required=True),
        Field("user_agent"),
        Field("user_id", "bigint"),
        Field("file_path", hidden=True),
        Field("line_no", "bigint", hidden=True),
    ),
    generated_id="event_id",
    distribute_by="session_id",
    sort_by="session_id",
    compression="zstd",
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", required=True),
        Field("artist_latitude"),
        Field("artist_longitude"),
        Field("artist_location", max_length=500),
        Field("artist_name", max_length=500),
        Field("song_id", required=True),
        Field("title", max_length=500),
        Field("duration", WHOLE_NUMBER),
        Field("year", "int"),
        Field("file_path", hidden=True),
    ),
    distribute_by="artist_id",
    sort_by="artist_id",
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", required=True, max_length=50),
        Field("level", required=True, max_length=10),
        Field("song_id", required=True, max_length=40),
        Field("artist_id", required=True, max_length=50),
        Field("session_id", required=True, max_length=50),
        Field("location", max_length=100),
        Field("user_agent", max_length=255),
        Field("first_log_date", "date", hidden=True),
    ),
    generated_id="songplay_id",
    distribute_by="user_id",
    sort_by="songplay_id",
    event_time="start_time",
    period="month",  # Each load writes one file per bucket and partition.
    compression="zstd",
)

USERS = Table(
    "users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", max_length=50),
        Field("last_name", max_length=80),
        Field("gender", max_length=10),
        Field("level", max_length=10),
    ),
    sort_by="user_id",
)

SONGS = Table(
    "songs",
    (
        Field("song_id", required=True, max_length=50),
        Field("title", required=True, max_length=500),
        Field("artist_id", required=True, max_length=50),
        Field("year", "int", required=True),
        Field("duration", WHOLE_NUMBER, required=True),
    ),
    sort_by="song_id",
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", required=True, max_length=50),
        Field("name", max_length=500),
        Field("location", max_length=500),
        Field("latitude", WHOLE_NUMBER),
        Field("longitude", WHOLE_NUMBER),
        Field("latitude_text", hidden=True, text_of="latitude"),
        Field("longitude_text", hidden=True, text_of="longitude"),
    ),
    sort_by="artist_id",
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "smallint"),
        Field("day", "smallint"),
        Field("week", "smallint"),
        Field("month", "smallint"),
        Field("year", "smallint"),
        Field("weekday", "smallint"),
    ),
    sort_by="start_time",
)

# Raw log lines and song files rejected during staging, with their original bytes.
QUARANTINE = Table(
    "quarantine",
    (
        Field("load"),
        Field("source"),
        Field("file_path"),
        Field("line_no", "bigint"),
        Field("reason"),
        Field("column_name"),
        Field("layout"),
        Field("content", "binary"),
    ),
)

# Rows that violated a column constraint of their target table, serialized as JSON.
REJECTED_ROWS = Table(
    "rejected_rows",
    (
        Field("load"),
        Field("table_name"),
        Field("violations", "array<struct<column_name:string,rule:string>>"),
        Field("record"),
    ),
)

# Raw files already processed by staging, whether their records were accepted or rejected.
PROCESSED_FILES = Table("taken_files", (Field("source"), Field("file_path")))

# Each group is in load order.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES
REJECT_TABLES = (QUARANTINE, REJECTED_ROWS)
