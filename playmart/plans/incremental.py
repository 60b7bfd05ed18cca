"""Incremental loads that append new data to stored tables instead of rebuilding them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.functions.events import plays
from playmart.jobs import job
from playmart.operators.joins import is_small, narrow_to_keys
from playmart.plans import incremental_sql, star
from playmart.plans.deliveries import split_log_by_date_range
from playmart.plans.facts import append_facts
from playmart.plans.loading import validate_and_append, append_with_ids
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Field,
    Table,
)
from playmart.sources import datasets
from playmart.storage.scratch import Scratch
from playmart.storage.warehouse import StoredTable, Warehouse, new_load_name

NUMBERED_PLAYS = Table(
    "numbered_plays",
    (
        Field("event_id", "bigint"),
        Field("ts", "bigint"),
        Field("load_no", "int"),
        Field("play_no", "bigint"),
    ),
    generated_id="play_no",
)

SECOND_LOAD_FROM = dt.date(2020, 12, 1)

# Prefilter a catalog at least this many times the size of its additions to avoid a full shuffle.
_SMALL_ADDITIONS_THRESHOLD = 2


def add_songplays(
    warehouse: Warehouse, log: DataFrame, catalog: DataFrame, *, load: str | None = None
) -> None:
    """Append the fact rows from this log batch that are not already in the fact table.

    Late-arriving rows, redeliveries and replays are safe because rows are deduplicated against
    existing and rejected rows. Only the months in which the new plays started are read, and
    existing rows keep their ids.
    """
    fact_table = warehouse.table(SONGPLAYS)
    load = load or new_load_name()
    if fact_table.has_load(load):
        return
    if not is_small(
        star.select_song_artists(catalog)
    ):  # Avoid a full catalog shuffle for a small batch.
        played_artists = plays(log).select(col("artist").alias("artist_name"))
        catalog = narrow_to_keys(catalog, played_artists, ["artist_name"])
    append_facts(warehouse, log, catalog, load=load, new_rejects=True, only_new=True)


def add_log_days(
    warehouse: Warehouse, log: DataFrame, catalog: DataFrame, *, load: str | None = None
) -> None:
    """Incrementally load a batch of log days into ``songplays``, ``users`` and ``time``.

    Loading only the fact table would drop new rows from reports that join to ``users`` or ``time``.
    """
    load = load or new_load_name()
    add_songplays(warehouse, log, catalog, load=load)
    validate_and_append(
        warehouse, USERS, star.build_user_rows(log), load=load, only_new=True
    )
    validate_and_append(
        warehouse, TIME, star.build_time_rows(log), load=load, only_new=True
    )


def backfill_songplays(
    warehouse: Warehouse,
    log: DataFrame,
    catalog: DataFrame,
    additions: DataFrame,
    *,
    load: str | None = None,
) -> None:
    """Backfill fact rows for earlier plays that match ``additions`` to the catalog.

    ``catalog`` is the catalog the fact table was built from. Only song and artist name pairs
    missing from it are joined, and only to the plays of those artists.
    """
    key_columns = ["artist_name", *star.SONG_ARTIST_COLUMNS]
    with Scratch(warehouse.spark) as scratch:
        incoming_df, existing_df = additions.select(*key_columns), catalog.select(
            *key_columns
        )
        if incoming_df.count() * _SMALL_ADDITIONS_THRESHOLD <= existing_df.count():
            existing_df = narrow_to_keys(existing_df, incoming_df, key_columns)
        new_song_artists = scratch.keep(
            incoming_df.distinct().join(existing_df.distinct(), key_columns, "anti")
        )
        artist_names = new_song_artists.select(col("artist_name").alias("artist"))
        add_songplays(
            warehouse,
            narrow_to_keys(log, artist_names, ["artist"]),
            new_song_artists,
            load=load,
        )


def update_star(warehouse: Warehouse) -> None:
    """Apply pending staged loads to the star schema.

    New plays are joined to the full staged catalog and new songs to earlier plays, so the five
    tables and their rejected rows match a rebuild from staging, except for ids. ``time`` is written
    last, under the staged load's name, which marks that load as processed. An interrupted update
    can simply be rerun.
    """
    events, songs, time = map(warehouse.table, (STAGING_EVENTS, STAGING_SONGS, TIME))
    pending_loads = [
        *songs.loads_lacking(time.has_load),
        *events.loads_lacking(time.has_load),
    ]
    processed_loads = {*events.loads(), *songs.loads()}.difference(pending_loads)
    for load in dict.fromkeys(pending_loads):
        log = events.read(among=[load])
        catalog = songs.read(among=[load])
        affected_tables = {TIME}
        if load in events.loads():
            add_songplays(warehouse, log, songs.read(), load=load)
            affected_tables |= {USERS}
        if load in songs.loads():
            if processed_loads.intersection(events.loads()):
                previous_inputs = events.read(among=processed_loads), songs.read(
                    among=processed_loads
                )
                backfill_songplays(
                    warehouse, *previous_inputs, catalog, load=f"{load}.backfill"
                )
            affected_tables |= {SONGS, ARTISTS}
        for table, rows in star.build_dimension_candidates(log, catalog).items():
            if table in affected_tables:
                validate_and_append(warehouse, table, rows, load=load, only_new=True)
        processed_loads.add(load)


def append_numbered_plays(warehouse: Warehouse, log: DataFrame, load_no: int) -> None:
    """Append the log's plays with gapless numbers in time order, continuing the stored sequence."""
    plays_df = plays(log).select("event_id", "ts", lit(load_no).alias("load_no"))
    with Scratch(warehouse.spark) as scratch:
        sorted_df = scratch.keep(plays_df.orderBy("ts", "event_id"))
        append_with_ids(warehouse.table(NUMBERED_PLAYS), sorted_df, f"load-{load_no}")


@job(incremental_sql.SONGPLAYS_WITH_FIRST_DELIVERY)
def songplays_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts in batches, replay the last batch, and return each row with its first log date."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    batches = list(split_log_by_date_range(log).values())
    for batch_df in batches + batches[-1:]:
        add_songplays(warehouse, batch_df, catalog)
    return warehouse.table(SONGPLAYS).read(hidden=True)


@job(incremental_sql.LOG_TABLE_ROW_COUNTS)
def star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``songplays``, ``users`` and ``time`` in batches, yielding the same rows as a rebuild."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for load, batch_df in split_log_by_date_range(log).items():
        add_log_days(warehouse, batch_df, catalog, load=load)
    return warehouse.row_counts([SONGPLAYS, USERS, TIME], "row_count")


@job(incremental_sql.BACKFILLED_SONGPLAYS)
def late_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, backfill it from catalog updates, and return the backfilled rows."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    updates = datasets.catalog_updates(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    add_songplays(warehouse, log, catalog)
    backfill_songplays(warehouse, log, catalog, updates, load="backfill")
    return warehouse.table(SONGPLAYS).read(load="backfill")


@job(incremental_sql.NUMBERED_PLAYS)
def play_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number plays from 0 without gaps in two loads: before December 2020, and the rest."""
    log = datasets.activity_log(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    append_numbered_plays(warehouse, log.where(col("log_date") < SECOND_LOAD_FROM), 1)
    append_numbered_plays(warehouse, log.where(col("log_date") >= SECOND_LOAD_FROM), 2)
    return warehouse.table(NUMBERED_PLAYS).read()
