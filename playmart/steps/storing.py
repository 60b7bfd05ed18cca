"""Jobs that create, load and drop tables and apply storage layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from playmart.functions.clock import seconds_to_timestamp_ntz, to_epoch_seconds
from playmart.functions.events import plays
from playmart.jobs import job
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.operators.numbering import number_rows
from playmart.plans import star
from playmart.plans.loading import validate_and_append
from playmart.plans.refresh import create_tables
from playmart.quality import profile_sql
from playmart.quality.profile import refresh_statistics
from playmart.schema import SONGS, STAGING_SONGS, TIME, WAREHOUSE_TABLES
from playmart.sources import datasets
from playmart.steps import steps_sql
from playmart.storage.buckets import read_for_grouping
from playmart.storage.scratch import Scratch, materialize
from playmart.storage.warehouse import Warehouse


def _create_warehouse_with_staged_catalog(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.table(STAGING_SONGS).append(datasets.song_catalog(spark, data_dir))
    return warehouse


@job(steps_sql.ROWS_AFTER_CREATION)
def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog, create all tables and return row counts; existing rows are preserved."""
    warehouse = _create_warehouse_with_staged_catalog(spark, data_dir)
    create_tables(warehouse)
    return warehouse.row_counts(WAREHOUSE_TABLES, "row_count")


@job(steps_sql.ROWS_DROPPED)
def table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and drop the catalog table; return the dropped row count and whether files remain."""
    warehouse = _create_warehouse_with_staged_catalog(spark, data_dir)
    dropped_counts = materialize(warehouse.row_counts([STAGING_SONGS], "rows_dropped"))
    warehouse.drop(STAGING_SONGS)
    warehouse.free()
    has_remaining_files = bool(
        warehouse.find(STAGING_SONGS.name) or warehouse.retired_folders()
    )
    return dropped_counts.withColumn("remains", lit(has_remaining_files))


@job(steps_sql.SONGS_OF_TWO_LOADS)
def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append songs from the catalog and then its updates, without merging or overwriting rows."""
    warehouse = Warehouse.temporary(spark)
    for read_source in (datasets.song_catalog, datasets.catalog_updates):
        validate_and_append(
            warehouse, SONGS, star.build_song_rows(read_source(spark, data_dir))
        )
    return warehouse.table(SONGS).read()


@job(steps_sql.RECORDS_PER_ARTIST)
def layout_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog bucketed by artist, and count per artist without a shuffle."""
    staged = read_for_grouping(
        _create_warehouse_with_staged_catalog(spark, data_dir).table(STAGING_SONGS)
    )
    return staged.groupBy("artist_id").agg(
        count("*").alias("records"), count_distinct("song_id").alias("songs")
    )


@job(steps_sql.CATALOG)
def layout_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog sorted by song ID so that lookups can skip most files."""
    catalog = datasets.song_catalog(spark, data_dir)
    return Warehouse.temporary(spark).publish(
        "catalog_by_song", catalog, sort_by="song_id"
    )


@job(steps_sql.PLAYS_PER_WEEK)
def layout_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per week by joining the stored time dimension, broadcasting it if small."""
    log = datasets.activity_log(spark, data_dir)
    time_dim = validate_and_append(
        Warehouse.temporary(spark), TIME, star.build_time_rows(log)
    ).read()
    play_times = plays(log).select(
        seconds_to_timestamp_ntz(to_epoch_seconds("ts")).alias("start_time")
    )
    joined = skew_join(play_times, broadcast_if_small(time_dim), "start_time")
    return joined.groupBy("year", "week").agg(count("*").alias("plays"))


@job(profile_sql.EXACT_SONG_STATISTICS)
def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog and refresh its statistics, as every bulk load does."""
    return refresh_statistics(
        _create_warehouse_with_staged_catalog(spark, data_dir), [STAGING_SONGS]
    )


@job(steps_sql.NUMBERED_REQUESTS)
def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to requests in timestamp order, starting at 0."""
    requests = datasets.activity_log(spark, data_dir).select("event_id", "ts")
    return number_rows(requests, "request_no", Scratch(spark), order=["ts", "event_id"])
