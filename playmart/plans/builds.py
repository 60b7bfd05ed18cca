"""Load the star schema tables, individually or all together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when, zeroifnull

from playmart.jobs import job
from playmart.plans import star, star_sql
from playmart.plans.facts import append_facts
from playmart.plans.loading import validate_and_append
from playmart.schema import (
    ARTISTS,
    QUARANTINE,
    REJECTED_ROWS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.sources import datasets
from playmart.sources.records import LOG_SOURCE
from playmart.storage.warehouse import Warehouse, new_load_name


def fill_star(
    warehouse: Warehouse,
    log: DataFrame,
    catalog: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
) -> None:
    """Append to ``songplays``, ``users``, ``songs``, ``artists`` and ``time``, in that order.

    Each table commits independently, and the first error aborts the run. Rerunning the same
    ``load`` skips the tables it has already committed.
    """
    load = load or new_load_name()
    append_facts(warehouse, log, catalog, load=load, strict=strict)
    for table, rows in star.build_dimension_candidates(log, catalog).items():
        if is_prepartitioned := table == TIME:
            rows = star.build_range_partitioned_time_rows(log)
        validate_and_append(
            warehouse, table, rows, load=load, strict=strict, gathered=is_prepartitioned
        )


def build_load_report(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return the load order and the written and rejected row counts for each table."""
    staging_table = when(col("source") == LOG_SOURCE, STAGING_EVENTS.name)
    rejected_counts = (
        warehouse.table(QUARANTINE)
        .read()
        .select(staging_table.otherwise(STAGING_SONGS.name).alias("table_name"))
        .union(warehouse.table(REJECTED_ROWS).read().select("table_name"))
        .groupBy("table_name")
        .count()
    )
    load_order = array_position(
        lit([table.name for table in tables]), col("table_name")
    )
    return (
        warehouse.row_counts(tables, "rows_written")
        .join(rejected_counts, "table_name", "left")
        .select(
            "table_name",
            load_order.cast("int").alias("load_order"),
            "rows_written",
            zeroifnull("count").alias("rows_rejected"),
        )
    )


def _store_in_temp_warehouse(table: Table, rows: DataFrame) -> DataFrame:
    return validate_and_append(
        Warehouse.temporary(rows.sparkSession), table, rows
    ).read()


@job(star_sql.SONGPLAYS)
def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by joining each play to every catalog song with the same artist name."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    return append_facts(Warehouse.temporary(spark), log, catalog).read()


@job(star_sql.USERS)
def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension with each distinct name, gender and level in a user's plays."""
    return _store_in_temp_warehouse(
        USERS, star.build_user_rows(datasets.activity_log(spark, data_dir))
    )


@job(star_sql.SONGS)
def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song dimension with the catalog's distinct, complete song records."""
    return _store_in_temp_warehouse(
        SONGS, star.build_song_rows(datasets.song_catalog(spark, data_dir))
    )


@job(star_sql.ARTISTS)
def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist dimension, converting coordinates from strings to whole degrees."""
    return _store_in_temp_warehouse(
        ARTISTS, star.artist_rows(datasets.song_catalog(spark, data_dir))
    )


@job(star_sql.TIME)
def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension with each distinct play start time, at second precision."""
    return _store_in_temp_warehouse(
        TIME, star.build_time_rows(datasets.activity_log(spark, data_dir))
    )


@job(star_sql.STAR_ROW_COUNTS)
def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five star schema tables and return their written and rejected row counts."""
    warehouse = Warehouse.temporary(spark)
    fill_star(warehouse, *datasets.log_and_catalog(spark, data_dir))
    return build_load_report(warehouse, STAR_TABLES).drop("load_order")
