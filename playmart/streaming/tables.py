"""Streaming jobs that load the staging table, the fact table and the artist dimension."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from playmart.functions.events import is_play
from playmart.jobs import job
from playmart.plans import star, star_sql
from playmart.plans.incremental import add_songplays
from playmart.plans.loading import merge_into
from playmart.plans.staging import stage_records
from playmart.schema import QUARANTINE, SONGPLAYS, STAGING_EVENTS, Field, Table
from playmart.sources import datasets
from playmart.sources.json_files import DEFAULT_LAYOUT, escape_glob, read_log_lines
from playmart.sources.records import LOG_SOURCE, Layouts, parse_log_lines
from playmart.storage.scratch import Scratch
from playmart.storage.warehouse import Warehouse
from playmart.streaming import tables_sql
from playmart.streaming.runner import split_by_hash, split_by_log_date, replay

_VERSION = "struct<updated_at:timestamp_ntz,update_id:bigint>"

CURRENT_ARTISTS = Table(
    "current_artists",
    (
        Field("artist_id"),
        Field("name"),
        Field("location"),
        Field("last_updated_at", "timestamp_ntz"),
        Field("name_version", _VERSION, hidden=True),
        Field("location_version", _VERSION, hidden=True),
    ),
    distribute_by="artist_id",
    key=("artist_id",),
)

_ARTIST_DETAILS = ("name", "location")


def ingest_log_lines(
    warehouse: Warehouse, lines: DataFrame, layouts: Layouts, *, load: str
) -> None:
    """Parse and stage a batch of raw log lines, quarantining invalid records."""
    stage_records(warehouse, STAGING_EVENTS, parse_log_lines(lines, layouts), load=load)


def ingest_log_files(
    warehouse: Warehouse, files: DataFrame, json_paths: Sequence[str], *, load: str
) -> None:
    """Stage JSON Lines files listed by :func:`~playmart.streaming.runner.read_file_path_stream`."""
    paths = [escape_glob(row.path) for row in files.collect()]
    if not paths:
        return
    with Scratch(warehouse.spark) as scratch:
        lines = read_log_lines(scratch, paths)
        ingest_log_lines(warehouse, lines, {DEFAULT_LAYOUT: json_paths}, load=load)


def summarise_ingest(warehouse: Warehouse) -> DataFrame:
    """Return the staged, rejected and play counts and the latest ``ts`` for each log file."""
    staged_df = (
        warehouse.table(STAGING_EVENTS)
        .read(hidden=True)
        .select("file_path", "page", "ts")
    )
    rejected_df = warehouse.table(QUARANTINE).read().where(col("source") == LOG_SOURCE)
    return (
        staged_df.unionByName(
            rejected_df.select("file_path", "reason"), allowMissingColumns=True
        )
        .groupBy("file_path")
        .agg(
            count("ts").alias("staged"),
            count("reason").alias("rejected"),
            count_if(is_play()).alias("plays"),
            F.max("ts").alias("max_ts"),
        )
    )


def _get_latest_artists(rows: DataFrame) -> DataFrame:
    agg_exprs = [F.max("last_updated_at").alias("last_updated_at")]
    for attr in _ARTIST_DETAILS:
        version = f"{attr}_version"
        agg_exprs += [max_by(attr, version).alias(attr), F.max(version).alias(version)]
    return rows.groupBy("artist_id").agg(*agg_exprs)


def merge_artists(warehouse: Warehouse, updates_df: DataFrame, *, load: str) -> None:
    """Upsert catalog records into ``current_artists``.

    Name and location each take their latest non-null, non-empty value. Each attribute is stored
    with its source record's version, so an older or duplicate record never overwrites it.
    """
    columns = [col("artist_id"), col("updated_at").alias("last_updated_at")]
    for attr in _ARTIST_DETAILS:
        value = col(star.ARTIST_SOURCE_COLUMNS[attr])
        version = when(value != "", struct("updated_at", "update_id"))
        columns += [value.alias(attr), version.alias(f"{attr}_version")]
    merge_into(
        warehouse.table(CURRENT_ARTISTS),
        updates_df.select(*columns),
        _get_latest_artists,
        load,
    )


@job(tables_sql.INGESTED_FILES)
def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw log lines into staging exactly once and return a per-file summary."""
    batches = split_by_hash(datasets.log_lines(spark, data_dir), "file_path")
    ingest_batch = partial(
        ingest_log_lines, layouts=datasets.log_layouts(spark, data_dir)
    )
    return summarise_ingest(replay(spark, batches, ingest_batch))


@job(star_sql.SONGPLAYS)
def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fact table from a stream of plays, handling late and duplicate events."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    batches = split_by_log_date(
        log, "log_date", "page", "ts", "artist", *star.PLAY_COLUMNS
    )
    warehouse = replay(spark, batches, partial(add_songplays, catalog=catalog))
    return warehouse.table(SONGPLAYS).read()


@job(tables_sql.CURRENT_ARTISTS)
def stream_artists_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one current row per artist, handling duplicate and out-of-order records."""
    batches = split_by_hash(datasets.catalog_updates(spark, data_dir), "update_id")
    return replay(spark, batches, merge_artists).table(CURRENT_ARTISTS).read()
