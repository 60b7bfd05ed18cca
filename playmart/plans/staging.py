"""Load the two staging tables from raw JSON or already typed records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playmart.jobs import job
from playmart.operators.joins import skew_join
from playmart.plans import staging_sql
from playmart.plans.loading import LoadRefused, append_with_ids, filter_new_rows
from playmart.schema import QUARANTINE, STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sources import datasets
from playmart.sources.records import Layouts, parse_log_lines, parse_song_files
from playmart.storage.scratch import Scratch, materialize
from playmart.storage.warehouse import StoredTable, Warehouse, new_load_name


def quarantine(
    warehouse: Warehouse, invalid_df: DataFrame, load: str, part: str
) -> None:
    """Quarantine invalid records with their raw bytes. ``part`` names a batch within the load."""
    warehouse.table(QUARANTINE).append(
        invalid_df.withColumn("load", lit(load)), f"{load}.{part}"
    )


def stage_records(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
    only_new_faults: bool = False,
) -> StoredTable:
    """Append valid parsed records to a staging table and quarantine the invalid ones.

    With ``strict``, any invalid record raises :class:`LoadRefused` and nothing is written.
    With ``only_new_faults``, lines or files already in quarantine are not quarantined again.
    """
    load = load or new_load_name()
    staging_table = warehouse.table(table)
    if staging_table.has_load(load):
        return staging_table
    with Scratch(warehouse.spark) as scratch:
        valid_df, invalid_df = scratch.split(records, col("reason").isNotNull())
        if invalid_df is not None and strict:
            error = invalid_df.first()
            target = ".".join(filter(None, [table.name, error.column_name]))
            raise LoadRefused(
                f"{target}: {error.reason} at {error.file_path}:{error.line_no}"
            )
        if invalid_df is not None and only_new_faults:
            key_columns = ["source", "file_path", "line_no"]
            invalid_df = filter_new_rows(
                warehouse.table(QUARANTINE), invalid_df, key_columns
            )
        write_quarantine = partial(quarantine, warehouse, invalid_df, load, table.name)
        append_with_ids(
            staging_table,
            valid_df,
            load,
            meanwhile=None if invalid_df is None else write_quarantine,
        )
    return staging_table


def stage_log_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    layouts: Layouts,
    *,
    load: str | None = None,
    strict: bool = False,
) -> StoredTable:
    """Load JSON log lines into ``staging_events`` and refresh its statistics."""
    records = parse_log_lines(lines, layouts)
    staging_table = stage_records(
        warehouse, STAGING_EVENTS, records, load=load, strict=strict
    )
    staging_table.analyze()
    return staging_table


def stage_song_files(
    warehouse: Warehouse,
    files: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
) -> StoredTable:
    """Load JSON song files into ``staging_songs`` and refresh its statistics."""
    records = parse_song_files(files)
    staging_table = stage_records(
        warehouse, STAGING_SONGS, records, load=load, strict=strict
    )
    staging_table.analyze()
    return staging_table


def stage_valid_log_files(
    warehouse: Warehouse, lines: DataFrame, layouts: Layouts, *, load: str | None = None
) -> DataFrame:
    """Load only the log files with no invalid lines and return the load status of every file.

    Each invalid line is quarantined with its file path, line number and rejection reason.
    """
    load = load or new_load_name()
    staging_table = warehouse.table(STAGING_EVENTS)
    is_invalid = col("reason").isNotNull()
    with Scratch(warehouse.spark) as scratch:
        records = scratch.keep(parse_log_lines(lines, layouts))
        file_stats = records.groupBy("file_path").agg(
            count("*").alias("records"),
            count_if(is_invalid).alias("bad_records"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        )
        file_stats = materialize(file_stats)
        rejected_files = file_stats.where(col("bad_records") > 0)
        quarantine(warehouse, records.where(is_invalid), load, STAGING_EVENTS.name)
        valid_df = scratch.keep(skew_join(records, rejected_files, "file_path", "anti"))
        append_with_ids(staging_table, valid_df, load)
    staging_table.analyze()

    is_loaded = col("bad_records") == 0
    return (
        lines.select("file_path")
        .distinct()
        .join(file_stats, "file_path", "left")
        .fillna(0, ["records", "bad_records"])
        .select(
            "file_path",
            when(is_loaded, "loaded").otherwise("refused").alias("status"),
            "records",
            "bad_records",
            "first_bad_line",
            when(is_loaded, col("records")).otherwise(0).alias("rows_loaded"),
        )
    )


@job(staging_sql.STAGED_LOG_LINES)
def load_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log and return each staged event with its source file and line number."""
    lines = datasets.log_lines(spark, data_dir)
    layouts = datasets.log_layouts(spark, data_dir)
    staging_table = stage_log_lines(Warehouse.temporary(spark), lines, layouts)
    return staging_table.read(hidden=True).select(
        "file_path", "line_no", *STAGING_EVENTS.columns
    )


@job(staging_sql.STAGED_SONG_FILES)
def load_song_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw song files and return each staged song with its source file."""
    staging_table = stage_song_files(
        Warehouse.temporary(spark), datasets.song_files(spark, data_dir)
    )
    return staging_table.read(hidden=True).select("file_path", *STAGING_SONGS.columns)


@job(staging_sql.LOG_FILE_STATUSES)
def load_log_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only fully valid raw log files and return the load status of every file."""
    lines = datasets.log_lines(spark, data_dir)
    layouts = datasets.log_layouts(spark, data_dir)
    return stage_valid_log_files(Warehouse.temporary(spark), lines, layouts)
