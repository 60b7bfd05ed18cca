"""Incremental ingestion of raw or typed data, keeping the star schema in sync.

All data passes through staging, so staging always holds the log and catalog that the star schema
was built from. Each function is idempotent: it skips data that is already ingested and first
completes any work left by an interrupted run, so it is safe to rerun at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, when

from playmart.jobs import job
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.plans import arrivals_sql
from playmart.plans.builds import build_load_report
from playmart.plans.incremental import update_star
from playmart.plans.loading import append_with_ids, next_id, filter_new_rows
from playmart.plans.staging import stage_log_lines, stage_records
from playmart.schema import (
    QUARANTINE,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    PROCESSED_FILES,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.sources import datasets, json_files, records
from playmart.sources.records import LOG_SOURCE, SONG_SOURCE, Layouts
from playmart.storage.scratch import Scratch, materialize
from playmart.storage.warehouse import Warehouse, new_load_name

_SOURCES = {STAGING_EVENTS: LOG_SOURCE, STAGING_SONGS: SONG_SOURCE}
_LINE_KEY_COLUMNS = ["file_path", "line_no"]

# The first run of ``incremental_refresh`` gets the log and song files that sort before these paths.
FIRST_LOGS_BEFORE = "activity/2021/02"
FIRST_SONGS_BEFORE = "songs/8"


def taken_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each ``file_path`` processed for a staging table, including fully rejected files.

    The processed-files table is backfilled from committed loads, so it never lists a file that was
    not loaded.
    """
    processed = warehouse.table(PROCESSED_FILES)
    staging = warehouse.table(table)
    source = _SOURCES[table]
    matches_source = col("source") == source
    for load in staging.loads_lacking(
        lambda name: processed.has_load(f"{name}.{source}")
    ):
        matches_load = col("load").isin(
            staging.journal.origins[staging.journal.loads[load]]
        )
        rejected = (
            warehouse.table(QUARANTINE)
            .read()
            .where(matches_source & matches_load)
            .select("file_path")
        )
        paths = (
            staging.read(load=load, hidden=True)
            .select("file_path")
            .union(rejected)
            .dropna()
        )
        processed.append(
            paths.distinct().withColumn("source", lit(source)), f"{load}.{source}"
        )
    return processed.read().where(matches_source).select("file_path")


def _filter_to_new_files(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame | None:
    """Return the rows from files not yet processed for the table, or None if there are none."""
    input_paths = df.select("file_path").distinct()
    new_paths = materialize(
        input_paths.join(taken_files(warehouse, table), "file_path", "anti")
    )
    return (
        None
        if new_paths.isEmpty()
        else skew_join(df, broadcast_if_small(new_paths), "file_path", "semi")
    )


def _stage_new_records(
    warehouse: Warehouse, table: Table, parsed: DataFrame, load: str
) -> None:
    stage_records(warehouse, table, parsed, load=load, only_new_faults=True).analyze()


def ingest_new_files(
    warehouse: Warehouse, log_lines: DataFrame, layouts: Layouts, song_files: DataFrame
) -> None:
    """Parse and stage new log and song files, then update the star schema.

    Apart from generated ids, all tables and rejected rows then match a full refresh from every
    file received so far.
    """
    load = new_load_name()
    if (
        log_lines := _filter_to_new_files(warehouse, STAGING_EVENTS, log_lines)
    ) is not None:
        _stage_new_records(
            warehouse, STAGING_EVENTS, records.parse_log_lines(log_lines, layouts), load
        )
    if (
        song_files := _filter_to_new_files(warehouse, STAGING_SONGS, song_files)
    ) is not None:
        _stage_new_records(
            warehouse, STAGING_SONGS, records.parse_song_files(song_files), load
        )
    update_star(warehouse)


def ingest_new_files_from_folders(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    json_paths: Sequence[str] = json_files.DEFAULT_JSON_PATHS,
) -> None:
    """Run :func:`ingest_new_files` on two directory trees, without opening processed files."""
    spark = warehouse.spark
    logs = json_files.list_log_files(spark, log_location)
    # Safe to collect: this is a single batch of paths, which the driver holds for the read anyway.
    logs = logs.join(
        taken_files(warehouse, STAGING_EVENTS), "file_path", "anti"
    ).collect()
    songs = json_files.list_song_files(spark, song_location)
    songs = songs.join(taken_files(warehouse, STAGING_SONGS), "file_path", "anti")
    with Scratch(spark) as scratch:
        paths = [json_files.escape_glob(row.path) for row in logs]
        log_lines = json_files.read_log_lines(scratch, paths)
        song_files = scratch.keep(json_files.read_listed_files(songs, song_location))
        ingest_new_files(
            warehouse, log_lines, {json_files.DEFAULT_LAYOUT: json_paths}, song_files
        )


def add_log_rows(warehouse: Warehouse, log: DataFrame, *, load: str) -> None:
    """Stage typed log rows unless ``load`` is already committed, then update the star schema."""
    events = warehouse.table(STAGING_EVENTS)
    if not events.has_load(load):
        partition_path = concat(lit("log_date="), col("log_date")).alias("file_path")
        with Scratch(warehouse.spark) as scratch:
            batch = scratch.keep(
                log.select(*STAGING_EVENTS.data_columns, partition_path)
            )
            append_with_ids(events, batch, load)
    update_star(warehouse)


def ingest_new_log_dates(warehouse: Warehouse, log: DataFrame) -> None:
    """Run :func:`add_log_rows` on the unprocessed ``log_date`` partitions of a typed log."""
    log = log.withColumn("file_path", concat(lit("log_date="), col("log_date")))
    if (new_rows := _filter_to_new_files(warehouse, STAGING_EVENTS, log)) is not None:
        add_log_rows(warehouse, new_rows, load=new_load_name())
    update_star(warehouse)


def ingest_catalog_records(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Stage typed song records not yet in staging, then update the dimension and fact tables."""
    songs = warehouse.table(STAGING_SONGS)
    with Scratch(warehouse.spark) as scratch:
        batch = scratch.keep(catalog.select(*STAGING_SONGS.columns).distinct())
        new_rows = scratch.keep(filter_new_rows(songs, batch, STAGING_SONGS.columns))
        if not new_rows.isEmpty():
            songs.append(new_rows)
    update_star(warehouse)


def retry_quarantine(
    warehouse: Warehouse, layouts: Layouts, *, load: str | None = None
) -> None:
    """Reparse the quarantined log lines with ``layouts`` and stage those that are now valid.

    Invalid lines stay quarantined with their latest rejection reason. A line that is already staged
    is removed from quarantine without being staged again, so a retry that was interrupted between
    its two commits is safe to rerun.
    """
    load = load or new_load_name()
    quarantine = warehouse.table(QUARANTINE)
    events = warehouse.table(STAGING_EVENTS)
    is_log = col("source") == LOG_SOURCE
    with Scratch(warehouse.spark) as scratch:
        log_lines = scratch.keep(
            filter_new_rows(events, quarantine.read().where(is_log), _LINE_KEY_COLUMNS)
        )
        parsed = records.parse_log_lines(log_lines, layouts, carry=["load"])
        valid, invalid = scratch.split(parsed, col("reason").isNotNull())
        append_with_ids(events, valid, load)
        non_log = quarantine.read().where(~is_log)
        quarantine.replace(
            (
                non_log
                if invalid is None
                else non_log.union(invalid.select(*non_log.columns))
            ),
            load,
        )


@job(arrivals_sql.ROW_COUNTS_BY_RUN)
def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a subset of the raw files, then all of them twice; return table row counts per run."""
    log_lines, layouts, song_files = datasets.raw_json(spark, data_dir)
    path = col("file_path")
    warehouse = Warehouse.temporary(spark)
    first_batch = log_lines.where(path < FIRST_LOGS_BEFORE), song_files.where(
        path < FIRST_SONGS_BEFORE
    )
    reports = []
    for run_no, (logs, songs) in enumerate(
        [first_batch, (log_lines, song_files), (log_lines, song_files)], start=1
    ):
        ingest_new_files(warehouse, logs, layouts, songs)
        max_id = lit(None).cast("bigint")
        for table in (STAGING_EVENTS, SONGPLAYS):
            if next_row_id := next_id(warehouse.table(table)):
                max_id = when(
                    col("table_name") == table.name, next_row_id - 1
                ).otherwise(max_id)
        report = build_load_report(warehouse, WAREHOUSE_TABLES)
        reports.append(report.withColumns({"run_no": lit(run_no), "max_id": max_id}))
    previous_count = expr(
        "lag(rows_written, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no)"
    )
    return reduce(DataFrame.union, reports).select(
        "run_no",
        "table_name",
        (col("rows_written") - previous_count).alias("rows_added"),
        col("rows_written").alias("rows_stored"),
        "rows_rejected",
        "max_id",
    )


@job(arrivals_sql.RESTAGED_LINES)
def restage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines with new layouts, retry rejects after each revision; return per-line outcomes."""
    warehouse = Warehouse.temporary(spark)
    layouts = datasets.log_layouts(spark, data_dir)
    log_lines = datasets.rollout_lines(spark, data_dir)
    events = stage_log_lines(warehouse, log_lines, layouts, load="first")
    outcomes = [
        events.read(load="first", hidden=True).withColumn("outcome", lit("loaded"))
    ]
    for revision, updates in [
        *datasets.layout_revisions(spark, data_dir).items(),
        (None, {}),
    ]:
        layouts |= updates
        retry_quarantine(warehouse, layouts, load=f"retry-{revision}")
        outcome_cols = {
            "outcome": lit("restaged"),
            "revision": lit(revision).cast("bigint"),
        }
        outcomes.append(
            events.read(load=f"retry-{revision}", hidden=True).withColumns(outcome_cols)
        )
    outcomes.append(
        warehouse.table(QUARANTINE).read().withColumn("outcome", lit("quarantined"))
    )
    event_cols = ["event_id", "session_id", "ts", "user_id", "page", "artist", "song"]
    all_outcomes = reduce(lambda acc, df: acc.unionByName(df, True), outcomes)
    return all_outcomes.select(
        *_LINE_KEY_COLUMNS, "outcome", "revision", "reason", *event_cols
    )
