"""Full warehouse refresh: reset the tables, load staging and populate the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import job
from playmart.operators.numbering import can_number_without_copy
from playmart.plans import refresh_sql
from playmart.plans.builds import fill_star, build_load_report
from playmart.plans.loading import append_with_ids
from playmart.plans.staging import stage_log_lines, stage_song_files
from playmart.schema import (
    REJECT_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    WAREHOUSE_TABLES,
)
from playmart.sources import datasets
from playmart.sources.records import Layouts
from playmart.storage.layout import file_by_file
from playmart.storage.scratch import DENSE_FILE_ROWS, Scratch
from playmart.storage.warehouse import Warehouse, new_load_name

logger = logging.getLogger(__name__)

_ALL_TABLES = WAREHOUSE_TABLES + REJECT_TABLES

# Up to this bucket count, each task has enough rows to write a file per bucket without a shuffle.
_SMALL_BUCKET_COUNT = 32


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing staging, star and reject tables, leaving existing tables unchanged."""
    for table in _ALL_TABLES:
        warehouse.table(table)


def reset(warehouse: Warehouse) -> None:
    """Drop and recreate the staging, star and reject tables.

    Failed statements are logged and the remaining ones still run. All failures are then raised
    together, so that no load runs against a partially reset warehouse. On success, the dropped
    tables' files are deleted where :meth:`Warehouse.free` is allowed to do so.
    """
    failures = []
    for action, operation in (("drop", warehouse.drop), ("create", warehouse.table)):
        for table in _ALL_TABLES:
            try:
                operation(table)
            except Exception as error:
                logger.error("Could not %s %s: %s", action, table.name, error)
                error.add_note(f"while trying to {action} {table.name}")
                failures.append(error)
    if failures:
        raise ExceptionGroup(f"The reset of {warehouse.name} is incomplete", failures)
    if unused_dirs := warehouse.free():
        logger.warning(
            "%d folders of earlier runs are unused; see the retired command",
            len(unused_dirs),
        )


def load_json(
    warehouse: Warehouse,
    lines: DataFrame,
    layouts: Layouts,
    files: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
) -> None:
    """Stage raw log lines and song files, then append star rows built from all staged data.

    Each of the seven tables commits independently and the first error aborts the run. To resume,
    call again with the same ``load`` name. A new name appends all the data again; see
    :mod:`playmart.plans.arrivals` for incremental loads.
    """
    load = load or new_load_name()
    events = stage_log_lines(warehouse, lines, layouts, load=load, strict=strict)
    songs = stage_song_files(warehouse, files, load=load, strict=strict)
    fill_star(warehouse, events.read(), songs.read(), load=load, strict=strict)


def load_typed(
    warehouse: Warehouse,
    log: DataFrame,
    catalog: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
    from_files: bool = False,
) -> None:
    """Load an already typed log and catalog, following the same steps as :func:`load_json`.

    Rows are staged unchanged, except that events get newly generated ids, which requires copying
    the log first. Set ``from_files`` if the log is a plain scan of immutable Parquet files; it is
    then copied only if those files are unsuitable for per-file id assignment and sorting.
    """
    load = load or new_load_name()
    events = warehouse.table(STAGING_EVENTS)
    songs = warehouse.table(STAGING_SONGS)
    if not events.has_load(load):
        with Scratch(warehouse.spark) as scratch:
            events_df = log.select(*STAGING_EVENTS.data_columns)
            if not (from_files and can_number_without_copy(log, DENSE_FILE_ROWS)):
                events_df = scratch.keep(events_df, dense=True)
            with file_by_file(warehouse.spark):
                append_with_ids(
                    events,
                    events_df,
                    load,
                    gathered=events.buckets <= _SMALL_BUCKET_COUNT,
                )
    with file_by_file(warehouse.spark):
        songs.append(catalog, load, gathered=songs.buckets <= _SMALL_BUCKET_COUNT)
    fill_star(warehouse, events.read(), songs.read(), load=load, strict=strict)


def refresh(
    warehouse: Warehouse,
    lines: DataFrame,
    layouts: Layouts,
    files: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from raw JSON, replacing existing data, and return the load report.

    To load directories, call ``refresh(warehouse, *read_raw_json(spark, logs, songs, paths))``
    with :func:`playmart.sources.json_files.read_raw_json`, or use the ``refresh`` command.
    """
    reset(warehouse)
    load_json(warehouse, lines, layouts, files, load=load, strict=strict)
    return build_load_report(warehouse, WAREHOUSE_TABLES)


@job(refresh_sql.REFRESH_ROW_COUNTS)
def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from raw JSON and return written and rejected row counts per table."""
    return refresh(Warehouse.temporary(spark), *datasets.raw_json(spark, data_dir))
