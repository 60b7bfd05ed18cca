"""Load, maintain and query a music-listening warehouse."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import all_jobs
from playmart.plans import arrivals
from playmart.plans.builds import build_load_report
from playmart.plans.derived import DERIVED_TABLES, publish_derived
from playmart.plans.incremental import update_star
from playmart.plans.loading import LoadRefused
from playmart.plans.refresh import load_json, refresh, reset
from playmart.plans.upkeep import erase
from playmart.plans.upserts import merge_songs, merge_users, start_songs
from playmart.reports.top import REPORT_SIZE, stored_top_songs, stored_top_users
from playmart.schema import STAGING_EVENTS, WAREHOUSE_TABLES
from playmart.sources import datasets, json_files
from playmart.sources.records import Layouts, maps_every_column
from playmart.storage.paths import SharedPath
from playmart.storage.warehouse import Warehouse
from playmart.streaming import counts, feedback, tables, visits
from playmart.streaming.runner import (
    read_file_path_stream,
    read_parquet_stream,
    start_stream,
)

REPORTS = {"top-users": stored_top_users, "top-songs": stored_top_songs}

# Streams of Parquet rows: what each does with a batch, and the rows it expects.
ROW_STREAMS = {
    "songplays": (arrivals.add_log_rows, datasets.ACTIVITY_LOG),
    "artists": (tables.merge_artists, datasets.CATALOG_UPDATES),
    "hourly-activity": (counts.count_hourly_activity, datasets.ACTIVITY_LOG),
    "trending-artists": (counts.count_artist_windows, datasets.ACTIVITY_LOG),
    "visits": (visits.update_visits, datasets.ACTIVITY_LOG),
    "feedback": (feedback.update_feedback, datasets.ACTIVITY_LOG),
}
RAW_LOG_STREAM = "raw-log"


class UsageError(Exception):
    """The arguments name something that cannot be used."""


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("playmart").getOrCreate()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark(), args.warehouse, args.database, args.buckets)


def _get_json_paths(args: argparse.Namespace) -> Sequence[str]:
    if not args.json_paths:
        return json_files.DEFAULT_JSON_PATHS
    paths = json_files.read_json_paths(_get_spark(), args.json_paths)
    if not maps_every_column(paths):
        columns = ", ".join(STAGING_EVENTS.data_columns)
        raise UsageError(f"{args.json_paths} must list one path for each of: {columns}")
    return paths


def _read_raw_json(args: argparse.Namespace) -> tuple[DataFrame, Layouts, DataFrame]:
    return json_files.read_raw_json(
        _get_spark(), args.logs, args.songs, _get_json_paths(args)
    )


def _reset(args: argparse.Namespace) -> None:
    """Drop the staging and star tables and create them empty."""
    reset(_get_warehouse(args))


def _load(args: argparse.Namespace) -> DataFrame:
    """Append raw JSON to staging, and the star rows of everything staged to the star."""
    warehouse = _get_warehouse(args)
    load_json(warehouse, *_read_raw_json(args), load=args.load, strict=args.strict)
    return build_load_report(warehouse, WAREHOUSE_TABLES).orderBy("load_order")


def _refresh(args: argparse.Namespace) -> DataFrame:
    """Reset the warehouse, then load it."""
    report = refresh(
        _get_warehouse(args), *_read_raw_json(args), load=args.load, strict=args.strict
    )
    return report.orderBy("load_order")


def _add(args: argparse.Namespace) -> DataFrame:
    """Add the raw JSON files that are new to staging and the star. Safe to repeat."""
    warehouse = _get_warehouse(args)
    arrivals.ingest_new_files_from_folders(
        warehouse, args.logs, args.songs, _get_json_paths(args)
    )
    return build_load_report(warehouse, WAREHOUSE_TABLES).orderBy("load_order")


def _retry(args: argparse.Namespace) -> DataFrame:
    """Parse the quarantined log lines again with new JSON paths, and load the sound ones."""
    warehouse = _get_warehouse(args)
    layouts = datasets.log_layouts(_get_spark(), args.data_dir) if args.data_dir else {}
    arrivals.retry_quarantine(
        warehouse, {json_files.DEFAULT_LAYOUT: _get_json_paths(args), **layouts}
    )
    update_star(warehouse)
    return build_load_report(warehouse, WAREHOUSE_TABLES).orderBy("load_order")


def _update(args: argparse.Namespace) -> None:
    """Add some typed log days, and new catalog records, to staging, star and current users."""
    first, last = args.day, args.until or args.day
    log, catalog = datasets.log_and_catalog(_get_spark(), args.data_dir)
    days = log.where(log.log_date.between(first, last))
    warehouse = _get_warehouse(args)
    arrivals.ingest_catalog_records(warehouse, catalog)
    arrivals.ingest_new_log_dates(warehouse, days)
    merge_users(warehouse, days)


def _backfill(args: argparse.Namespace) -> None:
    """Add the catalog updates to staging, the star and the current songs, also for past plays."""
    catalog = datasets.song_catalog(_get_spark(), args.data_dir)
    updates = datasets.catalog_updates(_get_spark(), args.data_dir)
    warehouse = _get_warehouse(args)
    start_songs(warehouse, catalog)
    merge_songs(warehouse, updates)
    arrivals.ingest_catalog_records(
        warehouse, catalog.unionByName(updates, allowMissingColumns=True)
    )


def _publish(args: argparse.Namespace) -> None:
    """Build the cleaned, historical and summary tables and store them beside the star."""
    publish_derived(_get_warehouse(args), args.data_dir, args.table or DERIVED_TABLES)


def _sql(args: argparse.Namespace) -> DataFrame:
    """Run SQL on the stored tables."""
    query = args.query or SharedPath(_get_spark(), args.file).read_text()
    return _get_warehouse(args).sql(query)


def _report(args: argparse.Namespace) -> DataFrame:
    """Run a standing report on the stored star."""
    return REPORTS[args.name](_get_warehouse(args), args.limit)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a stream from a folder in which files arrive."""
    if args.name == RAW_LOG_STREAM:
        source = read_file_path_stream(_get_spark(), args.inbox)
        handle = partial(tables.ingest_log_files, json_paths=_get_json_paths(args))
    else:
        handle, schema = ROW_STREAMS[args.name]
        source = read_parquet_stream(_get_spark(), args.inbox, schema)
    start_stream(
        _get_warehouse(args), args.name, source, handle, every=args.every
    ).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a table's many small loads as one."""
    table = _get_warehouse(args).find(args.table)
    if table is None:
        raise UsageError(f"{args.warehouse} has no table {args.table}")
    table.compact()


def _retired(args: argparse.Namespace) -> None:
    """List the folders of dropped, replaced and compacted rows, which can be removed."""
    for folder in _get_warehouse(args).retired_folders():
        print(folder)


def _erase(args: argparse.Namespace) -> None:
    """Erase accounts from staging, star and rejected rows; lists old folders left to remove."""
    left = erase(_get_warehouse(args), _get_spark().read.parquet(args.users))
    if left:
        print("playmart: erased rows stay on disk until you remove:", file=sys.stderr)
        print(*left, sep="\n")


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs that run on a folder of input tables."""
    for name, job in all_jobs().items():
        print(f"{name:28}{job.summary}")


def _run(args: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of input tables."""
    job = all_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job {args.job}; the jobs command lists them")
    return job.run(_get_spark(), args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="folder that holds the tables")
    warehouse.add_argument(
        "--database", help="name under which Spark's catalog lists them"
    )
    warehouse.add_argument(
        "--buckets", type=int, help="buckets of newly created tables"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    output.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--data-dir", required=True, help="folder that holds <table>.parquet"
    )

    paths = argparse.ArgumentParser(add_help=False)
    paths.add_argument(
        "--json-paths", help="file that lists the JSON path of each log column"
    )

    folders = argparse.ArgumentParser(add_help=False, parents=[paths])
    folders.add_argument("--logs", required=True, help="folder of JSON Lines log files")
    folders.add_argument(
        "--songs", required=True, help="folder of one-object JSON song files"
    )

    raw = argparse.ArgumentParser(add_help=False, parents=[folders])
    raw.add_argument("--load", help="name of this load; load again under it to resume")
    raw.add_argument("--strict", action="store_true", help="stop at the first bad row")

    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        summary = handler.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(handler=handler)
        return added

    command(_reset, warehouse)
    command(_load, warehouse, raw, output)
    command(_refresh, warehouse, raw, output)
    command(_add, warehouse, folders, output)
    retry = command(_retry, warehouse, paths, output)
    retry.add_argument(
        "--data-dir", help="folder whose log_paths.parquet names further layouts"
    )

    update = command(_update, warehouse, inputs)
    update.add_argument(
        "--day", required=True, type=dt.date.fromisoformat, help="log day to add"
    )
    update.add_argument(
        "--until", type=dt.date.fromisoformat, help="last day, to add several"
    )
    command(_backfill, warehouse, inputs)
    publish = command(_publish, warehouse, inputs)
    publish.add_argument(
        "--table", action="append", choices=DERIVED_TABLES, help="default: all"
    )

    statement = command(_sql, warehouse, output).add_mutually_exclusive_group(
        required=True
    )
    statement.add_argument("query", nargs="?", help="one SQL statement")
    statement.add_argument("--file", help="file that holds the statement")

    report = command(_report, warehouse, output)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--limit", type=int, default=REPORT_SIZE, help="length of the ranking"
    )

    stream = command(_stream, warehouse, paths)
    stream.add_argument("name", choices=[RAW_LOG_STREAM, *ROW_STREAMS])
    stream.add_argument(
        "inbox", help="folder of JSON Lines files for raw-log, else of Parquet"
    )
    stream.add_argument(
        "--every", help='interval such as "1 minute"; by default catch up and stop'
    )

    command(_compact, warehouse).add_argument("table")
    command(_retired, warehouse)
    command(_erase, warehouse).add_argument(
        "users", help="Parquet table with a user_id column"
    )
    command(_jobs)
    command(_run, inputs, output).add_argument("job")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.handler(args)
    except (LoadRefused, UsageError) as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
