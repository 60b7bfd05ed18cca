"""A Spark database of Parquet tables with atomic, idempotent loads.

Each table is an external Parquet table, ``<name>_files``, with a partition per load, and a view,
``<name>``, that exposes its declared columns::

    <location>/songplays/_definition-....json
    <location>/songplays/_journal/0000000001-append-nightly
    <location>/songplays/load_seq=1/event_period=2021-01-01/part-....parquet

A load is written to its own folder, marked as committed in the journal and only then registered in
the catalog. Loads are named, and a committed load is skipped when it is run again, so a job or
stream recovers by simply rerunning.

Files are never overwritten, and dropping or replacing a table only deletes its rows logically.
:meth:`Warehouse.free` then deletes their folders, but only those written by the same ``Warehouse``
instance; it returns the others for an operator to remove. Each table supports a single writer
process at a time; a load that conflicts with another writer's commit fails instead of committing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playmart.schema import Field, Table
from playmart.storage import layout
from playmart.storage.journal import Action, Entry, Journal
from playmart.storage.layout import LOAD_COLUMN, PERIOD_COLUMN
from playmart.storage.paths import SharedPath
from playmart.storage.scratch import Scratch
from playmart.storage.threads import run_concurrently

logger = logging.getLogger(__name__)

LOADS_PER_MERGE = 6
MAX_CONCURRENT_LOADS = 4


def new_load_name() -> str:
    """Generate a unique load name."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _quote_path(path: SharedPath) -> str:
    return "'{}'".format(str(path).replace("\\", "\\\\").replace("'", "\\'"))


def _default_bucket_count(spark: SparkSession) -> int:
    """Return one bucket per core, or the shuffle partition count under dynamic allocation.

    With dynamic allocation, the cluster may have few cores at the time a table is created.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sparkContext.defaultParallelism


class StoredTable:
    """A warehouse table. Use :meth:`Warehouse.table` to get an instance."""

    def __init__(
        self, warehouse: Warehouse, table_def: Table, buckets: int, journal: Journal
    ):
        self.spark = warehouse.spark
        self._audits = warehouse.audits
        self._written = warehouse.written
        self._analyzed: int | None = None
        self.journal = journal
        self.declared = table_def
        self.buckets = buckets
        self.folder = warehouse.location / table_def.name
        self.view_name = f"{warehouse.name}.{table_def.name}"
        self.files_name = f"{self.view_name}_files"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.files_name} "
            f"{layout.build_table_ddl(table_def, buckets)} LOCATION {_quote_path(self.folder)}"
        )
        self._publish(journal.visible)

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return load in self.journal.loads

    def loads(self) -> list[str]:
        """Return the names of the visible loads, oldest first."""
        return [entry.load for entry in self.journal.visible]

    def loads_lacking(self, is_processed: Callable[[str], bool]) -> list[str]:
        """Return the names of the visible loads that have not been processed.

        A load counts as processed if its own name or all its pre-compaction names pass the check.
        """
        return [
            entry.load
            for entry, source_loads in self.journal.origins.items()
            if not (is_processed(entry.load) or all(map(is_processed, source_loads)))
        ]

    def load_folders(self) -> list[str]:
        """Return the folder paths of the visible loads."""
        return [str(self._load_folder(entry.number)) for entry in self.journal.visible]

    def append(
        self,
        df: DataFrame,
        load: str | None = None,
        *,
        gathered: bool = False,
        meanwhile: Callable[[], None] | None = None,
    ) -> None:
        """Append rows, matching columns by name.

        If the table has a key, this is an upsert and ``df`` must have one row per key.

        Args:
            gathered: Whether ``df`` is already partitioned so that each partition covers only a few
                buckets or one sort range.
            meanwhile: Callback run concurrently with the write. The load commits only after it
                succeeds.
        """
        self._commit(df, Action.APPEND, load or new_load_name(), gathered, meanwhile)

    def append_all(self, loads: Mapping[str, DataFrame]) -> None:
        """Append each named load as in :meth:`append`, committing in order once all are written.

        Several loads are written concurrently so that cores do not idle on a load's largest bucket.
        """
        pending = [load for load in loads if not self.has_load(load)]
        entries = [
            Entry(n, Action.APPEND, load)
            for load, n in zip(pending, self._free_numbers())
        ]
        write_tasks = [
            partial(
                self._write,
                loads[entry.load],
                str(self._load_folder(entry.number)),
                False,
            )
            for entry in entries
        ]
        run_concurrently(self.spark, *write_tasks, at_once=MAX_CONCURRENT_LOADS)
        for entry in entries:
            self._record(entry)

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Replace the table's contents. Readers see the old rows until the load commits."""
        self._commit(df, Action.REPLACE, load or new_load_name())

    def compact(
        self, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact all loads into one, preserving ids and load names. Optionally filter the rows."""
        if len(self.journal.visible) > (0 if filter_fn else 1):
            df = self.read(hidden=True)
            self._merge(self.journal.visible, filter_fn(df) if filter_fn else df)

    def sift(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Filter as in :meth:`compact`, but file by file. ``filter_fn`` must not shuffle."""
        if self.journal.visible:
            is_bucketed = bool(self.declared.distribute_by)
            with layout.file_by_file(self.spark):
                self._merge(
                    self.journal.visible, filter_fn(self.read(hidden=True)), is_bucketed
                )

    def compact_recent(self, fan_in: int = LOADS_PER_MERGE) -> None:
        """Run size-tiered compaction: merge the newest ``fan_in`` loads while similar in size.

        When called between batches, this keeps both the number of loads and the write amplification
        logarithmic in the number of batches.
        """
        while len(recent_entries := self.journal.visible[-fan_in:]) == fan_in:
            sizes = [len(self.journal.origins[entry]) for entry in recent_entries]
            if sizes[0] >= fan_in * sizes[-1]:
                return
            condition = layout.build_partition_filter(
                [entry.number for entry in recent_entries]
            )
            query = layout.build_latest_rows_query(
                self.declared, self.files_name, condition, fan_in
            )
            self._merge(recent_entries, self.spark.sql(query))
            self.forget_replaced()

    def analyze(self) -> None:
        """Refresh the catalog statistics used by the optimiser, if they are stale."""
        if self._analyzed == self.journal.last_number:
            return
        self.forget_replaced()
        columns = ", ".join(f"`{name}`" for name in self.declared.columns)
        self.spark.sql(
            f"ANALYZE TABLE {self.files_name} COMPUTE STATISTICS FOR COLUMNS {columns}"
        )
        self._analyzed = self.journal.last_number

    def forget_replaced(self) -> None:
        """Drop replaced loads from the catalog, invalidating snapshots that still read them."""
        self._alter_partitions("DROP IF EXISTS", ", ", self.journal.replaced)

    def read(
        self,
        *,
        load: str | None = None,
        among: Collection[str] | None = None,
        periods: Sequence[dt.date] | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later loads.

        Args:
            load: Read only the rows written by this load.
            among: Read only the visible loads with these names (see :meth:`loads`).
            periods: Read only the partitions that start on these dates.
            narrow: Filters rows to the required keys. It is applied directly to the scan, before
                a keyed table is sorted to find the latest row per key.
            hidden: Include the internal metadata columns.
        """
        if load is not None and load not in self.loads():
            raise KeyError(f"{self.view_name} holds no load named {load!r}")
        among = among if load is None else [load]
        load_seqs = [
            e.number for e in self.journal.visible if among is None or e.load in among
        ]
        query_args = (
            layout.build_partition_filter(load_seqs, periods),
            len(load_seqs),
            hidden,
        )
        if narrow is None:
            return self.spark.sql(
                layout.build_visible_rows_query(
                    self.declared, self.files_name, *query_args
                )
            )
        query = layout.build_visible_rows_query(self.declared, "{scan}", *query_args)
        return self.spark.sql(query, scan=narrow(self.spark.table(self.files_name)))

    def _merge(
        self, entries: list[Entry], df: DataFrame, gathered: bool = False
    ) -> None:
        load = f"{entries[0].number}..{self.journal.last_number + 1}"
        self._commit(df, Action.MERGE, load, gathered)

    def _load_folder(self, load_seq: int) -> SharedPath:
        return self.folder / f"{LOAD_COLUMN}={load_seq}"

    def _free_numbers(self) -> Iterator[int]:
        """Yield the next load numbers, skipping any with a folder left by an interrupted write."""
        return (
            n
            for n in count(self.journal.last_number + 1)
            if not self._load_folder(n).exists()
        )

    def _write(self, df: DataFrame, folder: str, gathered: bool) -> None:
        writer = layout.arranged_writer(df, self.declared, self.buckets, gathered)
        if self.declared.compression:
            writer = writer.option("compression", self.declared.compression)
        if self.declared.distribute_by:
            # Bucketed writes require a named table. It is external, so dropping it keeps the files.
            temp_table = f"{self.files_name}_{uuid.uuid4().hex}"
            writer.option("path", folder).saveAsTable(temp_table)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save(folder)
        self._written.add(folder)

    def _commit(
        self,
        df: DataFrame,
        action: Action,
        load: str,
        gathered: bool = False,
        meanwhile: Callable[[], None] | None = None,
    ) -> None:
        if self.has_load(load):
            return
        load_seq = next(self._free_numbers())
        folder = str(self._load_folder(load_seq))
        if meanwhile:
            run_concurrently(
                self.spark, lambda: self._write(df, folder, gathered), meanwhile
            )
        else:
            self._write(df, folder, gathered)
        self._record(Entry(load_seq, action, load))

    def _record(self, entry: Entry) -> None:
        for audit in self._audits:
            audit(self, str(self._load_folder(entry.number)))
        self.journal.record(entry)
        self._publish([entry])
        logger.info("Committed load %s to %s", entry.load, self.view_name)

    def _publish(self, entries: list[Entry]) -> None:
        self._alter_partitions("ADD IF NOT EXISTS", " ", entries)
        load_seqs = [entry.number for entry in self.journal.visible]
        condition = layout.build_partition_filter(load_seqs)
        query = layout.build_visible_rows_query(
            self.declared, self.files_name, condition, len(load_seqs), False
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name} AS {query}")

    def _alter_partitions(
        self, operation: str, separator: str, entries: list[Entry]
    ) -> None:
        partitions = [
            f"PARTITION ({spec})" for entry in entries for spec in self._specs(entry)
        ]
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.files_name} {operation} {separator.join(partitions)}"
            )

    def _specs(self, entry: Entry) -> list[str]:
        load_spec = f"{LOAD_COLUMN} = {entry.number}"
        if not self.declared.event_time:
            return [load_spec]
        return [
            f"{load_spec}, {PERIOD_COLUMN} = '{name.partition('=')[2]}'"
            for name in self._load_folder(entry.number).names()
            if name.startswith(f"{PERIOD_COLUMN}=")
        ]


class Warehouse:
    """The tables under one location, registered as a Spark database.

    Args:
        location: Any folder that Spark can write to.
        name: Database name. By default it is derived from the location.
        buckets: Bucket count for newly created tables. Defaults to one per core.

    Attributes:
        audits: Pre-commit hooks, called with the table and the load folder once a load's files are
            written. If a hook raises, the load is aborted and never becomes visible.
        written: The load folders written by this instance, which are the only ones it may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = SharedPath(spark, location)
        digest = hashlib.sha256(str(self.location).encode()).hexdigest()
        self.name = name or f"playmart_{digest[:12]}"
        self.buckets = buckets or _default_bucket_count(spark)
        self.written: set[str] = set()
        self.audits: list[Callable[[StoredTable, str], None]] = []
        self._tables: dict[str, StoredTable] = {}
        if not re.fullmatch(r"[A-Za-z_]\w*", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} is not a valid database name")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_path(self.location)}"
        )
        if name:
            db_location = dict(spark.sql(f"DESCRIBE DATABASE {name}").collect())[
                "Location"
            ]
            if str(SharedPath(spark, unquote(db_location))) != str(self.location):
                raise ValueError(f"Database {name} already belongs to {db_location}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse that lasts until the Spark application ends."""
        return cls(spark, str(Scratch(spark).folder))

    def table(self, table_def: Table) -> StoredTable:
        """Return the stored table, creating an empty one only if it does not exist."""
        table = self.find(table_def.name) or self._create(table_def)
        if table.declared != table_def:
            raise ValueError(f"{table.view_name} was created with another definition")
        return table

    def find(self, name: str) -> StoredTable | None:
        """Return the named table with its original definition, or None if it does not exist."""
        cached_table = self._tables.get(name)
        if cached_table and not cached_table.journal.is_stale():
            return cached_table
        journal = self._journal(name)
        if cached_table and cached_table.journal.created != journal.created:
            self._forget(name)
        if journal.created is None:
            return None
        metadata = json.loads(self._definition_file(name, journal.created).read_text())
        saved_def = metadata["table"]
        fields = tuple(Field(**field) for field in saved_def["fields"])
        table_def = Table(
            **saved_def | {"fields": fields, "key": tuple(saved_def["key"])}
        )
        self._tables[name] = StoredTable(self, table_def, metadata["buckets"], journal)
        return self._tables[name]

    def tables(self) -> list[StoredTable]:
        """Return all tables at the location, including those created by other processes."""
        candidates = [self.find(name) for name in self.location.names()]
        return [table for table in candidates if table]

    def open_tables(self) -> list[StoredTable]:
        """Return the tables that this instance has opened."""
        return [table for table in map(self.find, list(self._tables)) if table]

    def drop(self, table_def: Table) -> None:
        """Drop the table with this name if it exists, regardless of its stored definition."""
        journal = self._journal(table_def.name)
        self._forget(table_def.name)
        if journal.created is not None:
            journal.record(Entry(journal.last_number + 1, Action.DROP, ""))

    def retired_folders(self) -> list[str]:
        """Return the orphaned load folders: those dropped, replaced or never committed."""
        orphaned_folders = []
        for name in self.location.names():
            journal = self._journal(name)
            visible_seqs = {entry.number for entry in journal.visible}
            for folder in (self.location / name).names():
                match = re.fullmatch(rf"{LOAD_COLUMN}=(\d+)", folder)
                # A load number past the last journal entry may belong to a write in progress.
                if (
                    match
                    and int(match[1]) not in visible_seqs
                    and int(match[1]) <= journal.last_number
                ):
                    orphaned_folders.append(str(self.location / name / folder))
        return orphaned_folders

    def free(self) -> list[str]:
        """Delete the orphaned folders written by this instance and return the remaining ones.

        The returned folders are no longer referenced, so an operator may remove them. Call this
        only when no reader needs a snapshot from before the last drop, replacement or compaction.
        """
        for table in self.open_tables():
            table.forget_replaced()
        orphaned_folders = self.retired_folders()
        remaining_folders = [
            folder for folder in orphaned_folders if folder not in self.written
        ]
        for folder in self.written.intersection(orphaned_folders):
            path = SharedPath(self.spark, folder)
            path.file_system.delete(path.hadoop_path, True)
            self.written.remove(folder)
        return remaining_folders

    def publish(
        self, name: str, df: DataFrame, sort_by: str | None = None
    ) -> DataFrame:
        """Replace a derived table's contents with a job's result and return the stored rows."""
        fields = tuple(Field(column, type_name) for column, type_name in df.dtypes)
        compression = None if sort_by else "zstd"  # Sorted tables are used for lookups.
        table = self.table(
            Table(name, fields, sort_by=sort_by, compression=compression)
        )
        table.replace(df)
        return table.read()

    def sql(self, query: str, args: dict[str, object] | None = None) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this warehouse.

        ``args`` binds named parameters such as ``:level``.
        """
        self.tables()
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql(query, args)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def row_counts(self, tables: Sequence[Table], name: str) -> DataFrame:
        """Return each ``table_name`` with its committed row count in the column ``name``."""
        count_dfs = [
            self.table(table)
            .read()
            .select(lit(table.name).alias("table_name"), F.count("*"))
            for table in tables
        ]
        return reduce(DataFrame.union, count_dfs).toDF("table_name", name)

    def _forget(self, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}.{name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{name}_files")
        self._tables.pop(name, None)

    def _journal(self, name: str) -> Journal:
        return Journal(self.location / name)

    def _definition_file(self, name: str, create_entry: Entry) -> SharedPath:
        return self.location / f"{name}/_definition-{create_entry.load}.json"

    def _create(self, table_def: Table) -> StoredTable:
        journal = self._journal(table_def.name)
        entry = Entry(journal.last_number + 1, Action.CREATE, new_load_name())
        metadata = {"table": dataclasses.asdict(table_def), "buckets": self.buckets}
        self._definition_file(table_def.name, entry).write_new(
            json.dumps(metadata, indent=2)
        )
        journal.record(entry)
        self._tables[table_def.name] = StoredTable(
            self, table_def, self.buckets, journal
        )
        return self._tables[table_def.name]
