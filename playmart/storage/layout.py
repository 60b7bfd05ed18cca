"""Build Parquet writers and catalog definitions from a table's declared layout."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    trunc,
    xxhash64,
)

from playmart.functions.clock import utc_date
from playmart.schema import Field, Table

LOAD_COLUMN = "load_seq"
PERIOD_COLUMN = "event_period"

# Partition dates are clamped to this range, so outliers land in the first or last partition.
FIRST_DAY = dt.date(1970, 1, 1)
LAST_DAY = dt.date(2100, 1, 1)

# Tombstone flag: in a keyed table, a flagged row deletes its key instead of upserting it.
DELETED = Field("is_deleted", "boolean", hidden=True)


def event_day(table: Table) -> Column:
    """Return the UTC date of a row's event time."""
    if table.field(table.event_time).type == "bigint":
        return utc_date(table.event_time)
    return col(table.event_time).cast("date")


def _period_start(table: Table, day: Column) -> Column:
    clamped_day = least(greatest(day, lit(FIRST_DAY)), lit(LAST_DAY))
    return trunc(clamped_day, table.period)


def get_affected_periods(
    table: Table, rows: DataFrame, *date_columns: Column
) -> list[dt.date]:
    """Collect the start dates of partitions covering ``date_columns`` (a few thousand at most)."""
    period_starts = rows.select(
        explode(array(*[_period_start(table, day) for day in date_columns]))
    )
    return sorted(start for (start,) in period_starts.distinct().collect())


def _stored_fields(table: Table) -> tuple[Field, ...]:
    return (*table.fields, DELETED) if table.key else table.fields


def build_table_ddl(table: Table, buckets: int) -> str:
    """Build the ``CREATE TABLE`` clauses for columns, partitioning, bucketing and sort order."""
    partition_columns = {LOAD_COLUMN: "int"} | (
        {PERIOD_COLUMN: "date"} if table.event_time else {}
    )
    columns = {
        field.name: field.type for field in _stored_fields(table)
    } | partition_columns
    clauses = [
        "({})".format(
            ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())
        ),
        f"USING parquet PARTITIONED BY ({', '.join(partition_columns)})",
    ]
    if table.distribute_by:
        sort_clause = f"SORTED BY (`{table.sort_by}`)" if table.sort_by else ""
        clauses.append(
            f"CLUSTERED BY (`{table.distribute_by}`) {sort_clause} INTO {buckets} BUCKETS"
        )
    return " ".join(clauses)


def build_partition_filter(
    load_seqs: Sequence[int], periods: Sequence[dt.date] | None = None
) -> str:
    """Build a SQL predicate for the given load sequence numbers and, optionally, periods."""
    if not load_seqs or (periods is not None and not periods):
        return "false"
    condition = f"{LOAD_COLUMN} IN ({', '.join(map(str, load_seqs))})"
    if periods:
        date_literals = ", ".join(f"DATE '{start}'" for start in periods)
        condition += f" AND {PERIOD_COLUMN} IN ({date_literals})"
    return condition


def build_latest_rows_query(
    table: Table, files_table: str, condition: str, num_loads: int
) -> str:
    """Build SQL for the latest row per key, including tombstones; unkeyed tables keep all rows."""
    if not table.key or num_loads <= 1:
        return f"SELECT * FROM {files_table} WHERE {condition}"
    key_columns = ", ".join(f"`{name}`" for name in table.key)
    return f"""
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY {LOAD_COLUMN} DESC) AS age
            FROM {files_table} WHERE {condition}
        ) WHERE age = 1
    """


def build_visible_rows_query(
    table: Table, files_table: str, condition: str, num_loads: int, hidden: bool
) -> str:
    """Build SQL for the current, non-deleted rows in the partitions matching ``condition``."""
    columns = ", ".join(
        f"`{field.name}`" for field in table.fields if hidden or not field.hidden
    )
    tombstone_filter = f"WHERE {DELETED.name} IS NOT TRUE" if table.key else ""
    return f"SELECT {columns} FROM ({build_latest_rows_query(table, files_table, condition, num_loads)}) {tombstone_filter}"


def repartition_by_bucket(rows: DataFrame, table: Table, buckets: int) -> DataFrame:
    """Repartition rows by bucket, splitting oversized buckets across multiple tasks."""
    return rows.hint("rebalance", buckets, table.distribute_by)


@contextmanager
def file_by_file(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each task to one input file, so it sorts at most one file's rows."""
    conf_key = "spark.sql.files.openCostInBytes"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def arranged_writer(
    rows: DataFrame, table: Table, buckets: int, gathered: bool = False
) -> DataFrameWriter:
    """Return a writer that applies the table's partitioning, bucketing and sort order.

    To prevent a hot key from overloading one task, buckets and time partitions are shuffled with
    ``REBALANCE``, which splits oversized ones, and range partitioning may split equal sort keys.
    Set ``gathered`` to skip the shuffle for rows already partitioned by bucket or sort range.
    """
    input_columns = set(rows.columns)
    rows = rows.select(
        *[
            (
                lit(None)
                if field.hidden and field.name not in input_columns
                else col(field.name)
            )
            .cast(field.type)
            .alias(field.name)
            for field in _stored_fields(table)
        ]
    )
    partition_columns = [PERIOD_COLUMN] if table.event_time else []
    if partition_columns:
        rows = rows.withColumn(PERIOD_COLUMN, _period_start(table, event_day(table)))

    if table.distribute_by:
        rows = rows if gathered else repartition_by_bucket(rows, table, buckets)
        writer = rows.write.bucketBy(buckets, table.distribute_by)
        if table.sort_by:
            writer = writer.sortBy(table.sort_by)
        return writer.format("parquet").partitionBy(*partition_columns)

    if partition_columns:
        rows = rows.hint("rebalance", PERIOD_COLUMN)
    elif table.sort_by and not gathered:
        rows = rows.repartitionByRange(table.sort_by, xxhash64(*rows.columns))
    if table.sort_by:
        rows = rows.sortWithinPartitions(*partition_columns, table.sort_by)
    return rows.write.format("parquet").partitionBy(*partition_columns)
