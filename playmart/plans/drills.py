"""Simulations of a warehouse reset, a rerun and a restart after failure.

Each runs the real load on real data in a temporary warehouse and reports per-table row counts at
each stage, so operators can preview the effect before doing the same in production.
"""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    map_from_arrays,
    shiftright,
    when,
)

from playmart.jobs import job
from playmart.plans import refresh_sql
from playmart.plans.refresh import create_tables, load_typed, reset
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, USERS, WAREHOUSE_TABLES
from playmart.sources import datasets
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import StoredTable, Warehouse


class SimulatedFailure(Exception):
    """Raised to abort the first attempt of the restart simulation."""


def count_ids(ids: DataFrame) -> DataFrame:
    """Return the exact distinct count and the maximum of ``id`` for each ``table_name``.

    Generated ids are dense, so they are packed into 64-bit bitmaps to reduce the shuffle size.
    """
    return (
        ids.groupBy("table_name", shiftright("id", 6))
        .agg(
            expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"),
            F.max("id").alias("id"),
        )
        .groupBy("table_name")
        .agg(
            F.sum(bit_count("bits")).alias("distinct_ids"), F.max("id").alias("max_id")
        )
    )


@job(refresh_sql.RESET_ROW_COUNTS)
def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the data, reset, and return each table's column count and before/after row counts."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    create_tables(warehouse)
    warehouse.table(STAGING_EVENTS).append(log)
    warehouse.table(STAGING_SONGS).append(catalog)
    create_tables(warehouse)
    counts_before = materialize(warehouse.row_counts(WAREHOUSE_TABLES, "rows_before"))

    reset(warehouse)
    table_names = [table.name for table in WAREHOUSE_TABLES]
    column_counts = [
        len(spark.table(f"{warehouse.name}.{name}").columns) for name in table_names
    ]
    column_count = map_from_arrays(lit(table_names), lit(column_counts))[
        col("table_name")
    ]
    return counts_before.join(
        warehouse.row_counts(WAREHOUSE_TABLES, "rows_after"), "table_name"
    ).select(
        "table_name", column_count.alias("column_count"), "rows_before", "rows_after"
    )


@job(refresh_sql.RERUN_ROW_COUNTS)
def rerun_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice after one reset to show that row counts double while generated ids stay unique."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    reset(warehouse)
    load_typed(warehouse, log, catalog, from_files=True)
    first_counts = warehouse.row_counts(WAREHOUSE_TABLES, "rows_first")
    load_typed(warehouse, log, catalog, from_files=True)
    second_counts = warehouse.row_counts(WAREHOUSE_TABLES, "rows_second")

    id_dfs = [
        warehouse.table(table).read().select(lit(table.name), table.generated_id)
        for table in WAREHOUSE_TABLES
        if table.generated_id
    ]
    id_stats = count_ids(reduce(DataFrame.union, id_dfs).toDF("table_name", "id"))
    return first_counts.join(second_counts, "table_name").join(
        id_stats, "table_name", "left"
    )


@job(refresh_sql.RESTART_ROW_COUNTS)
def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load at ``users``, restart it, and report which attempt committed each table."""

    def fail_on_users_table(table: StoredTable, folder: str) -> None:
        if table.declared == USERS:
            raise SimulatedFailure(f"Stopped before committing {folder}")

    log, catalog = datasets.log_and_catalog(spark, data_dir)
    load = "rehearsal"
    interrupted = Warehouse.temporary(spark)
    interrupted.audits.append(fail_on_users_table)
    reset(interrupted)
    with suppress(SimulatedFailure):
        load_typed(interrupted, log, catalog, load=load, from_files=True)

    # Simulate a new process: the second attempt has its own database and sees only persisted state.
    restarted = Warehouse(
        spark, str(interrupted.location), name=f"{interrupted.name}_restarted"
    )
    counts_at_failure = restarted.row_counts(WAREHOUSE_TABLES, "rows_at_stop")
    committed_tables = [
        table.name
        for table in WAREHOUSE_TABLES
        if restarted.table(table).has_load(load)
    ]
    load_typed(restarted, log, catalog, load=load, from_files=True)

    attempt = when(col("table_name").isin(committed_tables), 1).otherwise(2)
    final_counts = restarted.row_counts(WAREHOUSE_TABLES, "rows_final")
    return counts_at_failure.withColumn("committed_in", attempt).join(
        final_counts, "table_name"
    )
