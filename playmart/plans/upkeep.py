"""Warehouse maintenance: compaction, storage reclamation and user data erasure."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get_json_object,
    isnotnull,
    lit,
    trunc,
    zeroifnull,
)

from playmart.jobs import job
from playmart.operators import rules
from playmart.operators.joins import is_small, skew_join
from playmart.plans import star, upkeep_sql
from playmart.plans.builds import build_load_report
from playmart.plans.loading import append_all_with_ids
from playmart.plans.refresh import load_typed, reset
from playmart.schema import (
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.sources import datasets
from playmart.storage.scratch import Scratch, materialize
from playmart.storage.warehouse import Warehouse

# The simulation jobs treat log dates on or after this cutoff as recent.
RECENT_FROM = dt.date(2020, 12, 1)


def rows_in_files(
    warehouse: Warehouse, tables: Sequence[Table], name: str
) -> DataFrame:
    """Count all rows in data files, visible or not, per ``table_name``, as column ``name``."""
    counts = [
        warehouse.spark.read.schema(f"{table.fields[0].name} {table.fields[0].type}")
        .parquet(str(warehouse.location / table.name), recursiveFileLookup=True)
        .select(lit(table.name), count("*"))
        for table in tables
    ]
    return materialize(reduce(DataFrame.union, counts).toDF("table_name", name))


def _exclude_erased_users(
    rows: DataFrame, user_id: Column, erased: DataFrame
) -> DataFrame:
    keyed_df = rows.withColumn("erased", user_id.cast("string"))
    return skew_join(keyed_df, erased, "erased", "anti").drop("erased")


def erase(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete each ``user_id`` from the staged log, the star schema and the rejected rows.

    Rows in ``time`` with no remaining plays are also deleted. All other rows keep their values and
    ids. Each table is rewritten atomically, so an interrupted erasure is completed by rerunning it.
    Raw bytes in the quarantine table, and derived or streaming tables, are not searched.

    Returns the old directories that still contain erased rows because :meth:`Warehouse.free` is not
    allowed to delete them. The erasure is complete only once an operator has removed them.
    """
    user_id_by_table = {
        STAGING_EVENTS: col("user_id"),
        SONGPLAYS: col("user_id"),
        USERS: col("user_id"),
        REJECTED_ROWS: get_json_object("record", "$.user_id"),
    }
    with Scratch(warehouse.spark) as scratch:
        erased_ids = scratch.keep(
            users.select(col("user_id").cast("string").alias("erased"))
        )
        can_broadcast = is_small(erased_ids)
        erased_ids = broadcast(erased_ids) if can_broadcast else erased_ids
        for table, user_id in user_id_by_table.items():
            stored_table = warehouse.table(table)
            rewrite = (
                stored_table.sift
                if can_broadcast and table.distribute_by
                else stored_table.compact
            )
            rewrite(partial(_exclude_erased_users, user_id=user_id, erased=erased_ids))
    start_times = star.build_time_rows(warehouse.table(STAGING_EVENTS).read()).select(
        "start_time"
    )
    warehouse.table(TIME).compact(lambda df: df.join(start_times, "start_time", "semi"))
    return warehouse.free()


@job(upkeep_sql.SONGPLAYS_WITH_LOAD_WEEK)
def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in weekly batches, compact it and return each row with its load week."""
    candidates = star.build_songplay_rows(*datasets.log_and_catalog(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    week = trunc("first_log_date", "week")
    fact_table = warehouse.table(SONGPLAYS)
    with Scratch(spark) as scratch:
        append_all_with_ids(
            fact_table, scratch.divide(rules.accepted(candidates, SONGPLAYS), week)
        )
    fact_table.compact()
    warehouse.free()
    return fact_table.read(hidden=True).select(
        *SONGPLAYS.columns, week.alias("load_week")
    )


@job(upkeep_sql.FREED_ROW_COUNTS)
def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice, drop staging, delete unused files and report freed and remaining rows."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    count_file_rows = partial(rows_in_files, warehouse, WAREHOUSE_TABLES)
    reset(warehouse)
    load_typed(warehouse, log.where(col("log_date") < RECENT_FROM), catalog)
    counts = [count_file_rows("first")]
    reset(warehouse)
    counts.append(count_file_rows("after_reset"))
    load_typed(warehouse, log, catalog, from_files=True)
    counts.append(count_file_rows("second"))
    for table in STAGING_TABLES:
        warehouse.drop(table)
    warehouse.free()

    existing_tables = [
        table for table in WAREHOUSE_TABLES if warehouse.find(table.name)
    ]
    counts += [
        count_file_rows("rows_in_files"),
        warehouse.row_counts(existing_tables, "visible"),
    ]
    return reduce(
        lambda left, right: left.join(right, "table_name", "left"), counts
    ).select(
        "table_name",
        isnotnull("visible").alias("is_present"),
        expr("first - after_reset + second - rows_in_files").alias("rows_freed"),
        zeroifnull("visible").alias("rows_visible"),
        "rows_in_files",
    )


@job(upkeep_sql.ERASED_ROW_COUNTS)
def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users with no recent activity and return each table's row counts before and after."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_typed(warehouse, log, catalog, from_files=True)

    def snapshot_counts(suffix: str) -> DataFrame:
        report = build_load_report(warehouse, WAREHOUSE_TABLES).drop("load_order")
        return materialize(
            report.toDF("table_name", f"rows_{suffix}", f"rejected_{suffix}")
        )

    counts_before = snapshot_counts("before")
    last_seen = log.groupBy("user_id").agg(F.max("log_date").alias("last_seen"))
    erase(warehouse, last_seen.where(col("last_seen") < RECENT_FROM))
    return counts_before.join(snapshot_counts("after"), "table_name").select(
        "table_name", "rows_before", "rows_after", "rejected_before", "rejected_after"
    )
