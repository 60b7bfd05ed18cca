"""Load the log in daily deliveries, where a delivery is the batch of rows for one ``log_date``."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from playmart.jobs import job
from playmart.operators import rules
from playmart.plans import star, star_sql
from playmart.plans.facts import append_facts
from playmart.plans.loading import validate_and_append
from playmart.schema import REJECTED_ROWS, SONGPLAYS, TIME, USERS, Field, Table
from playmart.sources import datasets
from playmart.storage.warehouse import Warehouse, new_load_name

DELIVERY_OUTCOMES = Table(
    "delivery_outcomes",
    (
        Field("log_date", "date"),
        Field("table_name"),
        Field("status"),
        Field("rows_added", "bigint"),
        Field("bad_rows", "bigint"),
        REJECTED_ROWS.field("violations"),
    ),
)


def split_log_by_date_range(
    log: DataFrame, max_batches: int = 2
) -> dict[str, DataFrame]:
    """Split a log into at most ``max_batches`` ascending date ranges, keyed by ``start_end``."""
    days = sorted(day for (day,) in log.select("log_date").distinct().collect())
    days_per_batch = max(1, math.ceil(len(days) / max_batches))
    date_ranges = [
        days[start : start + days_per_batch]
        for start in range(0, len(days), days_per_batch)
    ]
    return {
        f"{dates[0]}_{dates[-1]}": log.where(
            col("log_date").between(dates[0], dates[-1])
        )
        for dates in date_ranges
    }


def load_deliveries_strictly(
    warehouse: Warehouse, log: DataFrame, catalog: DataFrame, *, load: str | None = None
) -> DataFrame:
    """Append each delivery to ``songplays``, ``users`` and ``time`` with strict validation.

    One invalid row fails that table for its delivery and skips the delivery's remaining tables.
    Earlier tables and other deliveries are unaffected. All deliveries are validated together and
    each table is written once, regardless of how many days the log covers.

    Stores and returns the outcomes, including the columns and rules that caused each failure.
    """
    load = load or new_load_name()
    songplay_join = star.SongplayJoin.of(log, catalog, per=["log_date"])
    dimensions = {
        USERS: star.build_user_rows(log, per=["log_date"]),
        TIME: star.build_time_rows(log, per=["log_date"]),
    }
    counts_by_table = {SONGPLAYS: _count_fact_by_violations(songplay_join)}
    counts_by_table |= {
        table: _count_by_violations(df, table) for table, df in dimensions.items()
    }
    warehouse.table(DELIVERY_OUTCOMES).append(
        _build_delivery_outcomes(log, counts_by_table), load
    )
    outcomes = warehouse.table(DELIVERY_OUTCOMES).read(load=load)

    # Collects at most three rows per day. Literal dates allow predicate pushdown to the scan.
    loaded = (
        outcomes.where(col("status") == "loaded")
        .select("table_name", "log_date")
        .collect()
    )
    for table in counts_by_table:
        is_loaded = col("log_date").isin(
            [day for name, day in loaded if name == table.name]
        )
        if table == SONGPLAYS:
            valid_log = log.where(is_loaded)
            append_facts(
                warehouse, valid_log, catalog, load=load, strict=True, per=["log_date"]
            )
        else:
            valid_df = dimensions[table].where(is_loaded)
            validate_and_append(warehouse, table, valid_df, load=load, strict=True)
    return outcomes


def _count_by_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count rows by delivery and combination of rule violations (the ``broken`` column)."""
    return df.groupBy("log_date", rules.violations(df, table).alias("broken")).count()


def _count_fact_by_violations(songplay_join: star.SongplayJoin) -> DataFrame:
    """Count fact rows like :func:`_count_by_violations`, without materializing them.

    A fact row's violations are those of its play combined with those of its song.
    """

    def add_violations(df: DataFrame) -> DataFrame:
        column_name = "play_faults" if df is songplay_join.plays else "song_faults"
        return df.withColumn(column_name, rules.violations(df, SONGPLAYS))

    counts = songplay_join.map_sides(add_violations).counts(
        "log_date", "play_faults", "song_faults"
    )
    violations = concat("play_faults", "song_faults")
    return counts.select(
        "log_date", violations.alias("broken"), col("facts").alias("count")
    )


def _build_delivery_outcomes(
    log: DataFrame, counts_by_table: dict[Table, DataFrame]
) -> DataFrame:
    count_dfs = [
        df.withColumn("table_name", lit(table.name))
        for table, df in counts_by_table.items()
    ]
    # Each delivery and table has one row per combination of violations, so collect_list stays small.
    delivery_stats = (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("log_date", "table_name")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(when(size("broken") > 0, col("count"))).alias("bad"),
            array_sort(array_distinct(flatten(collect_list("broken")))).alias("broken"),
        )
    )
    steps = posexplode(lit([table.name for table in counts_by_table])).alias(
        "step", "table_name"
    )
    step = col("step")
    failed_step = F.min(when(col("bad") > 0, step)).over(Window.partitionBy("log_date"))
    status = when(step == failed_step, "failed").when(step > failed_step, "skipped")
    is_loaded = col("status") == "loaded"
    has_failed = col("status") == "failed"
    return (
        log.select("log_date")
        .distinct()
        .select("log_date", steps)
        .join(delivery_stats, ["log_date", "table_name"], "left")
        .withColumn("status", status.otherwise("loaded"))
        .select(
            "log_date",
            "table_name",
            "status",
            zeroifnull(when(is_loaded, col("rows"))).alias("rows_added"),
            zeroifnull(when(has_failed, col("bad"))).alias("bad_rows"),
            when(has_failed, col("broken")).alias("violations"),
        )
    )


@job(star_sql.DELIVERY_OUTCOMES)
def populate_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily deliveries with strict validation and return the outcome per table and day."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    return load_deliveries_strictly(Warehouse.temporary(spark), log, catalog).drop(
        "violations"
    )
