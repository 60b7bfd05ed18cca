"""Streaming sessionization of user events into visits, with a 30-minute inactivity timeout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from playmart.functions.clock import DAY_MS, MINUTE_MS, slot, utc_date
from playmart.functions.events import is_play
from playmart.jobs import job
from playmart.plans.loading import read_related_rows
from playmart.schema import Field, Table
from playmart.sources import datasets
from playmart.storage.layout import DELETED
from playmart.storage.scratch import Scratch
from playmart.storage.warehouse import Warehouse
from playmart.streaming import visits_sql
from playmart.streaming.runner import split_by_log_date, replay

IDLE_TIMEOUT_MS = 30 * MINUTE_MS

# Visits are partitioned and looked up by start date. The rare visit longer than a day could start
# before a batch's lookback window, so it is stored in a sentinel partition that every batch reads.
LONG_VISITS_DAY = dt.date(1970, 1, 1)

VISITS = Table(
    "visits",
    (
        Field("user_id", "bigint"),
        Field("first_ts", "bigint"),
        Field("last_ts", "bigint"),
        Field("events", "bigint"),
        Field("plays", "bigint"),
        Field("filed_on", "date", hidden=True),
    ),
    distribute_by="user_id",
    event_time="filed_on",
    key=("user_id", "first_ts", "filed_on"),
)


def _partition_date(first_ts: Column, last_ts: Column) -> Column:
    start_date = when(last_ts - first_ts <= DAY_MS, utc_date(first_ts))
    return coalesce(start_date, lit(LONG_VISITS_DAY))


def _build_visit_fragments(log: DataFrame) -> DataFrame:
    """Pre-aggregate events into one row per user and 30-minute slot.

    A user's events within one slot always belong to the same visit. This leaves at most 48 rows
    per day for even the most active user.
    """
    return (
        log.where(col("user_id").isNotNull())
        .groupBy("user_id", slot("ts", IDLE_TIMEOUT_MS).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
        )
        .drop("slot")
    )


def _compute_visit_changes(
    existing_df: DataFrame, fragments_df: DataFrame
) -> DataFrame:
    """Return upserts for new, extended or merged visits, and tombstones for superseded ones."""
    user_window = Window.partitionBy("user_id").orderBy(
        "first_ts", asc_nulls_last("filed_on")
    )
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_ms = try_subtract("first_ts", prev_end_ts)
    is_start = col("starts")
    is_existing = col("filed_on").isNotNull()
    visit_window = Window.partitionBy("user_id", "visit_no")
    sessionized_df = (
        existing_df.unionByName(fragments_df, allowMissingColumns=True)
        .withColumn("starts", coalesce(gap_ms > IDLE_TIMEOUT_MS, lit(True)))
        .withColumn("visit_no", count_if(is_start).over(user_window))
        .withColumns(
            {
                "last_ts": F.max("last_ts").over(visit_window),
                "events": F.sum("events").over(visit_window),
                "plays": F.sum("plays").over(visit_window),
                "is_touched": bool_or(~is_existing).over(visit_window),
            }
        )
        .where("is_touched")
    )
    partition_date = _partition_date(col("first_ts"), col("last_ts"))
    has_same_key = is_start & (col("filed_on") == partition_date)
    upsert = when(
        is_start,
        struct(partition_date.alias("filed_on"), lit(False).alias(DELETED.name)),
    )
    tombstone = when(
        is_existing & ~has_same_key, struct("filed_on", lit(True).alias(DELETED.name))
    )
    return sessionized_df.select(
        *VISITS.columns, inline(array_compact(array(upsert, tombstone)))
    )


def update_visits(warehouse: Warehouse, log: DataFrame, *, load: str) -> None:
    """Apply a batch of events to ``visits``. A late event can extend a visit or merge two."""
    visits_table = warehouse.table(VISITS)
    if visits_table.has_load(load):
        return
    with Scratch(warehouse.spark) as scratch:
        fragments_df = scratch.keep(_build_visit_fragments(log))
        min_date = utc_date(try_subtract("first_ts", lit(IDLE_TIMEOUT_MS + DAY_MS)))
        max_date = utc_date(try_add("last_ts", lit(IDLE_TIMEOUT_MS)))
        lookup_dates = [min_date, max_date, lit(LONG_VISITS_DAY)]
        existing_df = read_related_rows(
            visits_table, fragments_df, ["user_id"], lookup_dates
        )
        visits_table.append(_compute_visit_changes(existing_df, fragments_df), load)


@job(visits_sql.VISITS)
def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events into visits, ignoring the app's session ids."""
    batches = split_by_log_date(
        datasets.activity_log(spark, data_dir), "user_id", "ts", "page"
    )
    return replay(spark, batches, update_visits).table(VISITS).read()
