"""Streaming attribution of likes and dislikes to plays, since vote events do not include a song."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, explode, last, lit, struct, try_add, when

from playmart.functions.clock import MINUTE_MS, slot, utc_date
from playmart.functions.events import PLAY_PAGE, is_play
from playmart.jobs import job
from playmart.operators.ranking import last_per_group
from playmart.plans.loading import read_related_rows
from playmart.schema import Field, Table
from playmart.sources import datasets
from playmart.storage.warehouse import Warehouse
from playmart.streaming import feedback_sql
from playmart.streaming.runner import split_by_log_date, replay

VOTE_PAGES = ("Like", "Dislike")
ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

# Store both plays and votes as state, since either may arrive first.
PLAYS_AND_VOTES = Table(
    "plays_and_votes",
    (
        Field("session_id", "bigint"),
        Field("ts", "bigint"),
        Field("page"),
        Field("event_id", "bigint"),
        Field("artist"),
        Field("song"),
    ),
    event_time="ts",
)

PLAY_FEEDBACK = Table(
    "play_feedback",
    (
        Field("session_id", "bigint"),
        Field("vote_ts", "bigint"),
        Field("vote"),
        Field("play_ts", "bigint"),
        Field("artist"),
        Field("song"),
    ),
    distribute_by="vote_ts",
    event_time="vote_ts",
    key=("session_id", "vote_ts", "vote"),
)


def _affected_time_slots() -> Column:
    """Explode an event into the 30-minute slots it affects: its own and, for a play, the next."""
    event_slot = slot("ts", ATTRIBUTION_WINDOW_MS)
    return explode(
        when(is_play(), array(event_slot, event_slot + 1)).otherwise(array(event_slot))
    )


def match_votes(events_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Match each vote affected by ``changed_df`` to the latest play in its attribution window.

    Plays and votes are sorted together, partitioned by session and 30-minute slot. This avoids a
    range join and spreads a skewed session across many tasks.
    """
    partition_cols = ["session_id", "slot"]
    is_vote = ~is_play()
    slotted_df = events_df.withColumn("slot", _affected_time_slots())
    affected_df = changed_df.select(
        "session_id", _affected_time_slots().alias("slot")
    ).distinct()
    vote_slots_df = (
        slotted_df.where(is_vote)
        .select(*partition_cols)
        .distinct()
        .join(affected_df, partition_cols, "semi")
    )

    slot_window = Window.partitionBy(*partition_cols).orderBy("ts", is_vote, "event_id")
    latest_play = last(when(~is_vote, struct("ts", "artist", "song")), ignorenulls=True)
    return (
        slotted_df.join(vote_slots_df, partition_cols, "semi")
        .withColumn("play", latest_play.over(slot_window))
        .where(is_vote)
        .withColumn(
            "play",
            when(col("ts") - col("play.ts") <= ATTRIBUTION_WINDOW_MS, col("play")),
        )
        .select("session_id", "ts", "page", "play.*")
        .toDF(*PLAY_FEEDBACK.columns)
        .distinct()
    )


def update_feedback(warehouse: Warehouse, log: DataFrame, *, load: str) -> None:
    """Attribute a batch's votes to plays, and reattribute stored votes affected by its plays."""
    state_table = warehouse.table(PLAYS_AND_VOTES)
    feedback_table = warehouse.table(PLAY_FEEDBACK)
    if feedback_table.has_load(load):
        return
    events_df = log.where(col("page").isin(PLAY_PAGE, *VOTE_PAGES)).select(
        *PLAYS_AND_VOTES.columns
    )
    state_table.append(
        last_per_group(events_df, ["ts", "session_id", "page"], ["event_id"]), load
    )

    batch_df = state_table.read(load=load)
    lookup_dates = [
        utc_date(try_add("ts", lit(sign * 2 * ATTRIBUTION_WINDOW_MS)))
        for sign in (-1, 1)
    ]
    related_df = read_related_rows(state_table, batch_df, ["session_id"], lookup_dates)
    feedback_table.append(match_votes(related_df, batch_df), load)


@job(feedback_sql.MATCHED_VOTES)
def stream_play_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each streamed vote to its session's latest play in the preceding 30 minutes."""
    batches = split_by_log_date(
        datasets.activity_log(spark, data_dir), *PLAYS_AND_VOTES.columns
    )
    return replay(spark, batches, update_feedback).table(PLAY_FEEDBACK).read()
