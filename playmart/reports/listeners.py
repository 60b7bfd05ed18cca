"""Reports on listeners: engagement, retention and paid conversion.

Windows partitioned by user run only over distinct days or weeks, so the date range bounds the
partition size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_add,
    try_subtract,
    when,
    zeroifnull,
)

from playmart.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    slot,
    utc_date,
    utc_week,
    to_epoch_seconds,
)
from playmart.functions.events import is_paid, is_play, plays, song_seconds
from playmart.jobs import job
from playmart.operators.joins import skew_join
from playmart.operators.sequence import exact_median, with_neighbours
from playmart.reports import listeners_sql
from playmart.sources import datasets
from playmart.storage.scratch import materialize

WEEK_DAYS = 7
MONTH_DAYS = 28


def rank_listeners(log: DataFrame) -> DataFrame:
    """Rank users by deduplicated play count and add the cumulative share. Ties share a rank.

    Ranks are computed from a histogram of play counts. N plays yield at most sqrt(2N) distinct
    counts, so the unpartitioned window stays small.
    """
    play_counts = (
        plays(log, "user_id")
        .select(
            "user_id",
            "session_id",
            to_epoch_seconds("ts").alias("second"),
            "artist",
            "song",
        )
        .distinct()
        .groupBy("user_id")
        .agg(count("*").alias("plays"))
    )
    n_users = col("count")
    n_plays = col("count") * col("plays")
    window = Window.orderBy(desc("plays"))
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranks = (
        play_counts.groupBy("plays")
        .count()
        .select(
            "plays",
            (F.sum(n_users).over(window) - n_users + 1).alias("play_rank"),
            (F.sum(n_plays).over(window) / F.sum(n_plays).over(all_rows)).alias(
                "cumulative_share"
            ),
        )
    )
    ranked = skew_join(play_counts, ranks, "plays").select("user_id", *ranks.columns)
    return ranked.orderBy("play_rank", "user_id")


def count_active_users(log: DataFrame) -> DataFrame:
    """Return exact daily, trailing 7-day and trailing 28-day active users, and new users, per day.

    Each active day is carried forward until the user's next one. This avoids double counting and
    reduces the trailing counts to sums over a small table of days and gaps.
    """
    by_user = Window.partitionBy("user_id").orderBy("day")
    gap_days = least(datediff(lead("day").over(by_user), "day"), lit(MONTH_DAYS))
    gap_counts = (
        log.where(col("user_id").isNotNull())
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
        .select(
            "day",
            gap_days.alias("gap"),
            lag("day").over(by_user).isNull().alias("is_new"),
        )
        .groupBy("day", "gap")
        .agg(count("*").alias("users"), count_if("is_new").alias("newcomers"))
    )

    def sum_trailing(days: int, count_col: str) -> Column:
        return F.sum(when(col("age") < days, col(count_col)))

    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            sum_trailing(1, "users").alias("daily_users"),
            sum_trailing(WEEK_DAYS, "users").alias("weekly_users"),
            sum_trailing(MONTH_DAYS, "users").alias("monthly_users"),
            sum_trailing(1, "newcomers").alias("new_users"),
        )
        .where(col("daily_users").isNotNull())
    )


def profile_listeners(log: DataFrame) -> DataFrame:
    """Compute listening metrics for each user.

    Includes plays, sessions, active days, distinct artists, listening time, median song length
    and most played artist.
    """
    user_plays = plays(log, "user_id")
    activity_stats = (
        user_plays.groupBy("user_id", "session_id", utc_date("ts").alias("day"))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            count_distinct("session_id").alias("sessions"),
            count_distinct("day").alias("active_days"),
        )
    )
    top_artist = F.min(struct(-col("count"), "artist"))["artist"]
    artist_stats = (
        plays(log, "user_id", "artist")
        .groupBy("user_id", "artist")
        .count()
        .groupBy("user_id")
        .agg(count("*").alias("artists"), top_artist.alias("favourite_artist"))
    )
    seconds = col("seconds")
    lengths = materialize(
        user_plays.groupBy("user_id", song_seconds().alias("seconds")).count()
    )
    lengths = lengths.where(seconds.isNotNull())
    totals = lengths.groupBy("user_id").agg(
        F.sum(seconds * col("count")).alias("music_seconds")
    )
    medians = exact_median(lengths, ["user_id"], "seconds", floor(seconds / 10))
    return (
        activity_stats.join(artist_stats, "user_id", "left")
        .join(totals, "user_id", "left")
        .join(medians, "user_id", "left")
        .select(
            *activity_stats.columns,
            zeroifnull("artists").alias("artists"),
            zeroifnull("music_seconds").alias("music_seconds"),
            col("median").alias("median_length"),
            "favourite_artist",
        )
    )


def compute_cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play."""
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        plays(log, "user_id")
        .select("user_id", utc_week("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .withColumn(
            "weeks_later", (datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
        )
        .groupBy("cohort_week", "weeks_later")
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def measure_funnel(log: DataFrame, steps: list[Column]) -> DataFrame:
    """Return each funnel step's user count, conversion rate and median time since the prior step.

    A user reaches a step at their earliest matching event strictly after the previous step.
    """
    user_events = log.where(col("user_id").isNotNull())
    step_dfs = []
    for step_number, condition in enumerate(steps, start=1):
        matches = user_events.where(condition).select("user_id", "ts")
        if step_dfs:
            prev_step = step_dfs[-1].select("user_id", col("ts").alias("since"))
            matches = skew_join(matches, prev_step, "user_id").where(
                col("ts") > col("since")
            )
        else:
            matches = matches.withColumn("since", lit(None).cast("bigint"))
        first_matches = matches.groupBy("user_id", "since").agg(F.min("ts").alias("ts"))
        step_dfs.append(materialize(first_matches).withColumn("step", lit(step_number)))

    wait_ms = (col("ts") - col("since")).alias("wait")
    wait_counts = reduce(DataFrame.union, step_dfs).groupBy("step", wait_ms).count()
    users = wait_counts.groupBy("step").agg(F.sum("count").alias("users"))
    medians = exact_median(
        wait_counts.dropna(), ["step"], "wait", slot("wait", HOUR_MS)
    )
    prev_users = users.select(
        (col("step") + 1).alias("step"), col("users").alias("entered")
    )
    return (
        log.sparkSession.range(1, len(steps) + 1, numPartitions=1)
        .select(col("id").cast("int").alias("step"))
        .join(users, "step", "left")
        .join(prev_users, "step", "left")
        .join(medians, "step", "left")
        .select(
            "step",
            zeroifnull("users").alias("users"),
            (zeroifnull("users") / col("entered")).alias("conversion"),
            col("median").alias("median_wait_ms"),
        )
        .orderBy("step")
    )


def find_streaks(log: DataFrame) -> DataFrame:
    """Count each user's daily listening streaks and return the longest (earliest on ties)."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    sort_key = struct(-col("days"), "start")
    return (
        plays(log, "user_id")
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            min_by("start", sort_key).alias("longest_start"),
            min_by("end", sort_key).alias("longest_end"),
        )
    )


def find_shared_accounts(
    log: DataFrame, min_minutes: int = 30, min_fraction: float = 0.15
) -> DataFrame:
    """Find accounts with frequent concurrent playback and measure how much their sessions overlap.

    A play ends when the song finishes or at the session's next play or logout, whichever is first.
    To exclude abandoned playback, it counts only if that next event occurs no later than a minute
    after the song ends. Two sessions therefore overlap only where their events interleave.
    Playback is sampled at each minute boundary. An account is returned if its sessions overlap for
    at least ``min_minutes`` and at least ``min_fraction`` of its active minutes.
    """
    duration_ms = when(is_play(), floor(song_seconds()) * SECOND_MS)
    events = (
        log.where((is_play() | (col("page") == "Logout")) & col("user_id").isNotNull())
        .groupBy("user_id", "session_id", "ts")
        .agg(try_add("ts", F.max(duration_ms)).alias("song_end"))
    )
    events = with_neighbours(
        events, ["user_id", "session_id"], ["ts"], ["ts"], slot("ts", HOUR_MS)
    )
    start = slot(try_subtract("ts", lit(1)), MINUTE_MS) + 1
    end = slot(least("song_end", "next.ts") - 1, MINUTE_MS)
    shared_minutes = col("shared_minutes")
    shared_fraction = col("shared_fraction")
    return (
        events.where(try_subtract("next.ts", "song_end") <= MINUTE_MS)
        .withColumn("minute", explode(when(start <= end, sequence(start, end))))
        .groupBy("user_id", "minute")
        .agg((F.min("session_id") < F.max("session_id")).alias("is_shared"))
        .groupBy("user_id")
        .agg(count("*").alias("minutes"), count_if("is_shared").alias("shared_minutes"))
        .withColumn("shared_fraction", shared_minutes / col("minutes"))
        .where((shared_minutes >= min_minutes) & (shared_fraction >= min_fraction))
    )


@job(listeners_sql.LISTENER_RANKS)
def listener_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by deduplicated play count, with the cumulative share of plays at each rank."""
    return rank_listeners(datasets.activity_log(spark, data_dir))


@job(listeners_sql.ACTIVE_USERS)
def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, trailing 7-day and trailing 28-day active users, and new users."""
    return count_active_users(datasets.activity_log(spark, data_dir))


@job(listeners_sql.LISTENER_PROFILES)
def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity, distinct artists, listening time and favourite artist."""
    return profile_listeners(datasets.activity_log(spark, data_dir))


@job(listeners_sql.COHORT_RETENTION)
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by week for each weekly cohort of first-time listeners."""
    return compute_cohort_retention(datasets.activity_log(spark, data_dir))


@job(listeners_sql.UPGRADE_FUNNEL)
def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the conversion funnel: free play, Plans page, Upgrade page, first paid play."""
    steps = [
        is_play() & (col("level") == "free"),
        col("page") == "Plans",
        col("page") == "Upgrade",
        is_play() & is_paid(),
    ]
    return measure_funnel(datasets.activity_log(spark, data_dir), steps)


@job(listeners_sql.LISTENING_STREAKS)
def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive listening days."""
    return find_streaks(datasets.activity_log(spark, data_dir))


@job(listeners_sql.SHARED_ACCOUNTS)
def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts used by several people concurrently, which distort every per-user report."""
    return find_shared_accounts(datasets.activity_log(spark, data_dir))
