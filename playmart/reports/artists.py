"""Reports on artists: charts, audiences, related artists and misspelled names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    struct,
)

from playmart.functions.clock import utc_date, utc_week
from playmart.functions.events import is_paid, plays
from playmart.functions.text import normalise_name
from playmart.jobs import job
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_n_per_group
from playmart.operators.similarity import nearest_by_jaccard
from playmart.operators.spelling import nearest_within_one_edit
from playmart.reports import artists_sql
from playmart.sources import datasets
from playmart.storage.scratch import materialize


def chart_artists_weekly(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's most played artists, with their overall rank in the previous week.

    To avoid ranking every artist, the previous rank is computed by counting the artists that sort
    at or before each chart entry. The chart has ``top_n`` rows per week, so it is broadcast.
    """
    keys = ["week_start", "artist"]
    artist_plays = plays(log, "artist").withColumn("week_start", utc_week("ts"))
    play_counts = materialize(
        artist_plays.groupBy(*keys).agg(count("*").alias("plays"))
    )
    chart = top_n_per_group(
        play_counts, ["week_start"], [desc("plays"), "artist"], top_n
    )
    chart_entries = broadcast(chart.select(*keys))

    prev_week = play_counts.select(
        date_add("week_start", 7).alias("week_start"),
        "artist",
        struct(-col("plays"), "artist").alias("standing"),
    )
    prev_sort_keys = prev_week.select("week_start", col("standing").alias("rival"))
    prev_ranks = (
        prev_sort_keys.join(
            broadcast(prev_week.join(chart_entries, keys, "semi")), "week_start"
        )
        .where(col("rival") <= col("standing"))
        .groupBy(*keys)
        .agg(count("*").alias("previous_position"))
    )
    listener_counts = (
        artist_plays.join(chart_entries, keys, "semi")
        .groupBy(*keys)
        .agg(count_distinct("user_id").alias("listeners"))
    )
    return (
        chart.join(listener_counts, keys)
        .join(prev_ranks, keys, "left")
        .select(
            "week_start",
            "position",
            "artist",
            "plays",
            "listeners",
            "previous_position",
        )
    )


def describe_audiences(log: DataFrame) -> DataFrame:
    """Summarise each artist's logged-in audience.

    Includes total and returning listeners, plays by gender, paid share and top listener share.
    """
    total_plays = F.sum("plays")
    return (
        plays(log, "artist", "user_id")
        .groupBy("artist", "user_id")
        .agg(
            count("*").alias("plays"),
            (utc_date(F.min("ts")) < utc_date(F.max("ts"))).alias("returned"),
            count_if(col("gender") == "F").alias("female"),
            count_if(col("gender") == "M").alias("male"),
            count_if(is_paid()).alias("paid"),
        )
        .groupBy("artist")
        .agg(
            total_plays.alias("plays"),
            count("*").alias("listeners"),
            count_if("returned").alias("returning_listeners"),
            F.sum("female").alias("female_plays"),
            F.sum("male").alias("male_plays"),
            (total_plays - F.sum("female") - F.sum("male")).alias("other_plays"),
            (F.sum("paid") / total_plays).alias("paid_share"),
            (F.max("plays") / total_plays).alias("top_listener_share"),
        )
    )


def find_related_artists(
    log: DataFrame, limit: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's most similar artists by the Jaccard similarity of their sessions."""
    session_artists = (
        plays(log, "artist").select("session_id", "artist").toDF("basket", "item")
    )
    return nearest_by_jaccard(session_artists, limit, min_shared).withColumnsRenamed(
        {"item": "artist", "other": "related_artist", "shared": "shared_sessions"}
    )


def suggest_artist_names(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the closest catalog name for each played artist missing from the catalog.

    Names are normalised, then fuzzy matched with a maximum edit distance of one.
    """
    play_counts = plays(log, "artist").groupBy("artist").agg(count("*").alias("plays"))
    catalog_names = catalog.select(col("artist_name").alias("name")).dropna().distinct()
    names = play_counts.join(catalog_names, col("artist") == col("name"), "full")
    names = materialize(
        names.withColumn("text", normalise_name(coalesce("artist", "name")))
    )

    unmatched = names.where(col("name").isNull()).drop("name")
    candidates = names.where(col("name").isNotNull()).select("name", "text")
    has_text = col("text") != ""
    best_matches = nearest_within_one_edit(
        unmatched.where(has_text), candidates.where(has_text)
    )
    return skew_join(unmatched, best_matches, "text", "left").select(
        "artist", "plays", col("name").alias("suggested_name"), "distance"
    )


@job(artists_sql.WEEKLY_CHART)
def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's ten most played artists with their rank in the previous week."""
    return chart_artists_weekly(datasets.activity_log(spark, data_dir))


@job(artists_sql.AUDIENCES)
def artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each played artist's audience, including the top listener's share of plays."""
    return describe_audiences(datasets.activity_log(spark, data_dir))


@job(artists_sql.RELATED_ARTISTS)
def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artist's top ten related artists by the Jaccard similarity of their sessions."""
    return find_related_artists(datasets.activity_log(spark, data_dir))


@job()
def artist_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog artists for names unmatched due to case, spacing, Unicode form or a typo."""
    return suggest_artist_names(*datasets.log_and_catalog(spark, data_dir))
