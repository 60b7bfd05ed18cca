"""Artist graph analytics: entity resolution, PageRank, communities and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log1p,
    min_by,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from playmart.functions.events import plays
from playmart.jobs import job
from playmart.models import artist_graphs_sql
from playmart.operators.communities import detect_bipartite_communities
from playmart.operators.graph import connected_components, page_rank
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.joins import skew_join
from playmart.reports.sessions import count_moves
from playmart.sources import datasets
from playmart.storage.scratch import materialize

MIN_SET_SESSIONS = 10
MIN_SET_SUPPORT = Fraction(2, 1000)


def group_artist_ids(catalog: DataFrame) -> DataFrame:
    """Group artist ids into connected components based on shared names.

    Each id is linked only to the minimum id for each of its names, so the edge count is linear
    rather than quadratic in the number of ids sharing a name.
    """
    named = (
        catalog.where(col("artist_name") != "")
        .select("artist_id", "artist_name")
        .distinct()
    )
    min_ids = named.groupBy("artist_name").agg(F.min("artist_id").alias("anchor"))
    edges = skew_join(named, min_ids, "artist_name").select("artist_id", "anchor")
    components = connected_components(edges).toDF("artist_id", "group_id")
    counts = min_ids.groupBy(col("anchor").alias("artist_id")).agg(
        count("*").alias("names")
    )
    artist_groups = (
        catalog.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
    )
    sizes = (
        artist_groups.join(counts, "artist_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_ids"),
            zeroifnull(F.sum("names")).alias("group_names"),
        )
    )
    return skew_join(artist_groups, sizes, "group_id").select(
        "artist_id", *sizes.columns
    )


def rank_artists_by_flow(log: DataFrame) -> DataFrame:
    """Compute each played artist's in/out transition counts and PageRank (to within 0.1%)."""
    counts = count_moves(plays(log, "artist"), ["artist"])
    edges = materialize(
        counts.select("source.artist", "target.artist", "moves").toDF(
            "source", "target", "weight"
        )
    )
    weighted_degrees = (
        edges.dropna()
        .unpivot("weight", ["source", "target"], "side", "node")
        .groupBy("node")
        .pivot("side", ["target", "source"])
        .sum("weight")
    )
    return (
        page_rank(edges)
        .join(weighted_degrees, "node", "left")
        .select(
            col("node").alias("artist"),
            zeroifnull("target").alias("moves_in"),
            zeroifnull("source").alias("moves_out"),
            "score",
        )
    )


def find_artist_scenes(log: DataFrame) -> DataFrame:
    """Assign each artist played by logged-in users to a community based on shared listeners.

    Each community (``scene``) is named after its artist with the most listeners. ``affinity`` is
    the share of an artist's play weight that comes from users in the same community. Play counts
    are log-scaled so that a single heavy user does not dominate the assignment.
    """
    edges = (
        plays(log, "user_id", "artist")
        .groupBy(col("user_id").alias("member"), col("artist").alias("item"))
        .agg(log1p(count("*")).alias("weight"))
    )
    artists = detect_bipartite_communities(edges).withColumnsRenamed(
        {"item": "artist", "members": "listeners"}
    )
    communities = artists.groupBy("label").agg(
        min_by("artist", struct(-col("listeners"), "artist")).alias("scene"),
        count("*").alias("scene_artists"),
    )
    return skew_join(artists, communities, "label").select(
        "artist", "scene", "scene_artists", "listeners", "affinity"
    )


def mine_artist_sets(
    log: DataFrame,
    min_sessions: int = MIN_SET_SESSIONS,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Find all itemsets of two or more artists that meet ``min_sessions`` and ``min_support``."""
    baskets = plays(log, "artist").select("session_id", "artist").toDF("basket", "item")
    baskets = materialize(baskets.distinct())
    num_sessions = baskets.select("basket").distinct().count()
    return find_frequent_itemsets(
        baskets, max(min_sessions, math.ceil(min_support * num_sessions))
    ).select(
        col("items").alias("artists"),
        size("items").alias("set_size"),
        col("baskets").alias("sessions"),
        try_divide("baskets", lit(num_sessions)).alias("support"),
    )


@job(artist_graphs_sql.IDENTITY_GROUPS)
def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids connected by shared names, which make joins on artist name ambiguous."""
    return group_artist_ids(datasets.song_catalog(spark, data_dir))


@job()
def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return rank_artists_by_flow(datasets.activity_log(spark, data_dir))


@job()
def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into communities by shared listeners, as a proxy for missing genre data."""
    return find_artist_scenes(datasets.activity_log(spark, data_dir))


@job(artist_graphs_sql.FREQUENT_SETS)
def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of artists that frequently co-occur in a session, to seed playlists."""
    return mine_artist_sets(datasets.activity_log(spark, data_dir))
