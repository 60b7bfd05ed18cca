"""Artist recommendations using community-based collaborative filtering.

Users are clustered into communities by their full play history, without truncation. A user's score
for an artist is its popularity in their community, with play counts log-scaled so that a single
heavy user does not dominate. No user-artist cross join is needed: for a user who has played ``n``
artists, the top ``k`` unplayed artists are always within the top ``n + k`` of the ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, log1p, sequence

from playmart.functions.events import plays
from playmart.jobs import job
from playmart.operators.communities import detect_member_communities
from playmart.operators.joins import skew_join
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_n_per_group
from playmart.sources import datasets
from playmart.storage.scratch import Scratch

HISTORY_CUTOFF = dt.date(2020, 12, 28)

_RANKS_PER_CHUNK = 1_000


def _top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    ranked = top_n_per_group(candidates, ["user_id"], [desc("score"), "artist"], limit)
    return ranked.select("user_id", "position", "artist", "score")


def _unplayed_candidates(
    scores: DataFrame, history: DataFrame, limit: int, scratch: Scratch
) -> DataFrame:
    """Return a superset of each user's top ``limit`` unplayed artists within their ``label``."""
    ranked = scores.withColumn("rank", -col("score"))
    ranked = number_rows(ranked, "place", scratch, order=["label", "rank", "artist"])
    bounds = ranked.groupBy("label").agg(
        F.min("place").alias("top"), F.max("place").alias("end")
    )
    max_rank = least(col("top") + col("count") + limit - 1, "end")
    chunk = col("chunk")
    chunk_end = least(chunk + _RANKS_PER_CHUNK - 1, max_rank)
    candidate_ranks = (
        skew_join(history.groupBy("user_id", "label").count(), bounds, "label")
        .withColumn("chunk", explode(sequence("top", max_rank, lit(_RANKS_PER_CHUNK))))
        .select("user_id", explode(sequence(chunk, chunk_end)).alias("place"))
    )
    candidates = skew_join(candidate_ranks, ranked, "place").select(
        "user_id", "artist", "score"
    )
    return candidates.join(history, ["user_id", "artist"], "anti")


def recommend(log: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend ``limit`` unplayed artists from the log to each listener, or all if fewer exist.

    If a community has too few candidates, fall back to global popularity, with negative scores.
    """
    scratch = Scratch(log.sparkSession)
    edges = plays(log, "user_id", "artist").groupBy("user_id", "artist")
    edges = scratch.keep(edges.agg(log1p(count("*")).alias("weight")))
    labels = detect_member_communities(edges.toDF("member", "item", "weight")).toDF(
        "user_id", "label"
    )
    history = scratch.keep(skew_join(edges, labels, "user_id"))

    scores = history.groupBy("label", "artist").agg(
        F.round(F.sum("weight"), 6).alias("score")
    )
    recs = scratch.keep(
        _top_candidates(_unplayed_candidates(scores, history, limit, scratch), limit)
    )

    all_history = history.withColumn("label", lit(0))
    global_scores = all_history.groupBy("label", "artist").agg(
        (-1 / count("*")).alias("score")
    )
    below_limit = skew_join(
        all_history, recs.where(col("position") == limit), "user_id", "anti"
    )
    fallback_recs = _unplayed_candidates(global_scores, below_limit, limit, scratch)
    fallback_recs = fallback_recs.join(recs, ["user_id", "artist"], "anti")
    return _top_candidates(recs.drop("position").unionByName(fallback_recs), limit)


def backtest(log: DataFrame, cutoff: dt.date, limit: int = 10) -> DataFrame:
    """Recommend from data before ``cutoff``; ``is_hit`` flags artists the user played later."""
    holdout = plays(log, "user_id", "artist").where(col("log_date") >= cutoff)
    hits = holdout.select("user_id", "artist", lit(True).alias("is_hit")).distinct()
    recs = recommend(log.where(col("log_date") < cutoff), limit)
    evaluated = recs.join(hits, ["user_id", "artist"], "left").fillna(False, "is_hit")
    return evaluated.select(*recs.columns, "is_hit")


@job()
def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists to each user and evaluate them on the holdout period."""
    return backtest(datasets.activity_log(spark, data_dir), HISTORY_CUTOFF)
