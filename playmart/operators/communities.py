"""Bipartite community detection using modularity-maximising label propagation.

With one side's labels fixed, each node on the other side can be assigned its best label
independently, so alternating between sides never decreases modularity (Barber, 2007). Unlike plain
label propagation, this does not collapse around high-degree nodes. The number of communities is
determined automatically. Single-node moves cannot recombine a split community, so whole
communities are also merged when that increases modularity (Liu and Murata, 2010).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    xxhash64,
)

from playmart.operators.joins import skew_join
from playmart.operators.ranking import last_per_group
from playmart.storage.scratch import Scratch, materialize


def _community_volumes(labels: DataFrame, side: str) -> DataFrame:
    return labels.groupBy("label").agg(F.sum(f"{side}_degree").alias("volume"))


def _total_gain(df: DataFrame) -> float:
    return df.agg(F.sum("gain")).first()[0] or 0.0


def _best_labels(
    edges: DataFrame, labels: DataFrame, side: str, other: str
) -> DataFrame:
    """Select the label with the highest modularity gain for each node on ``side``."""
    weights = (
        skew_join(edges, labels.select(other, "label"), other)
        .groupBy(side, f"{side}_degree", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    gain = col("weight") - col(f"{side}_degree") * col("volume")
    gains = skew_join(weights, _community_volumes(labels, other), "label").withColumn(
        "gain", gain
    )
    return last_per_group(gains, [side], ["gain", "label"])


def _propagate_labels(
    graph: DataFrame, members: DataFrame, scratch: Scratch, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Alternately update member and item labels until modularity converges, and return both."""
    prev_modularity = -1.0
    while True:
        members = scratch.keep(members)
        items = scratch.keep(_best_labels(graph, members, "item", "member"))
        modularity = _total_gain(items)
        if modularity - prev_modularity < min_gain:
            return members, items
        prev_modularity = modularity
        members = _best_labels(graph, items, "member", "item")


def _find_community_merges(
    graph: DataFrame, members: DataFrame, items: DataFrame
) -> DataFrame:
    """Find community pairs (``label``, ``into``) that are each other's highest-gain merge."""
    edges = skew_join(graph, members.select("member", "label"), "member")
    edges = skew_join(edges, items.select("item", col("label").alias("into")), "item")
    symmetric_pairs = stack(lit(2), "label", "into", "into", "label").alias(
        "label", "into"
    )
    pairs = (
        edges.where(col("label") != col("into"))
        .select(symmetric_pairs, "weight")
        .groupBy("label", "into")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = _community_volumes(members, "member").join(
        _community_volumes(items, "item"), "label"
    )
    pairs = skew_join(pairs, volumes.toDF("label", "members", "items"), "label")
    pairs = skew_join(
        pairs, volumes.toDF("into", "their_members", "their_items"), "into"
    )
    expected = col("members") * col("their_items") + col("items") * col("their_members")
    gains = pairs.select("label", "into", (col("weight") - expected).alias("gain"))
    return (
        last_per_group(gains.where(col("gain") > 0), ["label"], ["gain", "into"])
        .groupBy(
            greatest("label", "into").alias("label"),
            least("label", "into").alias("into"),
        )
        .agg(count("*").alias("choosers"), F.max("gain").alias("gain"))
        .where(col("choosers") == 2)
    )


def _init_graph_and_labels(
    edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Normalise edge weights to sum to 1 and label each member by its highest-weight item."""
    edges = scratch.keep(edges)
    edges = edges.withColumn(
        "weight", col("weight") / edges.agg(F.sum("weight")).first()[0]
    )
    graph = edges
    for side in ("member", "item"):
        degrees = edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))
        graph = skew_join(graph, degrees, side)
    graph = scratch.keep(graph)
    top_items = last_per_group(graph, ["member"], ["weight", "item"])
    return graph, top_items.select(
        "member", "member_degree", xxhash64("item").alias("label")
    )


def detect_member_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign each ``member`` a ``label``, skipping the merge step to keep communities small."""
    with Scratch(edges.sparkSession) as scratch:
        members, _ = _propagate_labels(
            *_init_graph_and_labels(edges, scratch), scratch, min_gain
        )
        return materialize(members.select("member", "label"))


def detect_bipartite_communities(
    edges: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Return each ``item`` with its community ``label``, ``affinity`` and count of ``members``.

    ``affinity`` is the share of the item's edge weight within its community. ``edges`` must have
    one row per ``member`` and ``item``, with a positive ``weight``. Each member starts in the
    community of its highest-weight item. Iteration stops when neither node moves nor merges
    increase modularity (which is at most 1) by ``min_gain``.
    """
    with Scratch(edges.sparkSession) as scratch:
        graph, members = _init_graph_and_labels(edges, scratch)
        while True:
            members, items = _propagate_labels(graph, members, scratch, min_gain)
            merges = scratch.keep(_find_community_merges(graph, members, items))
            if _total_gain(merges) < min_gain:
                break
            members = skew_join(members, merges, "label", "left").select(
                "member", "member_degree", coalesce("into", "label").alias("label")
            )

        affinity = least(col("weight") / col("item_degree"), lit(1.0)).alias("affinity")
        member_counts = graph.groupBy("item").agg(count("*").alias("members"))
        return materialize(
            items.select("item", "label", affinity).join(member_counts, "item")
        )
