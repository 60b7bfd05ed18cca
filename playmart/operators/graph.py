"""Connected components and PageRank implemented as iterative joins and aggregations.

A node's neighbours are never collected into a single row or task. State is checkpointed to scratch
storage between passes, which truncates the plan and limits recomputation after an executor failure
to one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from playmart.operators.joins import skew_join
from playmart.operators.numbering import number_rows
from playmart.storage.scratch import Scratch, materialize

STEPS_PER_PASS = 5


def _min_lower_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These link each node's larger neighbours, then its smaller ones, to its smallest neighbour.
    """
    min_neighbours = _min_lower_neighbours(edges).withColumnRenamed("high", "low")
    large_star = skew_join(edges, min_neighbours, "low", "left")
    large_star = large_star.select(
        "high", coalesce("smallest", "low").alias("low")
    ).distinct()
    return (
        skew_join(large_star, _min_lower_neighbours(large_star), "high")
        .select(
            explode(array("high", "low")).alias("high"), F.col("smallest").alias("low")
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star's centre or a leaf linked only to its centre."""
    by_node = edges.unpivot([], ["high", "low"], "side", "node").groupBy("node")
    not_converged = bool_or(F.col("side") == "high") & (count("*") > 1)
    return by_node.agg(not_converged.alias("unsettled")).where("unsettled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component``, identified by the component's smallest node.

    ``pairs`` has two node columns. The smallest node of each component gets no row of its own.
    Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014), in which the
    number of passes grows logarithmically with path length.
    """
    high = greatest(*pairs.columns).alias("high")
    low = least(*pairs.columns).alias("low")
    scratch = Scratch(pairs.sparkSession)
    edges = scratch.keep(
        pairs.select(high, low).where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        with scratch:
            scratch = Scratch(pairs.sparkSession)
            edges = scratch.keep(_contract(edges))
    return edges.toDF("node", "component")


def _build_transitions(
    edges: DataFrame, node_ids: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that each ``node`` sends to each ``target`` per iteration.

    These rows are shuffled in every iteration, so they use numeric node ids instead of names.
    """
    links = edges.select("source", "target", "weight")
    for endpoint in ("source", "target"):
        links = skew_join(links.withColumnRenamed(endpoint, "name"), node_ids, "name")
        links = links.drop("name").withColumnRenamed("node", endpoint)
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    share = damping * F.col("weight") / F.col("total")
    return (
        skew_join(links, out_weights, "source").select(
            F.col("source").alias("node"), "target", share.alias("share")
        )
        # Zero-weight self-loops keep every node in the output of each iteration.
        .union(node_ids.select("node", "node", lit(0.0)))
    )


def _run_power_iteration(
    transitions: DataFrame, scores: DataFrame, teleport: float
) -> DataFrame:
    """Run one iteration, returning each node's new ``score`` and its previous one as ``before``."""
    return (
        skew_join(transitions, scores.select("node", "score"), "node")
        .groupBy(F.col("target").alias("node"))
        .agg(
            (teleport + F.sum(F.col("share") * F.col("score"))).alias("score"),
            F.max(when(F.col("share") == 0, F.col("score"))).alias("before"),
        )
    )


def _restore_node_names(scores: DataFrame, node_ids: DataFrame) -> DataFrame:
    return scores.join(node_ids, "node").select(F.col("name").alias("node"), "score")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with uniform teleportation.

    ``edges`` has ``source``, ``target`` and a positive ``weight``; an edge with a null target only
    declares its source node. The random walk always teleports from a dangling node.

    Every score is within the relative ``tolerance``. A score's relative error is at most the
    largest relative change in one iteration times the mean length of the walks that end at its
    node, and damping bounds that length by a multiple of the logarithm of the node count.
    """
    with Scratch(edges.sparkSession) as scratch:
        endpoints = edges.select(explode(array("source", "target")).alias("name"))
        node_ids = scratch.keep(
            number_rows(endpoints.dropna().distinct(), "node", scratch)
        )
        name_type = node_ids.schema["name"].dataType
        edges = edges.withColumns(
            {col: F.col(col).cast(name_type) for col in ("source", "target")}
        )
        transitions = scratch.keep(_build_transitions(edges, node_ids, damping))
        is_self_loop = F.col("share") == 0
        num_nodes, total_share = transitions.agg(
            count_if(is_self_loop), F.sum("share")
        ).first()
        scores = transitions.where(is_self_loop).select("node", lit(1.0).alias("score"))
        if not num_nodes:
            return materialize(_restore_node_names(scores, node_ids))

        error_factor = math.log(num_nodes, 1 / damping) + 1 + 2 / (1 - damping)
        delta = F.col("score") - F.col("before")
        teleport, max_relative_delta = 1 - total_share / num_nodes, math.inf
        while max_relative_delta * error_factor > tolerance:
            for _ in range(STEPS_PER_PASS):
                scores = _run_power_iteration(transitions, scores, teleport)
            scores = scratch.keep(scores)
            total, mean_delta, max_relative_delta = scores.agg(
                F.sum("score"), avg(delta), F.max(F.abs(delta) / F.col("score"))
            ).first()
            # Only relative scores matter, and they converge fastest if the total stays constant.
            teleport -= mean_delta
        return materialize(
            _restore_node_names(
                scores.withColumn("score", F.col("score") / total), node_ids
            )
        )
