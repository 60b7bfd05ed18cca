"""Exact nearest neighbours of items by the Jaccard similarity of their baskets.

Counting every pair in a basket is quadratic in the basket's size, so a single outlier can make it
too expensive. The largest baskets are therefore never expanded into pairs. Each is assigned one
bit, an item's *mask* records which of them contain it, and the number of bits that two masks have
in common is the number of those baskets that the items share.

* Pairs that co-occur in regular baskets are counted directly, and their shared bits are added.
* For any other pair, similarity depends only on the two masks and the two items' basket counts.
  Among items with the same mask, those in the fewest baskets are therefore the most similar to any
  other item, so only those top candidates (*leaders*) need to be scored. No neighbour is missed.

Both kinds of pairs are generated by joins that are balanced across tasks by output size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    lit,
    stack,
    when,
)

from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_n_per_group
from playmart.operators.salting import spread_join
from playmart.storage.scratch import Scratch

MAX_REGULAR_BASKET_ITEMS = 256
MASK_BITS = 63


def nearest_by_jaccard(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    max_regular_items: int = MAX_REGULAR_BASKET_ITEMS,
    mask_bits: int = MASK_BITS,
) -> DataFrame:
    """Find each item's ``limit`` nearest neighbours that share at least ``min_shared`` baskets.

    ``memberships`` has ``basket`` and ``item`` and may contain duplicates. The result has ``item``,
    ``position``, ``other``, ``shared`` and ``similarity``; ties go to the smallest ``other``.
    ``max_regular_items`` and ``mask_bits`` only tune performance and never change the result.
    """
    scratch = Scratch(memberships.sparkSession)
    members = scratch.keep(memberships.select("basket", "item").distinct())
    oversized = (
        members.groupBy("basket").count().where(col("count") > max_regular_items)
    )
    masked_baskets = [
        row.basket for row in oversized.orderBy(desc("count"), "basket").take(mask_bits)
    ]

    bit = lit(0).cast("bigint")
    for index, basket in enumerate(masked_baskets):
        bit = when(col("basket") == basket, lit(1 << index)).otherwise(bit)
    items = members.groupBy("item").agg(
        count("*").alias("baskets"), bit_or(bit).alias("mask")
    )
    items = scratch.keep(items.where(col("baskets") >= min_shared))

    pair_counts = _count_cooccurrences(
        scratch.keep(skew_join(members.where(bit == 0), items, "item"))
    )
    both_directions = stack(lit(2), "item", "other", "other", "item").alias(
        "item", "other"
    )
    nearest = _top_neighbours(
        _score_pairs(pair_counts, min_shared).select(
            both_directions, "shared", "similarity"
        ),
        limit,
    )
    if len(masked_baskets) >= min_shared:
        # If a leader also shares a regular basket with the item, its score here is an
        # underestimate, so it cannot displace a true neighbour.
        leader_scores = _score_pairs(
            _pairs_with_leaders(items, limit, min_shared), min_shared
        )
        candidates = nearest.union(_top_neighbours(leader_scores, limit)).groupBy(
            "item", "other"
        )
        max_scores = [F.max(name).alias(name) for name in ("shared", "similarity")]
        nearest = _top_neighbours(candidates.agg(*max_scores), limit)
    return nearest


_OTHER_SIDE_ALIASES = {
    "item": "other",
    "baskets": "other_baskets",
    "mask": "other_mask",
}


def _shared_mask() -> Column:
    return col("mask").bitwiseAND(col("other_mask"))


def _score_pairs(pairs: DataFrame, min_shared: int) -> DataFrame:
    shared = col("met") + bit_count(_shared_mask())
    similarity = shared / (col("baskets") + col("other_baskets") - shared)
    scores = shared.alias("shared"), similarity.alias("similarity")
    return pairs.where(shared >= min_shared).select("item", "other", *scores)


def _top_neighbours(scored_pairs: DataFrame, limit: int) -> DataFrame:
    ranked = top_n_per_group(
        scored_pairs, ["item"], [desc("similarity"), "other"], limit
    )
    return ranked.select("item", "position", "other", "shared", "similarity")


def _count_cooccurrences(members: DataFrame) -> DataFrame:
    """Count the baskets shared by each pair (``item`` < ``other``) into the ``met`` column."""
    return (
        spread_join(members, members.withColumnsRenamed(_OTHER_SIDE_ALIASES), "basket")
        .where(col("item") < col("other"))
        .groupBy(*_OTHER_SIDE_ALIASES, *_OTHER_SIDE_ALIASES.values())
        .agg(count("*").alias("met"))
    )


def _pairs_with_leaders(items: DataFrame, limit: int, min_shared: int) -> DataFrame:
    """Pair each item with the leaders of every overlapping mask.

    To avoid duplicates, a pair is emitted only for its lowest shared bit.
    """
    masked = items.where(bit_count("mask") >= min_shared)
    # Keep one more leader than the limit, because an item cannot be its own neighbour.
    leaders = top_n_per_group(masked, ["mask"], ["baskets", "item"], limit + 1).drop(
        "position"
    )

    def explode_mask(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "bit", explode(lit([1 << bit for bit in range(MASK_BITS)]))
        )
        return exploded.where(col("mask").bitwiseAND(col("bit")) != 0)

    is_lowest_shared_bit = _shared_mask().bitwiseAND(col("bit") - 1) == 0
    return (
        spread_join(
            explode_mask(masked),
            explode_mask(leaders).withColumnsRenamed(_OTHER_SIDE_ALIASES),
            "bit",
        )
        .where(is_lowest_shared_bit & (col("item") != col("other")))
        .withColumn("met", lit(0).cast("bigint"))
    )
