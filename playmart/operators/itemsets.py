"""Level-wise frequent itemset mining with joins, for baskets of any size.

Baskets are never collected into a single row. Pairs are counted with a join that is balanced by
output size. A larger itemset is a candidate only if all its pairs are frequent, and is checked only
against baskets that contain its *prefix* (every item but the ``last``). Each level is pruned at the
exact minimum support.

Item ids are assigned in ascending order of frequency, so that prefixes occur in as few baskets as
possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    col,
    collect_list,
    count,
    explode,
)

from playmart.operators.joins import skew_join
from playmart.operators.numbering import number_rows
from playmart.operators.salting import spread_join
from playmart.storage.scratch import Scratch, materialize

_ITEMSET_COLUMNS = ["prefix", "last"]


def _full_itemset() -> Column:
    return array_append("prefix", col("last"))


def _filter_by_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    support_counts = occurrences.groupBy(*keys).agg(count("*").alias("baskets"))
    return support_counts.where(col("baskets") >= min_support)


def _ordered_pairs(df: DataFrame, key: str) -> DataFrame:
    """Return all pairs of ``last`` items that share a key, with ``first`` < ``last``."""
    df = df.select(key, "last")
    pairs = spread_join(df.withColumnRenamed("last", "first"), df, key)
    return pairs.where(col("first") < col("last"))


def _find_occurrences(
    itemsets: DataFrame, prefix_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Pair each itemset with every ``basket`` containing it, searching only those with its prefix."""
    candidates = skew_join(prefix_baskets, itemsets.select(*_ITEMSET_COLUMNS), "prefix")
    return skew_join(candidates, basket_items, ["basket", "last"], "semi")


def find_frequent_itemsets(memberships: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` baskets.

    ``memberships`` has one row per ``basket`` and ``item``. The result has the sorted ``items``
    and their support count, ``baskets``.
    """
    with Scratch(memberships.sparkSession) as scratch:
        items = _filter_by_support(memberships, ["item"], min_support)
        items = number_rows(items, "last", scratch, order=["baskets", "item"]).drop(
            "baskets"
        )
        basket_items = scratch.keep(
            skew_join(memberships, items, "item").select("basket", "last")
        )
        pair_keys = ["first", "last"]
        pairs = scratch.keep(
            _filter_by_support(
                _ordered_pairs(basket_items, "basket"), pair_keys, min_support
            )
        )

        frequent = level = pairs.select(
            array("first").alias("prefix"), "last", "baskets"
        )
        prefix_baskets = basket_items.select("basket", array("last").alias("prefix"))
        while not level.isEmpty():
            candidates = skew_join(
                _ordered_pairs(level, "prefix"), pairs, pair_keys, "semi"
            )
            candidates = candidates.withColumn(
                "prefix", array_append("prefix", col("first"))
            )
            prefix_baskets = _find_occurrences(level, prefix_baskets, basket_items)
            prefix_baskets = scratch.keep(
                prefix_baskets.select("basket", _full_itemset().alias("prefix"))
            )
            level = scratch.keep(
                _filter_by_support(
                    _find_occurrences(candidates, prefix_baskets, basket_items),
                    _ITEMSET_COLUMNS,
                    min_support,
                )
            )
            frequent = frequent.union(level)

        itemsets = frequent.select(_full_itemset().alias("set"), "baskets")
        return materialize(
            skew_join(itemsets.withColumn("last", explode("set")), items, "last")
            .groupBy("set", "baskets")
            .agg(array_sort(collect_list("item")).alias("items"))
            .select("items", "baskets")
        )
