"""Top-N selection per group, reduced before the shuffle so that no task processes a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnull,
    max_by,
    min_by,
    row_number,
    struct,
)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark plans this
    as a partial ``WindowGroupLimit``: each input partition shuffles only its own top rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= limit)


def top_n(df: DataFrame, measure: str, limit: int | None = None) -> DataFrame:
    """Sort by ``measure`` descending and apply the optional ``limit``.

    Ties are broken by the remaining columns in ascending order, with nulls last.
    """
    tiebreakers = [asc_nulls_last(name) for name in df.columns if name != measure]
    sorted_df = df.orderBy(desc(measure), *tiebreakers)
    return sorted_df if limit is None else sorted_df.limit(limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values in each group, preferring non-nulls."""
    sort_key = struct(*[expr for name in order for expr in (isnull(name), col(name))])
    return _one_per_group(df, keys, min_by(_non_key_struct(df, keys), sort_key))


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` values in each group, preferring non-nulls."""
    return _one_per_group(df, keys, max_by(_non_key_struct(df, keys), struct(*order)))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _one_per_group(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated.select(*keys, "_row.*").select(*df.columns)
