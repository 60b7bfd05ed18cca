"""Salting for many-to-many joins.

Adaptive query execution (AQE) splits a join by input size. It does not detect skew in a key with a
few million rows on one side and a few hundred on the other, even though that key makes one task
produce billions of rows. Salting splits each key by output size instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from playmart.storage.scratch import materialize

ROWS_PER_TASK = 5_000_000

# Salt buckets are hash-partitioned across tasks, which balances only if each task gets several.
_PARTS_PER_TASK = 8


class SaltPlan:
    """Salt bucket counts per ``key``, sized so that no bucket outputs over ``rows_per_task`` rows.

    ``left`` and ``right`` are only counted, so they can be cheap supersets of the join inputs. Only
    keys that need multiple buckets are listed. There are fewer of these hot keys than join tasks,
    so the list is broadcast.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        left_counts = left.groupBy(key).agg(count("*").alias("left"))
        right_counts = right.groupBy(key).agg(count("*").alias("right"))
        num_buckets = least(
            ceil(col("left") / rows_per_task * col("right")), col("left")
        )
        bucket_counts = left_counts.join(right_counts, key).select(
            key, num_buckets.alias("_parts")
        )
        self._key = key
        self._heavy = broadcast(bucket_counts.where(col("_parts") > 1))

    def scatter(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt the left side, assigning each row to one bucket of its key by hashing ``by``."""
        return self._salted(df, pmod(xxhash64(*by), col("_parts")))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Salt the right side, replicating each row to every bucket of its key."""
        return self._salted(df, explode(sequence(lit(0), col("_parts") - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._heavy, self._key, "left")
            .fillna(1, "_parts")
            .withColumn("_salt", salt)
            .withColumn(self._key, concat("_salt", lit(":"), self._key))
            .select(*df.columns)
        )


def spread_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner-join with both sides salted so that tasks output about the same number of rows.

    The output of a hot key is split into a grid of salt buckets, and each input row is replicated
    across one row or column of the grid. The partition count is derived from the output size and
    set explicitly, so that AQE cannot coalesce the small inputs back into one task. Both sides are
    read twice.
    """
    counts = [
        df.groupBy(key).agg(count("*").cast("double").alias(name))
        for df, name in ((left, "left"), (right, "right"))
    ]
    sizes = materialize(counts[0].join(counts[1], key))
    output_rows = col("left") * col("right")
    total_rows = sizes.agg(F.sum(output_rows)).first()[0] or 1
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(math.ceil(total_rows / rows_per_task), shuffle_partitions)

    buckets = ceil(output_rows / max(total_rows / num_partitions / _PARTS_PER_TASK, 1))
    left_buckets = least(ceil(sqrt(buckets * col("left") / col("right"))), buckets)
    grid = {"_left_parts": left_buckets, "_right_parts": ceil(buckets / left_buckets)}
    # Keys with multiple buckets are fewer than the total bucket count, so broadcasting is safe.
    hot_keys = broadcast(
        sizes.where(buckets > 1).withColumns(grid).drop("left", "right")
    )
    join_keys = [key, "_left_part", "_right_part"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .fillna(1, list(grid))
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(f"{salt_col}s")))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(f"{other_salt_col}s") - 1))
            )
            .drop(*grid)
            .repartition(num_partitions, *join_keys)
        )

    sides = add_salt(left, "_left_part", "_right_part"), add_salt(
        right, "_right_part", "_left_part"
    )
    return (
        sides[0]
        .join(sides[1].hint("merge"), join_keys)
        .drop("_left_part", "_right_part")
    )
