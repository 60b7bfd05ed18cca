"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20
KEY_FILTER_WORDS = 2**22

_KEYS_PER_WORD = 4
_MIN_FILTER_WORDS = 2**14


def _require_equal_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` if a join key's type differs between the two sides.

    Equal values of different types hash differently, so they would silently fail to match.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Key {key} is both {left_types[key]} and {right_types[key]}"
            )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. The most common case, a lookup in a table that was
    just grouped by the same key, does not qualify and would process the hot key in one task. Adding
    a hash of the key to the join keys gives the join its own partitioning, which meets both
    conditions. Spark still broadcasts a side that is small enough.

    In outer, semi and anti joins, the side that may be skewed must be on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_equal_types(left, right, keys)
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``semi`` or ``anti`` join using null-safe equality."""
    right = right.select(*[col(name).alias(f"_other_{name}") for name in on])
    return left.join(
        right, [col(name).eqNullSafe(col(f"_other_{name}")) for name in on], how
    )


def narrow_to_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], words: int = KEY_FILTER_WORDS
) -> DataFrame:
    """Prefilter a large table with a Bloom filter of a batch's keys, without shuffling the table.

    Every row whose keys occur in the batch is kept (nulls compare equal), along with a few false
    positives. The batch's keys are counted eagerly to size the broadcast filter at one 64-bit word
    per four keys, for a false positive rate below 1%. ``words`` caps the size of the filter.
    """
    _require_equal_types(df, batch, keys)
    return df.join(*_build_key_filter(batch, keys, words), "semi")


def flag_matching_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the rows :func:`narrow_to_keys` would keep."""
    _require_equal_types(df, batch, keys)
    joined = df.join(*_build_key_filter(batch, keys, KEY_FILTER_WORDS), "left")
    return joined.select(*df.columns, col("_word").isNotNull().alias(flag_col))


def _build_key_filter(
    batch: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    (num_keys,) = batch.agg(approx_count_distinct(key_hash, 0.1)).first()
    words = min(words, max(num_keys // _KEYS_PER_WORD, _MIN_FILTER_WORDS))
    word_index = pmod(shiftright(key_hash, 24), lit(words))
    offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    ]
    masks = [call_function("shiftleft", one, offset) for offset in offsets]
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(bits).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bits) == bits
    )
    return broadcast(bloom_filter), might_contain


def is_small(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is at most ``max_bytes``.

    The size is computed from the rows because file sizes understate it.
    """
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, type_name in df.dtypes:
        if type_name == "string":
            row_bytes += zeroifnull(octet_length(name))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table fits in ``max_bytes``; else return it unchanged."""
    return broadcast(lookup) if is_small(lookup, max_bytes) else lookup
