"""Exact search for names within an edit distance of 1, implemented as an equi-join.

Two strings are one insertion, deletion or substitution apart only if deleting a character from one
or both, at the same position, leaves the same remainder. Each *(position, remainder)* pair is a
join key. Every name with that key is a match, so the index stores one name per key and no pairwise
comparison is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    unhex,
    when,
)

from playmart.operators.joins import skew_join
from playmart.operators.ranking import first_per_group

_NO_POSITION = 0


def _key(pos: Column, remainder: Column) -> Column:
    """Build a join key, hashed so that a name's total key size is not quadratic in its length."""
    return unhex(sha2(concat_ws(":", pos.cast("string"), remainder), 256))


def nearest_within_one_edit(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find the nearest dictionary entry within one edit of each distinct ``text`` in ``queries``.

    The dictionary has a ``text`` to compare and a ``name`` to return. The result has ``text``,
    ``name`` and ``distance`` (0 or 1) for the queries with a match; ties go to the smallest name.
    Edit distance is measured in Unicode code points.
    """
    text = col("text")
    pos = col("place")
    no_pos = lit(_NO_POSITION)
    remainder = when(pos == _NO_POSITION, text).otherwise(
        overlay(text, lit(""), pos, lit(1))
    )
    index = (
        dictionary.withColumn("place", explode(sequence(no_pos, length(text))))
        .groupBy(_key(pos, remainder).alias("key"))
        .agg(F.min("name").alias("name"))
    )
    substitute_key = _key(pos, remainder)
    insert_key = _key(pos, text)
    delete_key = _key(no_pos, remainder)
    probes = (
        queries.select("text")
        .distinct()
        .withColumn("place", explode(sequence(no_pos, length(text) + 1)))
        .select(
            "text",
            (pos != _NO_POSITION).cast("int").alias("distance"),
            explode(array(substitute_key, insert_key, delete_key)).alias("key"),
        )
    )
    # Force a sort-merge join: Spark estimates the index to be as small as the dictionary,
    # although it has one row per character.
    matches = skew_join(probes, index.hint("merge"), "key").select(
        "text", "name", "distance"
    )
    return first_per_group(matches, ["text"], ["distance", "name"])
