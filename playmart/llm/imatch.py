"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band, which
excludes both very common words and typos. A document's distinct lexicon terms are sorted and
hashed, once for the full lexicon and once for each random subset. An edit only changes the hashes
of subsets that contain an edited term. Subset sizes vary, so some are likely to be both non-empty
and small enough to be unaffected. For a text of only a few words, an edit can still change every
hash.

Most of a text's terms can fall outside the band, either because they are rare or because many
near-duplicates make them common. Such texts are also hashed with subsets of the secondary lexicon,
which contains all remaining terms.

This module uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    ln,
    lower,
    lpad,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from playmart.llm.workers import ID_BROADCAST_BYTES
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.storage.scratch import materialize

# Selects terms with a document frequency between 1/2000 and 1/10.
IDF_BAND = (math.log(10), math.log(2000))
SUBSET_FRACTIONS = tuple(2 ** (-3 - step / 4) for step in range(39))
# Add fractions from 0.71 down to 0.18 for short texts, whose few terms smaller subsets often miss.
SUBSET_FRACTIONS += tuple(2 ** (-step / 2) for step in range(1, 6))
# Texts with less than this fraction of their terms in the band also use the secondary lexicon.
MIN_BAND_FRACTION = 1 / 3
LEXICON_BROADCAST_BYTES = 32 * 2**20

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def _distinct_terms(text: Column | str) -> Column:
    """Return the text's distinct lowercased alphanumeric terms, plus the empty term."""
    padded = concat(lower(coalesce(text, lit(""))), lit(" "))
    return array_distinct(split(padded, _SEPARATORS))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``text``, grouping and comparing only the texts that share a hash."""
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    dup_hashes = materialize(
        texts.groupBy("text_hash").count().where("count > 1").drop("count")
    )
    dup_hashes = broadcast_if_small(dup_hashes, ID_BROADCAST_BYTES)
    unique, candidates = (
        skew_join(texts, dup_hashes, "text_hash", how) for how in ("anti", "semi")
    )
    return unique.select("text").union(candidates.select("text").distinct())


def _hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    return pmod(xxhash64(*cols), lit(2**32)) / 2**32


def _format_fingerprint_part(lexicon: Column | str, digest: Column) -> Column:
    return concat(lpad(lexicon, 3, "0"), lit(":"), F.hex(digest))


def _secondary_parts(terms: Column) -> Column:
    """Return a fingerprint part for each secondary lexicon subset containing any of ``terms``."""

    def sample_terms(fraction: Column, index: Column) -> Column:
        return sort_array(
            F.filter(terms, lambda term: _hash_to_unit_interval(term, index) < fraction)
        )

    def build_part(subset: Column, index: Column) -> Column:
        return when(
            size(subset) > 0,
            concat(lit("s"), _format_fingerprint_part(index, xxhash64(subset))),
        )

    return array_compact(
        transform(transform(lit(list(SUBSET_FRACTIONS)), sample_terms), build_part)
    )


def build_lexicons(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
) -> DataFrame:
    """Build (``term``, ``lexicon``) rows from document frequencies over the distinct texts.

    Lexicon 0 contains every term whose IDF, ``ln(texts / texts with the term)``, is in the band,
    plus the empty term, which occurs in every text. Each additional lexicon samples its fraction of
    the in-band terms. Regardless of corpus size, the number of in-band terms is at most
    ``exp(max idf)`` times the mean number of distinct terms per text.
    """
    texts = _distinct_texts(docs)
    idf = ln(texts.count() / col("count"))
    band_terms = (
        texts.select(explode(_distinct_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    band_terms = band_terms.where(idf.between(*idf_band) & (col("term") != ""))
    fractions = posexplode(lit([1.0, *subset_fractions])).alias("lexicon", "share")
    sample_hash = _hash_to_unit_interval("term", "lexicon", lit(seed))
    sampled = (
        band_terms.select("term", fractions)
        .where(sample_hash < col("share"))
        .drop("share")
    )
    return materialize(
        sampled.union(docs.sparkSession.range(1).select(lit(""), lit(0)))
    )


def compute_fingerprints(
    docs: DataFrame, lexicons: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of ``lexicon:hash`` parts for each full text.

    Lexicons containing none of a text's terms produce no part. Secondary parts are prefixed with
    ``s``. If a text has no in-band terms, part 0 is the hash of the text itself, so a text with no
    terms at all (such as empty or null text) matches only exact duplicates. Rows with the same keys
    and text are reported once, and null keys are treated like any other. Input already partitioned
    by one of the keys is not shuffled, unless the lexicons are too large to broadcast.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    df = docs.select(*keys, "text").toDF(*key_aliases, "text")
    df = df.withColumn("text_hash", xxhash64(coalesce("text", lit(""))))
    terms = df.withColumn("term", explode(_distinct_terms("text")))
    # Carry the text through the join only on the empty term's row, which matches just lexicon 0.
    terms = terms.withColumn("text", when(col("term") == "", col("text")))
    matched_terms = skew_join(
        terms, broadcast_if_small(lexicons, LEXICON_BROADCAST_BYTES), "term"
    )

    has_no_band_terms = col("terms") == array(lit(""))
    digest = when(has_no_band_terms, col("text_hash")).otherwise(xxhash64("terms"))
    num_in_band = size("terms") - 1

    def build_parts_if_needed(out_of_band: Column) -> Column:
        needs_secondary = num_in_band < MIN_BAND_FRACTION * (
            num_in_band + size(out_of_band)
        )
        return when(needs_secondary, _secondary_parts(out_of_band))

    # Pass the out-of-band terms as a lambda argument so they are evaluated once, not per subset.
    out_of_band = array(array_except(_distinct_terms("text"), "terms"))
    secondary = when(
        col("text").isNotNull(), transform(out_of_band, build_parts_if_needed)[0]
    )
    part = concat_ws(" ", _format_fingerprint_part("lexicon", digest), secondary)
    # Spark sorts rows for this aggregation, which is fastest with the most selective key first.
    return (
        matched_terms.groupBy("text_hash", "lexicon", *key_aliases)
        .agg(
            sort_array(collect_set("term")).alias("terms"), F.max("text").alias("text")
        )
        .groupBy("text_hash", *key_aliases)
        .agg(array_join(sort_array(collect_list(part)), " "))
        .drop("text_hash")
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient (0 to 1) of two fingerprints' parts."""
    left = split(left, " ")
    right = split(right, " ")
    return 2 * size(array_intersect(left, right)) / (size(left) + size(right))
