"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Texts are duplicates if they are identical after removing all ASCII whitespace. Each group of
duplicates keeps the text with the most characters, breaking ties by smallest id.

Each partition counts its fingerprints in one filter per shard of the fingerprint space, so even a
text with a billion copies takes one entry per partition. The filters are then merged by shard.
Texts are only compared for documents whose fingerprint occurs more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    isnull,
    length,
    lit,
    min_by,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from playmart.llm.quotient_filter import CountingQuotientFilter
from playmart.llm.ragged import Ragged, run_bounds
from playmart.llm.words import WHITESPACE
from playmart.llm.workers import ID_BROADCAST_BYTES, count_groups, prepare_workers
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.storage.scratch import Scratch

FINGERPRINT_BITS = 48
FINGERPRINTS_PER_SHARD = 2**20

_FINGERPRINTS_PER_BATCH = 2**22


def remove_whitespace(text: Column | str) -> Column:
    """Normalize text for comparison by removing ASCII whitespace. Null is treated as empty."""
    whitespace_chars = map(lit, WHITESPACE)
    return reduce(replace, whitespace_chars, coalesce(text, lit("")))


def _batch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in large batches while bounding memory use."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().astype(np.uint64))
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def find_duplicate_fingerprints(df: DataFrame, bits: int, num_shards: int) -> DataFrame:
    """Return each ``fingerprint``, ``bits`` bits wide, that occurs in more than one row."""

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _batch_fingerprints(batches):
            values = values[np.argsort(values % num_shards)]
            shards = Ragged(values, run_bounds(values % num_shards))
            filters = [
                CountingQuotientFilter.of(shard, bits).to_bytes() for shard in shards
            ]
            shard_ids = (values[shards.bounds[:-1]] % num_shards).astype(np.int64)
            yield pa.record_batch(
                {"shard": shard_ids, "filter": pa.array(filters, pa.binary())}
            )

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = map(
            CountingQuotientFilter.from_bytes, Ragged.from_arrow(shard["filter"])
        )
        values, counts = CountingQuotientFilter.merge(list(filters)).items()
        return pa.table({"fingerprint": values[counts > 1].astype(np.int64)})

    prepare_workers(df.sparkSession)
    filters = df.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint long")


def _find_duplicate_candidates(
    docs: DataFrame, bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``text_sha256`` and the ids of candidate duplicates (as ``suspect``)."""
    scratch = Scratch(docs.sparkSession)
    digest = sha2(remove_whitespace("text"), 256).alias("text_sha256")
    digests = scratch.keep(docs.select("doc_id", digest))
    first_60_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.select(
        "doc_id", shiftright(first_60_bits, 60 - bits).alias("fingerprint")
    )
    num_shards = count_groups(
        docs.sparkSession, digests.count(), FINGERPRINTS_PER_SHARD
    )
    candidates = skew_join(
        fingerprints,
        find_duplicate_fingerprints(fingerprints, bits, num_shards),
        "fingerprint",
        "semi",
    )
    candidates = scratch.keep(candidates.select(col("doc_id").alias("suspect")))
    return digests, broadcast_if_small(candidates, ID_BROADCAST_BYTES)


def _join_candidates(df: DataFrame, candidates: DataFrame, how: str) -> DataFrame:
    return df.join(candidates, df["doc_id"].eqNullSafe(candidates["suspect"]), how)


def _dedup_order() -> Column:
    """Return the sort key for duplicates. The row with the smallest key is kept."""
    text_length = length(coalesce("text", lit("")))
    return struct(
        (-text_length).alias("brevity"), isnull("doc_id").alias("unnamed"), "doc_id"
    )


def find_exact_duplicates(docs: DataFrame, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Null, empty and whitespace-only texts all compare equal. Rows with the same id and equal texts
    are reported once, but each counts toward ``group_size``. Null is treated as an id that sorts
    last. Lowering ``bits`` increases the number of documents verified but never changes the result.
    """
    digests, candidates = _find_duplicate_candidates(docs, bits)
    normalized = _join_candidates(docs, candidates, "semi").select(
        remove_whitespace("text").alias("bytes"), _dedup_order().alias("precedence")
    )
    groups = normalized.groupBy("bytes").agg(
        F.min("precedence")["doc_id"].alias("keep_id"), count("*").alias("group_size")
    )
    verified = skew_join(normalized, groups, "bytes").select(
        "precedence.doc_id",
        "keep_id",
        "group_size",
        sha2("bytes", 256).alias("text_sha256"),
    )
    singletons = _join_candidates(digests, candidates, "anti").select(
        "doc_id", "doc_id", lit(1), "text_sha256"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    result = verified.distinct().union(singletons)
    return result.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_exact_duplicates`."""
    _, candidates = _find_duplicate_candidates(docs, bits)
    deduplicated = (
        _join_candidates(docs, candidates, "semi")
        .groupBy(remove_whitespace("text"))
        .agg(min_by(struct("*"), struct(_dedup_order(), "text")).alias("winner"))
    )
    return _join_candidates(docs, candidates, "anti").union(
        deduplicated.select("winner.*")
    )
