"""Near-duplicate detection using b-bit MinHash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first. The rest are hashed into band buckets
and compared in *tiles*: groups of bounded weight, each processed by one task. Within a tile,
signature similarity filters out unlikely pairs, full shingle sets verify the rest, and the task
emits only a spanning forest. Pairs are never materialised as rows, and large buckets are split
across many tiles.

The first pass groups each document by its leader, the smallest id it shares a bucket with. This
connects nearly every component while shuffling only one or two copies of each text. The second
pass is exhaustive: it tiles every pair that shares a bucket and is not yet connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from playmart.llm.minhash import MinHashScheme, shingle_sets
from playmart.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    factorize,
    run_bounds,
    rebatch_by_key,
)
from playmart.llm.workers import ID_BROADCAST_BYTES, prepare_workers
from playmart.operators.graph import connected_components
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.storage.scratch import Scratch

DOCUMENTS_PER_BLOCK = 256

# Shingles per unit of document weight. Weighting by size also bounds a tile's memory use.
_SHINGLES_PER_DOCUMENT = 2048
_ANY_BAND = -1


def _compute_signatures(
    texts: DataFrame, scheme: MinHashScheme, keep_text: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_digest`` and the packed ``signature`` per row."""

    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(Ragged.from_arrow(batch["text"]), scheme.shingle_words)
            bounds = lengths_to_bounds([scheme.signature_bytes] * len(sets))
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "signature": Ragged(scheme.sign(sets).ravel(), bounds).to_arrow(),
            }
            yield pa.record_batch(
                columns | ({"text": batch["text"]} if keep_text else {})
            )

    schema = "doc_id long, n_shingles long, set_digest binary, signature binary"
    return texts.mapInArrow(
        sign_batches, schema + (", text string" if keep_text else "")
    )


def _find_shared_buckets(signatures: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the members of multi-document LSH buckets, with the smallest id as ``leader``."""
    band_bytes = scheme.band_bytes
    bands = signatures.select(
        "*", explode(sequence(lit(0), lit(scheme.bands - 1))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "band", "doc_id")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return skew_join(members, bucket_stats.where("n > 1").drop("n"), "bucket")


def _flag_candidates(tiles: pa.Table, scheme: MinHashScheme) -> np.ndarray:
    """Flag rows whose signature is similar to one from another component in the same tile.

    A pair that shares several bands is considered only in the first.
    """
    tile, band, component = (
        tiles[name].to_numpy() for name in ("tile", "band", "component")
    )
    signatures = Ragged.from_arrow(tiles["signature"]).values.reshape(len(tiles), -1)
    bounds = run_bounds(tile)
    rows = np.arange(len(tiles))
    is_candidate = np.zeros(len(tiles), bool)
    max_offsets = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    for offset in range(1, max_offsets.max() + 1):
        rows = rows[max_offsets[rows] >= offset]
        left = rows[component[rows] != component[rows + offset]]
        left = left[~(is_candidate[left] & is_candidate[left + offset])]
        estimates = scheme.estimate(signatures[left], signatures[left + offset])
        left = left[estimates >= scheme.lowest_estimate]
        first_band = scheme.first_shared_band(
            signatures[left], signatures[left + offset]
        )
        left = left[(band[left] == _ANY_BAND) | (band[left] == first_band)]
        is_candidate[left] = is_candidate[left + offset] = True
    return is_candidate


def _merge_similar_components(
    sets: list[np.ndarray], components: np.ndarray, threshold: Fraction
) -> None:
    """Merge components in place when a pair of their sets meets the Jaccard threshold.

    The merged component takes the smallest component id.
    """
    vocabulary, codes = factorize(np.concatenate(sets))
    shingles = Ragged(
        codes, lengths_to_bounds([len(shingle_set) for shingle_set in sets])
    )
    sizes = shingles.lengths
    in_current_set = np.zeros(len(vocabulary), bool)
    for row in range(len(sets) - 1):
        other_rows = row + np.flatnonzero(components[row:] != components[row])
        if not len(other_rows):
            continue
        other_sets = shingles.take(other_rows)
        in_current_set[shingles[row]] = True
        intersection = np.add.reduceat(
            in_current_set[other_sets.values], other_sets.bounds[:-1], dtype=np.int64
        )
        in_current_set[shingles[row]] = False
        union = sizes[row] + sizes[other_rows] - intersection
        matches = other_rows[
            threshold.denominator * intersection >= threshold.numerator * union
        ]
        if len(matches):
            component_ids = components[np.append(matches, row)]
            components[np.isin(components, component_ids)] = component_ids.min()


def _find_component_merges(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Map each ``component`` connected to a lower id by matches in tiles to its ``merged`` id."""
    threshold = Fraction(scheme.threshold).limit_denominator(10**6)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            filtered = table.filter(_flag_candidates(table, scheme))
            yield from filtered.select(["tile", "doc_id", "component"]).to_batches()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            sets = shingle_sets(Ragged.from_arrow(table["text"]), scheme.shingle_words)
            before = table["component"].to_numpy()
            after = before.copy()
            for start, stop in pairwise(run_bounds(table["tile"].to_numpy())):
                _merge_similar_components(
                    sets[start:stop], after[start:stop], threshold
                )
            yield pa.record_batch({"before": before, "after": after}).filter(
                before != after
            )

    def join_and_partition(rows: DataFrame, column: str) -> DataFrame:
        joined = skew_join(rows, candidates.select("doc_id", column), "doc_id")
        return joined.repartition("tile").sortWithinPartitions("tile")

    filtered = join_and_partition(tiles, "signature").mapInArrow(
        filter_candidates, tiles.drop("band").schema.toNullable()
    )
    edges = join_and_partition(filtered, "text").mapInArrow(
        verify_candidates, "before long, after long"
    )
    return connected_components(edges).toDF("component", "merged")


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(rows, merges, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _count_blocks(weight: Column, block_documents: int) -> Column:
    return ceil(weight / block_documents)


def _assign_block(num_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), num_blocks)


def _build_leader_tiles(nodes: DataFrame, block_documents: int) -> DataFrame:
    """Build one tile per leader, splitting oversized groups into several.

    Each document in a split group goes to up to two tiles, so the overlap connects them.
    """
    groups = nodes.groupBy("leader").agg(
        _count_blocks(F.sum("weight"), block_documents).alias("blocks")
    )
    blocks = array_distinct(
        array(*[_assign_block(col("blocks"), salt) for salt in (0, 1)])
    )
    return (
        skew_join(nodes.select("doc_id", "leader"), groups, "leader")
        .withColumn("block", explode(blocks))
        .select(
            xxhash64("leader", "block").alias("tile"),
            lit(_ANY_BAND).alias("band"),
            "doc_id",
            col("doc_id").alias("component"),
        )
    )


def _build_remaining_pair_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build two-block tiles covering each bucket's pairs, except within its largest component.

    The largest component is chosen by weight. Its blocks are numbered last and never paired with
    each other.
    """
    components = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = components.groupBy("bucket").agg(
        max_by("component", struct("weight", "component")).alias("heaviest"),
        _count_blocks(F.max("weight"), block_documents).alias("inner"),
        _count_blocks(F.sum("weight") - F.max("weight"), block_documents).alias(
            "outer"
        ),
    )
    inner = col("inner")
    outer = col("outer")
    is_inner = col("component") == col("heaviest")
    block = when(is_inner, outer + _assign_block(inner)).otherwise(_assign_block(outer))
    partner_blocks = sequence(
        lit(0), when(is_inner, outer).otherwise(outer + inner) - 1
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        skew_join(members, buckets.where(outer > 0), "bucket")
        .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
        .where(col("block") != col("partner"))
        .select(tile.alias("tile"), "band", "doc_id", "component")
    )


def _run_merge_passes(
    texts: DataFrame, signatures: DataFrame, scheme: MinHashScheme, block_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the component merges from both passes, comparing only texts that share a bucket."""
    weight = least(
        ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT), lit(block_documents)
    )
    with Scratch(texts.sparkSession) as scratch:
        members = scratch.keep(_find_shared_buckets(signatures, scheme))
        leaders = scratch.keep(
            members.groupBy("doc_id").agg(F.min("leader").alias("leader"))
        )
        candidate_ids = broadcast_if_small(leaders.select("doc_id"), ID_BROADCAST_BYTES)
        candidates = texts.join(candidate_ids, "doc_id", "semi").distinct()
        candidates = scratch.keep(
            _compute_signatures(candidates, scheme, keep_text=True)
        )
        weights = candidates.groupBy("doc_id").agg(F.sum(weight).alias("weight"))
        nodes = leaders.join(weights, "doc_id")

        leader_merges = _find_component_merges(
            _build_leader_tiles(nodes, block_documents), candidates, scheme
        )
        nodes = _apply_merges(
            weights.withColumn("component", col("doc_id")), leader_merges
        )
        members = scratch.keep(members.drop("leader").join(nodes, "doc_id"))
        return leader_merges, _find_component_merges(
            _build_remaining_pair_tiles(members, block_documents), candidates, scheme
        )


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets meets the scheme's
    threshold. Each connected component is identified by its smallest id, and that document is kept.
    Texts are compared without truncation. Null, empty or blank texts never match. Rows with a null
    id never match and are always kept. Duplicate input rows are each returned with the same result.
    """
    prepare_workers(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()

    signatures = scratch.keep(_compute_signatures(texts, scheme))
    distinct_sets = signatures.where(is_matchable).groupBy("set_digest", "signature")
    distinct_sets = scratch.keep(distinct_sets.agg(F.min("doc_id").alias("doc_id")))
    components = distinct_sets.select("set_digest", col("doc_id").alias("component"))
    components = reduce(
        _apply_merges,
        _run_merge_passes(texts, distinct_sets, scheme, block_documents),
        components,
    )
    component_id = when(is_matchable, col("component")).otherwise(col("doc_id"))
    return skew_join(
        signatures.drop("signature"), components, "set_digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept.

    Rows that share an id are kept or dropped together.
    """
    keep_flags = (
        find_near_duplicates(docs, scheme)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    duplicate_ids = Scratch(docs.sparkSession).keep(
        keep_flags.where(~col("kept")).select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, ID_BROADCAST_BYTES)
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")
