"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Every document is split into blocks of half a window, so any duplicate of at least window length
contains a complete block of its source document. The stages are:

1. *Index and probe.* Build a sharded index of the blocks and probe it with every sliding window of
   block length.
2. *Extend.* Extend each hit in both directions to every full window that contains it. Identical
   windows are shuffled to the same shard, which resolves the earliest document for each. A block
   shared by a million documents is therefore extended once per document, not once per pair.
3. *Remove.* Merge overlapping confirmed windows into maximal spans and remove them.

Texts are shuffled once, into size-bounded *document groups* (the ``pile`` column) that all three
stages read. Groups and shards exchange packed arrays of hashes. A group emits each hash at most
twice, which limits skew from hot passages. Windows are considered equal if both their 64-bit word
hashes and their shards match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from playmart.llm.ragged import (
    Ragged,
    concat_ranges,
    run_bounds,
    run_starts,
    sorted_distinct,
)
from playmart.llm.words import CHUNK_BYTES, RollingHashes, Words
from playmart.llm.workers import count_groups, prepare_workers, get_shuffle_partitions

WINDOW_WORDS = 50
DOC_GROUP_BYTES = 2**23

# An index shard keeps only blocks in memory and streams the probes, so it can serve many groups.
_DOC_GROUPS_PER_INDEX_SHARD = 32
_ROW_OVERHEAD_BYTES = 64
_MAX_DOC_ID = np.iinfo(np.int64).max
_OCCURRENCE_DTYPE = np.dtype([("window", "<u8"), ("doc_id", "<i8")])

_PACKET_SCHEMA = "pile int, shard int, packed binary"
_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start long, stop long, source_id long>>"


def _hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(num_shards) >> 32


def _build_packets(
    doc_group: pa.Table, shards: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack the values into one row per run of equal shard ids."""
    bounds = run_bounds(shards)
    return pa.table(
        {
            "pile": np.full(len(bounds) - 1, doc_group["pile"][0].as_py(), np.int32),
            "shard": shards[bounds[:-1]].astype(np.int32),
            "packed": Ragged(values, bounds).to_arrow(),
        }
    )


def _build_replies(packets: pa.Table, payloads: Ragged) -> pa.Table:
    """Replace each packet's payload, dropping packets whose new payload is empty."""
    replies = packets.select(["pile", "shard"]).append_column(
        "packed", payloads.to_arrow()
    )
    return replies.filter(payloads.lengths > 0)


def _doc_ids(doc_group: pa.Table) -> np.ndarray:
    return doc_group["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()


def _iter_chunks(
    doc_group: pa.Table,
) -> Iterator[tuple[np.ndarray, Ragged, Words, RollingHashes]]:
    """Yield a group's document ids, texts, words and rolling hashes in small chunks."""
    doc_ids = _doc_ids(doc_group)
    for texts in Ragged.from_arrow(doc_group["text"]).chunks(CHUNK_BYTES):
        words = Words.of(texts)
        yield doc_ids[: len(texts)], texts, words, RollingHashes(words)
        doc_ids = doc_ids[len(texts) :]


class _SortedSet:
    """Binary search over sorted hashes, with a low-bit prefilter that rejects most non-members."""

    def __init__(self, members: np.ndarray):
        self.members = members
        self._mask = 2 ** (8 * len(members)).bit_length() - 1
        self._may_hold = np.zeros(self._mask + 1, bool)
        self._may_hold[members & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and in ``members``."""
        candidates = np.flatnonzero(self._may_hold[hashes & self._mask])
        indices = np.searchsorted(self.members, hashes[candidates]).clip(
            max=len(self.members) - 1
        )
        is_match = self.members[indices] == hashes[candidates]
        return candidates[is_match], indices[is_match]


def _probe_shard(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Yield the probes that match a block, then the blocks that were matched or are duplicated."""
    blocks, table = [], next(tables)
    while table is not None and not table["is_probe"][0].as_py():
        blocks.append(table)
        table = next(tables, None)
    if not blocks:
        return
    block_packets = pa.concat_tables(blocks)
    keys = Ragged.from_arrow(block_packets["packed"], np.uint32)
    unique_keys, inverse, counts = np.unique(
        keys.values, return_inverse=True, return_counts=True
    )
    index = _SortedSet(unique_keys)
    is_hit = counts > 1
    while table is not None:
        probes = Ragged.from_arrow(table["packed"], np.uint32)
        hits, key_indices = index.find(probes.values)
        is_hit[key_indices] = True
        yield _build_replies(
            table, Ragged(probes.values[hits], np.searchsorted(hits, probes.bounds))
        )
        table = next(tables, None)
    yield _build_replies(block_packets, keys.where(is_hit[inverse]))


def _probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the index hits. Packets must be sorted by shard, with blocks before probes."""
    tables = (
        pa.Table.from_batches([batch[start:stop]])
        for batch in batches
        for start, stop in pairwise(
            run_bounds(
                2 * batch["shard"].to_numpy() + batch["is_probe"].to_numpy(False)
            )
        )
    )
    for _, shard_tables in groupby(tables, lambda table: table["shard"][0].as_py()):
        for replies in _probe_shard(shard_tables):
            yield from replies.to_batches()


def _resolve_source_ids(packets: pa.Table) -> pa.Table:
    """Return a window's earliest document id for each of its occurrences in a later document."""
    occurrences = Ragged.from_arrow(packets["packed"], _OCCURRENCE_DTYPE)
    windows, inverse = np.unique(occurrences.values["window"], return_inverse=True)
    min_doc_ids = np.full(len(windows), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, inverse, occurrences.values["doc_id"])
    sources = occurrences.values.copy()
    sources["doc_id"] = min_doc_ids[inverse]
    is_duplicate = sources["doc_id"] < occurrences.values["doc_id"]
    return _build_replies(
        packets, Ragged(sources, occurrences.bounds).where(is_duplicate)
    )


def _remove_spans(
    texts: Ragged, words: Words, starts: np.ndarray, stops: np.ndarray
) -> Ragged:
    """Remove each word span and its trailing whitespace (leading, if the span ends the text)."""
    if not len(starts):
        return texts
    doc_rows = np.searchsorted(words.bounds, starts, "right") - 1
    is_prefix = starts == words.bounds[doc_rows]
    is_suffix = stops == words.bounds[doc_rows + 1]
    prev_ends = np.where(is_prefix, texts.bounds[doc_rows], words.ends[starts - 1])
    byte_starts = np.where(is_suffix, prev_ends, words.starts[starts])
    byte_stops = np.where(
        is_suffix, texts.bounds[doc_rows + 1], words.starts[stops % len(words.starts)]
    )
    segments = [
        texts.values[a:b]
        for a, b in zip([0, *byte_stops], [*byte_starts, len(texts.values)])
    ]
    removed_bytes = np.bincount(
        doc_rows + 1, byte_stops - byte_starts, len(texts.bounds)
    ).astype(np.int64)
    return Ragged(np.concatenate(segments), texts.bounds - np.cumsum(removed_bytes))


@dataclass(frozen=True)
class _DocGroupProcessor:
    """Processes one document group in each of the three deduplication stages."""

    window: int
    index_shards: int
    window_shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _anchor_keys(self, rolling: RollingHashes, starts: np.ndarray) -> np.ndarray:
        """Build keys from a shard id and 32 hash bits. The extend stage discards rare false hits."""
        hashes = rolling.at(starts, self.block)
        return _hash_to_shard(hashes, self.index_shards) << 32 | hashes & np.uint64(
            2**32 - 1
        )

    def list_anchors(self, doc_group: pa.Table) -> pa.Table:
        blocks, probes = [], []
        for _, _, _, rolling in _iter_chunks(doc_group):
            starts = rolling.starts(self.block)
            keys = self._anchor_keys(rolling, starts.values)
            is_block = concat_ranges(0, starts.lengths) % self.block == 0
            blocks.append(keys[is_block])
            probes.append(keys[~is_block])
        blocks, probes = np.sort(np.concatenate(blocks)), sorted_distinct(
            np.concatenate(probes)
        )
        blocks = np.append(blocks[:2], blocks[2:][blocks[2:] != blocks[:-2]])
        tables = [
            _build_packets(doc_group, keys >> 32, keys.astype(np.uint32))
            for keys in (blocks, probes)
        ]
        is_probe = np.repeat([False, True], [len(packets) for packets in tables])
        return pa.concat_tables(tables).append_column("is_probe", pa.array(is_probe))

    def extend_hits(self, doc_group: pa.Table, hits: pa.Table) -> pa.Table:
        keys = Ragged.from_arrow(hits["packed"], np.uint32)
        shards = hits["shard"].to_numpy().astype(np.uint64)[keys.owners()]
        anchors = _SortedSet(np.sort(shards << 32 | keys.values))
        candidates = []
        for doc_ids, _, words, rolling in _iter_chunks(doc_group):
            probe_starts = rolling.starts(self.block).values
            is_hit = np.zeros(len(words.starts) + 1, bool)
            is_hit[
                probe_starts[anchors.find(self._anchor_keys(rolling, probe_starts))[0]]
                + 1
            ] = True
            hits_before = np.cumsum(is_hit)
            windows = rolling.starts(self.window)
            contains_hit = (
                hits_before[windows.values + self.block] > hits_before[windows.values]
            )
            windows = windows.where(contains_hit)
            shards = _hash_to_shard(
                rolling.at(windows.values, self.block), self.window_shards
            )
            hashes = rolling.at(windows.values, self.window)
            candidates.append((doc_ids[windows.owners()], hashes, shards))
        columns = [np.concatenate(chunks) for chunks in zip(*candidates)]
        order = np.lexsort(columns)
        doc_ids, hashes, shards = (column[order] for column in columns)
        # Per window, emit the group's first document (a possible source) and last (a possible copy).
        is_first = run_starts(hashes) | run_starts(shards)
        should_emit = is_first | np.roll(is_first, -1)
        occurrences = np.rec.fromarrays(
            [hashes[should_emit], doc_ids[should_emit]], _OCCURRENCE_DTYPE
        )
        return _build_packets(doc_group, shards[should_emit], occurrences)

    def cut_repeats(self, doc_group: pa.Table, replies: pa.Table) -> pa.Table:
        sources = Ragged.from_arrow(replies["packed"], _OCCURRENCE_DTYPE).values
        sources = sources[np.argsort(sources["window"])]
        duplicate_hashes = _SortedSet(np.ascontiguousarray(sources["window"]))
        results = []
        for doc_ids, texts, words, rolling in _iter_chunks(doc_group):
            windows = rolling.starts(self.window)
            window_rows, source_rows = duplicate_hashes.find(
                rolling.at(windows.values, self.window)
            )
            doc_rows = windows.owners()[window_rows]
            source_ids = sources["doc_id"][source_rows]
            is_duplicate = source_ids < doc_ids[doc_rows]
            positions = windows.values[window_rows[is_duplicate]]
            doc_rows = doc_rows[is_duplicate]

            is_start = run_starts(doc_rows) | (
                np.diff(positions, prepend=0) > self.window
            )
            starts = positions[is_start]
            stops = positions[np.roll(is_start, -1)] + self.window
            doc_rows = doc_rows[is_start]
            spans = pa.StructArray.from_arrays(
                [
                    *(np.stack([starts, stops]) - words.bounds[doc_rows]),
                    source_ids[is_duplicate][is_start],
                ],
                ["start", "stop", "source_id"],
            )
            span_bounds = np.searchsorted(doc_rows, np.arange(len(texts) + 1))
            columns = {
                "text": _remove_spans(texts, words, starts, stops)
                .to_arrow()
                .view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": np.bincount(doc_rows, stops - starts, len(texts)).astype(
                    np.int64
                ),
                "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            }
            results.append(pa.table(columns))
        tables = (doc_group.drop_columns("pile"), pa.concat_tables(results))
        return pa.table(
            {name: table[name] for table in tables for name in table.column_names}
        )


def _deduplicate_substrings(df: DataFrame, window: int, pile_bytes: int) -> DataFrame:
    """Return ``df`` with deduplicated ``text`` and the ``_RESULT_SCHEMA`` columns."""
    spark = df.sparkSession
    prepare_workers(spark)
    total_bytes = df.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_groups = count_groups(spark, total_bytes, pile_bytes)
    processor = _DocGroupProcessor(
        window, count_groups(spark, num_groups, _DOC_GROUPS_PER_INDEX_SHARD), num_groups
    )

    def repartition(input_df: DataFrame, id_col: str) -> DataFrame:
        """Assign group ids to partitions round-robin, since hashing would spread them unevenly."""
        return input_df.repartitionById(get_shuffle_partitions(spark), col(id_col))

    group_id = pmod(xxhash64("doc_id", "text"), lit(num_groups)).cast("int")
    doc_groups = repartition(df.withColumn("pile", group_id), "pile").groupBy("pile")
    anchors = doc_groups.applyInArrow(
        lambda doc_group: processor.list_anchors(doc_group),
        f"{_PACKET_SCHEMA}, is_probe boolean",
    )
    anchors = repartition(anchors, "shard").sortWithinPartitions("shard", "is_probe")
    hits = anchors.mapInArrow(_probe_index, _PACKET_SCHEMA)
    windows = doc_groups.cogroup(
        repartition(hits, "pile").groupBy("pile")
    ).applyInArrow(
        lambda doc_group, group_hits: processor.extend_hits(doc_group, group_hits),
        _PACKET_SCHEMA,
    )
    sources = (
        repartition(windows, "shard")
        .groupBy("shard")
        .applyInArrow(_resolve_source_ids, _PACKET_SCHEMA)
    )
    return doc_groups.cogroup(
        repartition(sources, "pile").groupBy("pile")
    ).applyInArrow(
        lambda doc_group, replies: processor.cut_repeats(doc_group, replies),
        StructType([*df.schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, pile_bytes: int = DOC_GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    A word is removed if it is part of a sequence of ``window`` words that also occurs in a document
    with a smaller id. Each span is a maximal range ``[start, stop)`` of removed words, with the id
    of the earliest document containing its first window. The rest of the text is unchanged.

    Null texts become empty strings. Duplicates within a document, or across rows with the same id,
    are kept. Null ids are ordered last. Texts are never truncated.
    """
    return _deduplicate_substrings(docs.select("doc_id", "text"), window, pile_bytes)


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, preserving all input columns.

    Rows with every word removed are dropped. Rows with some words removed have ``n_chars``
    recomputed, if that column exists. All other rows are unchanged, including those with null text.
    """
    other_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    input_df = docs.select(
        "doc_id",
        "text",
        isnull("text").alias("no_text"),
        struct(*other_cols).alias("others"),
    )
    is_modified = col("n_removed") > 0
    deduped_df = _deduplicate_substrings(input_df, window, DOC_GROUP_BYTES).where(
        ~is_modified | (col("n_removed") < col("n_words"))
    )

    def restore_column(name: str) -> Column:
        if name == "text":
            return when(~col("no_text"), col("text"))
        original = col("others")[name]
        updated = (
            length("text").cast(docs.schema[name].dataType)
            if name == "n_chars"
            else original
        )
        return when(is_modified, updated).otherwise(original)

    return deduped_df.select(
        *[restore_column(name).alias(name) for name in docs.columns]
    )
