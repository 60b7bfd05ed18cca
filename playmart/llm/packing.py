"""Pack documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into pools of bounded size, each a random sample of the corpus's length
distribution, and every pool is packed independently by bin completion. A pool fills about a
thousand sequences or more, so its one partially filled sequence wastes less than 0.1% of capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playmart.llm.bin_completion import MAX_SEARCH_STEPS, pack_bins
from playmart.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from playmart.llm.tokenizer import Encoder
from playmart.llm.workers import prepare_workers, get_shuffle_partitions

SEQUENCE_LENGTH = 4096
PIECES_PER_POOL = 2**14

# Each pool is held in memory, so use smaller pools when the pieces include their token ids.
PIECES_PER_POOL_WITH_IDS = 2**12

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its index ``piece``, its ``start`` offset in the document,
    its ``length`` and its token ``ids`` as little-endian 32-bit integers. A null or empty text
    produces a single one-token piece.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder.value.encode(Ragged.from_arrow(batch["text"]), end_id)
            piece_counts = -(-ids.lengths // capacity)
            piece_indices = concat_ranges(0, piece_counts)
            bounds = np.append(
                concat_ranges(ids.bounds[:-1], piece_counts, capacity), len(ids.values)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(np.arange(len(ids)), piece_counts)
                    ),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": Ragged(ids.values, bounds).to_arrow(),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def count_pools(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, pool_pieces: int = PIECES_PER_POOL
) -> int:
    """Return the pool count for ``pool_pieces`` pieces each, assuming at worst one token per byte."""
    max_pieces = 1 + floor(octet_length(coalesce("text", lit(""))) / capacity)
    return math.ceil((docs.agg(F.sum(max_pieces)).first()[0] or 1) / pool_pieces)


def pack_pieces(
    pieces: DataFrame,
    num_pools: int,
    capacity: int = SEQUENCE_LENGTH,
    max_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and other columns pass through. Pieces of equal length are
    placed in id order, so the result does not depend on partitioning. ``max_steps`` limits the
    search in each pool, not the number of rows packed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_keys = [
        (name, "ascending") for name in ("length", "doc_id", "piece", "offset")
    ]

    def pack_pool(pool: pa.Table) -> pa.Table:
        bins = pack_bins(pool["length"].to_numpy().tolist(), capacity, max_steps)
        slots = Ragged.from_rows([np.array(sizes) for sizes in bins])
        bin_indices = slots.owners()
        slot_offsets = lengths_to_bounds(slots.values)
        row_to_slot = np.empty(len(pool), np.int64)
        row_to_slot[pc.sort_indices(pool, sort_keys).to_numpy()] = np.argsort(
            slots.values, kind="stable"
        )
        assignments = {
            "sequence_id": pool["sequence_id"].to_numpy()
            + num_pools * bin_indices[row_to_slot],
            "offset": (slot_offsets[:-1] - slot_offsets[slots.bounds[bin_indices]])[
                row_to_slot
            ],
        }
        return pa.table(dict(zip(pool.column_names, pool.columns)) | assignments)

    # Until packing, `offset` holds the row hash and `sequence_id` holds the pool id.
    pooled = pieces.withColumn("offset", xxhash64("*"))
    pooled = pooled.withColumn(
        "sequence_id", pmod("offset", lit(num_pools)).cast("int")
    )
    num_partitions = min(num_pools, get_shuffle_partitions(pieces.sparkSession))
    pooled = pooled.repartitionById(num_partitions, "sequence_id")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = PIECES_PER_POOL_WITH_IDS,
) -> DataFrame:
    """Apply :func:`tokenize_and_split` and then :func:`pack_pieces`, keeping the token ids.

    Every row is packed, including duplicates and rows with a null id.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, end_id, capacity)
    return pack_pieces(pieces, count_pools(docs, capacity, pool_pieces), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
