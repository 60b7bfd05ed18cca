"""Read and write token ids as bit-packed binary files with random access.

A dataset is a directory with ``shards/`` and a Parquet ``manifest/``, which is written last and
lists each shard's documents and its offset in the global token stream. A shard contains, in order:

- a JSON header, padded with spaces to ``HEADER_BYTES``;
- as little-endian 64-bit integers: the document ids, the token offset of each document plus the
  end offset, and the byte offset of each block plus the end offset;
- blocks of ``block_ids`` token ids, packed at the minimum bit width for the vocabulary;
- a line feed.

Files are created through Spark's own writer and commit protocol, so failed or retried tasks leave
no orphaned shards, and any Hadoop file system is supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    from_json,
    inline,
    length,
    regexp_extract,
    substring,
    substring_index,
)

from playmart.llm.bit_packing import bits_needed, pack, unpack
from playmart.llm.ragged import Ragged, lengths_to_bounds, iter_row_spans
from playmart.llm.tokenizer import ID_TYPE, Encoder
from playmart.llm.workers import ID_BROADCAST_BYTES, prepare_workers
from playmart.operators.joins import broadcast_if_small

FORMAT = "packed-token-ids/1"
HEADER_BYTES = 256
IDS_PER_BLOCK = 2**15
IDS_PER_SHARD = 2**22

_IDS_PER_BATCH = 2**20
_SHARD_STATS_SCHEMA = (
    "n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)


def build_shard(
    doc_ids: np.ndarray,
    token_ids: Ragged,
    bit_width: int,
    block_ids: int = IDS_PER_BLOCK,
) -> bytes:
    """Serialize one shard. ``doc_ids`` must be ascending; documents past its end have null ids."""
    starts = range(0, len(token_ids.values), block_ids)
    blocks = [
        pack(token_ids.values[start : start + block_ids], bit_width) for start in starts
    ]
    header = {
        "format": FORMAT,
        "width": bit_width,
        "block_ids": block_ids,
        "n_doc_ids": len(doc_ids),
        "n_documents": len(token_ids),
        "n_tokens": len(token_ids.values),
        "first_doc_id": int(doc_ids[0]) if len(doc_ids) else None,
        "last_doc_id": int(doc_ids[-1]) if len(doc_ids) else None,
    }
    data_offset = HEADER_BYTES + 8 * (len(doc_ids) + len(token_ids) + len(blocks) + 2)
    offsets = data_offset + lengths_to_bounds([len(block) for block in blocks])
    index = np.concatenate([doc_ids, token_ids.bounds, offsets]).astype("<i8")
    return b"".join(
        [json.dumps(header).encode().ljust(HEADER_BYTES), index.tobytes(), *blocks]
    )


class ShardReader:
    """Random-access shard reader that reads only the blocks containing the requested ids."""

    def __init__(self, content: np.ndarray):
        header = json.loads(content[:HEADER_BYTES].tobytes())
        if header.get("format") != FORMAT:
            raise ValueError(f"Not a shard in the format {FORMAT}")
        self.width = header["width"]
        self.block_ids = header["block_ids"]
        self.n_tokens = header["n_tokens"]
        num_blocks = -(-self.n_tokens // self.block_ids)
        section_ends = np.cumsum(
            [header["n_doc_ids"], header["n_documents"] + 1, num_blocks + 1]
        )
        index = np.frombuffer(content, "<i8", section_ends[-1], HEADER_BYTES)
        self.doc_ids, self.starts, self._offsets = np.split(index, section_ends[:-1])
        self._content = content
        if len(content) < self._offsets[-1]:
            raise ValueError("The shard is cut off")

    @classmethod
    def open(cls, path: str) -> ShardReader:
        """Memory-map a local shard file, as a training data loader would."""
        return cls(np.memmap(path, np.uint8, "r"))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"Ids {start} to {stop} are not among the {self.n_tokens} stored"
            )
        token_ids = np.empty(stop - start, ID_TYPE)
        for block_start in range(start - start % self.block_ids, stop, self.block_ids):
            block = self._content[self._offsets[block_start // self.block_ids] :]
            low = max(start, block_start)
            high = min(stop, block_start + self.block_ids)
            values = unpack(block, self.width, high - block_start)
            token_ids[low - start : high - start] = values[low - block_start :]
        return token_ids

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given id."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.starts[row], self.starts[row + 1])


def _read_shard_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{dataset_dir}/shards")
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _list_shards(files: DataFrame) -> DataFrame:
    """Return each shard's header statistics and global ``start`` offset, based on write task order."""
    header = from_json(
        substring("content", 1, HEADER_BYTES).cast("string"), _SHARD_STATS_SCHEMA
    )
    task_id = regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    task_window = Window.partitionBy("task").orderBy(length("file"), "file")
    shards = files.select("file", task_id.alias("task"), inline(array(header)))
    shards = shards.withColumn(
        "before", F.sum("n_tokens").over(task_window) - col("n_tokens")
    )
    # One row per write task, so this is small enough to sort globally and broadcast.
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    return (
        shards.join(
            broadcast(task_totals.select("task", task_offset.alias("earlier"))), "task"
        )
        .withColumn("start", col("earlier") + col("before"))
        .drop("task", "earlier", "before")
    )


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int | None = None,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new dataset in ``doc_id`` order.

    A shard is flushed after the batch that brings it to at least ``shard_ids`` tokens; documents
    are never split across shards. A null or empty text produces only the end id. Every row is
    written: rows with the same id are ordered by text, and null ids come last.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = Encoder(tokenizer_path)
    bit_width = bits_needed(max(encoder.vocabulary_size, (end_id or 0) + 1))
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def finalize_shard(
        doc_ids: list[np.ndarray], token_ids: list[Ragged]
    ) -> pa.RecordBatch:
        content = build_shard(
            np.concatenate(doc_ids), Ragged.stack(token_ids), bit_width
        )
        return pa.record_batch({"content": [content]})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, token_ids = [], []
        for batch in batches:
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            token_ids.append(
                broadcast_encoder.value.encode(Ragged.from_arrow(batch["text"]), end_id)
            )
            if sum(len(chunk.values) for chunk in token_ids) >= shard_ids:
                yield finalize_shard(doc_ids, token_ids)
                doc_ids, token_ids = [], []
        if token_ids:
            yield finalize_shard(doc_ids, token_ids)

    sorted_docs = docs.select(col("doc_id").cast("long"), "text")
    sort_key = asc_nulls_last("doc_id")
    sorted_docs = sorted_docs.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    shards = sorted_docs.mapInArrow(encode_partition, "content binary")
    # The text writer outputs string bytes unchanged, so it can be used to write raw binary files.
    writer = shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{dataset_dir}/shards", compression="none")
    _list_shards(_read_shard_files(spark, dataset_dir)).write.parquet(
        f"{dataset_dir}/manifest"
    )


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each shard's ``file``, first and last document id, counts and ``start`` offset."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(
            Ragged.from_arrow(batch["content"]), batch["start"].to_pylist()
        ):
            shard = ShardReader(content)
            null_ids = pa.nulls(len(shard.starts) - 1 - len(shard.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([pa.array(shard.doc_ids.copy()), null_ids])
            for start_row, stop_row in iter_row_spans(shard.starts, _IDS_PER_BATCH):
                bounds = shard.starts[start_row : stop_row + 1]
                token_ids = Ragged(shard.ids(bounds[0], bounds[-1]), bounds - bounds[0])
                columns = [
                    doc_ids[start_row:stop_row],
                    start + bounds[:-1],
                    token_ids.lengths,
                    token_ids.to_arrow(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    shard_offsets = read_manifest(spark, dataset_dir).select("file", "start")
    files = _read_shard_files(spark, dataset_dir).join(
        broadcast_if_small(shard_offsets, ID_BROADCAST_BYTES), "file"
    )
    return files.mapInArrow(
        _unpack_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
