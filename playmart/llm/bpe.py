"""Byte-level BPE encoding by tree concatenation, and the corresponding decoding.

Long texts are recursively split in half, ignoring word boundaries, and the leaves are encoded in
parallel across the cluster. Adjacent halves are then merged bottom-up. Merging can change the
tokens near the boundary, so a window around it is re-encoded. The window doubles in size until the
tokens at both of its ends match the original encoding.

The result is exact: a BPE encoding is correct if every adjacent token pair is, and pre-tokenization
only looks a few characters ahead and behind. Once enough tokens match at each end of the window,
no token outside it can have changed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from playmart.llm.ragged import Ragged, run_bounds, run_starts, rebatch_by_key
from playmart.llm.tokenizer import BYTE_LEVEL_WORDS, ID_TYPE, Encoder, matches_step
from playmart.llm.workers import prepare_workers

LEAF_BYTES = 2**14

# Pre-tokenization depends on at most four characters (up to four bytes each) on either side.
_WORD_CONTEXT_BYTES = 16
_IDS_PER_CHUNK = 2**18


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes other than space represent themselves."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + index): byte for index, byte in enumerate(remapped)}


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def split_utf8(text: np.ndarray, leaf_bytes: int) -> list[np.ndarray]:
    """Recursively halve UTF-8 bytes at character boundaries until parts fit in ``leaf_bytes``."""
    middle = len(text) // 2
    while middle < len(text) and _is_continuation_byte(text[middle]):
        middle += 1
    if len(text) <= leaf_bytes or middle == len(text):
        return [text]
    return split_utf8(text[:middle], leaf_bytes) + split_utf8(text[middle:], leaf_bytes)


class ByteCodec(Encoder):
    """Lossless encoder and decoder for byte-level BPE tokenizers without a normalizer."""

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self.definition)
        if not (
            self.word_by_word
            and config["model"]["type"] == "BPE"
            and config["normalizer"] is None
            and matches_step(config["pre_tokenizer"], BYTE_LEVEL_WORDS)
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = _byte_alphabet()
        added_tokens = config["added_tokens"]
        # The extra entry is an empty placeholder for out-of-vocabulary ids.
        tokens = [b""] * (self.vocabulary_size + 1)
        for token, token_id in config["model"]["vocab"].items():
            tokens[token_id] = bytes(alphabet.get(character, 0) for character in token)
        for token in added_tokens:
            tokens[token["id"]] = token["content"].encode()
        self._tokens = pa.array(tokens, pa.large_binary())
        self._starts_inside = [
            bool(token) and _is_continuation_byte(token[0]) for token in tokens
        ]
        self._margin = _WORD_CONTEXT_BYTES + max(
            [0, *(len(tokens[t["id"]]) for t in added_tokens)]
        )

    def _spell(self, ids: np.ndarray) -> Ragged:
        return Ragged.from_arrow(
            self._tokens.take(np.minimum(ids, self.vocabulary_size))
        )

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row of token ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        texts = []
        for chunk in ids.chunks(_IDS_PER_CHUNK):
            token_bytes = self._spell(chunk.values)
            rows = Ragged(token_bytes.values, token_bytes.bounds[chunk.bounds])
            texts += [str(row, "utf-8", "replace") for row in rows]
        return pa.array(texts, pa.string())

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the token ids of their concatenation."""
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            stop = min(radius, len(right))
            while start > 0 and self._starts_inside[left[start]]:
                start -= 1
            while stop < len(right) and self._starts_inside[right[stop]]:
                stop += 1
            old = np.concatenate([left[start:], right[:stop]])
            new = np.array(
                self.encode_whole([self._spell(old).values.tobytes()])[0], ID_TYPE
            )
            left_matches = start == 0 or np.array_equal(new[:margin], old[:margin])
            right_matches = stop == len(right) or np.array_equal(
                new[-margin:], old[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new, right[stop:]])
            radius *= 2

    def join_tree(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge the token ids of consecutive leaves into those of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:])
        )


def _split_into_leaves(long_texts: DataFrame, leaf_bytes: int) -> DataFrame:
    """Return one row per ``leaf``. Texts are keyed by id and ``digest``, since ids may repeat."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [
                split_utf8(text, leaf_bytes)
                for text in Ragged.from_arrow(batch["text"])
            ]
            counts = [len(parts) for parts in leaves]
            texts = Ragged.from_rows([part for parts in leaves for part in parts])
            yield (
                batch.drop_columns("text")
                .take(np.repeat(np.arange(len(counts)), counts))
                .append_column(
                    "leaf", pa.array(np.concatenate([np.arange(n) for n in counts]))
                )
                .append_column("text", texts.to_arrow())
            )

    keyed = long_texts.select("doc_id", sha2("text", 256).alias("digest"), "text")
    return keyed.mapInArrow(
        split_batches, "doc_id long, digest string, leaf long, text binary"
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_bytes: int = LEAF_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column. Texts of at most
    ``leaf_bytes`` form a single leaf and are not shuffled. Null or empty text yields no token ids.
    Every input row produces one output row, including duplicate rows and rows with a null or
    duplicate ``doc_id``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    codec = spark.sparkContext.broadcast(ByteCodec(tokenizer_path))

    def build_batch(doc_ids: pa.Array, ids: Ragged) -> pa.RecordBatch:
        decoded = {"decoded": codec.value.decode(ids)} if decode else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids.to_arrow(), **decoded})

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield build_batch(
                batch["doc_id"], codec.value.encode(Ragged.from_arrow(batch["text"]))
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = codec.value.encode(Ragged.from_arrow(batch["text"]))
            yield batch.drop_columns("text").append_column("ids", ids.to_arrow())

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tree"):
            leaves, leaf_idx = (
                Ragged.from_arrow(table["ids"], ID_TYPE),
                table["leaf"].to_numpy(),
            )
            is_first = run_starts(table["tree"].to_numpy()) | run_starts(leaf_idx) & (
                leaf_idx == 0
            )
            merged = []
            for start, stop in pairwise(run_bounds(np.cumsum(is_first))):
                distinct_rows = start + np.flatnonzero(run_starts(leaf_idx[start:stop]))
                ids = codec.value.join_tree([leaves[row] for row in distinct_rows])
                merged += [ids] * ((stop - start) // len(distinct_rows))
            doc_ids = table["doc_id"].filter(leaf_idx == 0).combine_chunks()
            yield build_batch(doc_ids, Ragged.from_rows(merged))

    schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    texts = docs.select(col("doc_id").cast("long"), "text")
    is_long = coalesce(octet_length("text") > leaf_bytes, lit(False))
    encoded_long_texts = (
        _split_into_leaves(texts.where(is_long), leaf_bytes)
        .repartition("doc_id", "digest", "leaf")
        .mapInArrow(encode_leaves, "doc_id long, digest string, leaf long, ids binary")
        .withColumn("tree", xxhash64("doc_id", "digest"))
        .repartition("tree")
        .sortWithinPartitions("tree", "doc_id", "digest", "leaf")
        .mapInArrow(merge_leaves, schema)
    )
    return (
        texts.where(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(encoded_long_texts)
    )


def decode_ids(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode a column of token ids, including special tokens. Null decodes to an empty string."""
    prepare_workers(spark)
    codec = spark.sparkContext.broadcast(ByteCodec(tokenizer_path))

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return codec.value.decode(Ragged.from_arrow(rows, ID_TYPE))

    return decode(ids)
