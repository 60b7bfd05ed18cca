"""Test tokenization, bit-packed files and BPE using round trips and the tokenizers library."""

import hashlib
import json
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import bpe, queries, token_files, tokenizer
from playmart.llm.bit_packing import MAX_BIT_WIDTH, bits_needed, pack, unpack
from playmart.llm.ragged import Ragged
from playmart.llm.token_files import ShardReader, build_shard
from playmart.llm.tokenizer import Encoder
from tests.building import make_df
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    unpack_token_ids,
    read_column_by_doc_id,
    create_docs_df,
    generate_text,
    to_ragged,
    tricky_texts,
)


@pytest.fixture(scope="module")
def encoder(word_path):
    return Encoder(word_path)


@pytest.fixture(scope="module")
def codec(byte_path):
    return bpe.ByteCodec(byte_path)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(tricky_texts, max_size=5))
def test_cached_encoding_matches_reference(encoder, codec, word_ids, byte_ids, texts):
    for impl, reference in ((encoder, word_ids), (codec, byte_ids)):
        assert impl.word_by_word
        assert [ids.tolist() for ids in impl.encode(to_ragged(*texts))] == list(
            map(reference, texts)
        )


@pytest.mark.parametrize("end", [".", "!?", " b", "\n", ", b"])
def test_splitting_after_one_or_two_byte_characters_preserves_ids(
    encoder, codec, word_ids, byte_ids, end
):
    texts = [
        f"{prefix}{chr(code_point)}{end}"
        for prefix in ("", "a")
        for code_point in range(0x800)
    ]
    for impl, reference in ((encoder, word_ids), (codec, byte_ids)):
        encoded = zip(texts, impl.encode(to_ragged(*texts)))
        assert [text for text, ids in encoded if ids.tolist() != reference(text)] == []


def test_full_cache_does_not_change_token_ids(word_path, word_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 500)
    small_cache_encoder = Encoder(word_path)
    for seed in range(3):
        text = generate_text(300, seed).replace(" ", "x ")
        assert small_cache_encoder.encode(to_ragged(text))[0].tolist() == word_ids(text)


def test_fallback_encodes_full_text_without_truncation(byte_path, tmp_path):
    config = json.loads(Path(byte_path).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(config))
    expected = reference.encode("One, two.\nThree", add_special_tokens=False).ids
    reference.enable_truncation(2)
    reference.save(str(tmp_path / "other.json"))

    fallback_encoder = Encoder(str(tmp_path / "other.json"))
    assert not fallback_encoder.word_by_word
    assert (
        fallback_encoder.encode(to_ragged("", "One, two.\nThree"))[1].tolist()
        == expected
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.ByteCodec(str(tmp_path / "other.json"))


@pytest.mark.parametrize("count", [0, 1, 8, 45])
def test_pack_concatenates_bits_and_round_trips_at_every_width(count):
    for width in range(1, MAX_BIT_WIDTH + 1):
        values = np.random.default_rng(width).integers(0, 2**width, count, np.uint64)
        expected = sum(
            int(value) << index * width for index, value in enumerate(values)
        )
        assert int.from_bytes(pack(values, width), "little") == expected
        assert np.array_equal(unpack(pack(values, width), width, count), values)


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [bits_needed(size) for size in (1, 2, 3, 32_768, 32_769)] == [
        1,
        1,
        2,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_shard_range_reads_decode_only_required_blocks():
    ids = np.random.default_rng(0).integers(0, 2**13, 100)
    content = build_shard(
        np.array([4, 9]), Ragged(ids, np.array([0, 37, 100])), 13, block_ids=16
    )
    shard = ShardReader(np.frombuffer(content, np.uint8))
    for start in range(101):
        assert all(
            np.array_equal(shard.ids(start, stop), ids[start:stop])
            for stop in range(start, 101, 7)
        )

    # The last blocks are corrupted on purpose.
    corrupted_shard = ShardReader(np.frombuffer(content[:-40] + b"\xff" * 40, np.uint8))
    assert np.array_equal(corrupted_shard.document(4), ids[:37])
    with pytest.raises(KeyError):
        shard.document(5)
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(np.frombuffer(content[:-1], np.uint8))


def test_edge_case_rows_round_trip_across_shards_in_doc_id_order(
    spark, word_path, word_ids, tmp_path, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, n)) for n in range(40)]
    token_files.write_token_files(
        create_docs_df(spark, rows), str(tmp_path), word_path, 1, shard_ids=50
    )
    actual = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )

    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] or ""))
    expected = [word_ids(text) + [1] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    manifest_df = token_files.read_manifest(spark, str(tmp_path))
    (entry,) = manifest_df.where("120 BETWEEN first_doc_id AND last_doc_id").collect()
    shard = ShardReader.open(str(tmp_path / "shards" / entry.file))
    assert manifest_df.count() > 8 and shard.width == 16
    assert shard.document(120).tolist() == word_ids(generate_text(20, 20)) + [1]


def test_empty_input_produces_empty_dataset(spark, word_path, tmp_path):
    token_files.write_token_files(
        create_docs_df(spark, []), str(tmp_path), word_path, 1
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_packed_token_ids_query_matches_reference(spark, corpus_dir, word_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_column_by_doc_id(corpus_dir, "documents", "text").items()
    ):
        ids = np.array(word_ids(text) + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.packed_token_ids(spark, corpus_dir).collect()) == expected


@settings(deadline=None, max_examples=150)
@given(text=tricky_texts, leaf_bytes=st.integers(1, 200))
@example(text="a" * 5001, leaf_bytes=700)
@example(text="ab" * 2001 + " " * 999 + "x", leaf_bytes=300)
@example(text="=" * 30_001, leaf_bytes=8000)
@example(text="\n" * 1501 + "<|endoftext|>" * 40, leaf_bytes=130)
def test_tree_merge_matches_full_text_encoding_for_any_leaf_size(
    codec, byte_ids, text, leaf_bytes
):
    leaves = codec.encode(
        Ragged.from_rows(bpe.split_utf8(to_ragged(text)[0], leaf_bytes))
    )
    assert codec.join_tree(list(leaves)).tolist() == byte_ids(text)


def test_decoding_arbitrary_ids_matches_reference(codec, byte_path):
    reference = Tokenizer.from_file(byte_path)
    rng = np.random.default_rng(0)
    rows = [rng.integers(0, limit, 30) for limit in (256, 50_300) * 100] + [
        np.array([50_256])
    ]
    expected = [
        reference.decode(row.tolist(), skip_special_tokens=False) for row in rows
    ]
    assert codec.decode(Ragged.from_rows(rows)).to_pylist() == expected


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(8, LONG_TEXT)], []], ids=["odd", "empty"]
)
def test_encode_documents_round_trips_all_rows(spark, byte_path, byte_ids, rows):
    result_df = bpe.encode_documents(
        create_docs_df(spark, rows), byte_path, leaf_bytes=300, decode=True
    )
    assert Counter(
        (r.doc_id, tuple(unpack_token_ids(r.ids)), r.decoded)
        for r in result_df.collect()
    ) == Counter((doc_id, tuple(byte_ids(text)), text or "") for doc_id, text in rows)


def test_decodes_token_id_column(spark, byte_path, byte_ids):
    ids_df = make_df(
        spark,
        "ids binary",
        [(np.array(byte_ids("Déjà vu"), "<u4").tobytes(),), (None,)],
    )
    assert ids_df.select(bpe.decode_ids(spark, "ids", byte_path)).collect() == [
        ("Déjà vu",),
        ("",),
    ]


def test_bpe_round_trip_query_matches_reference(spark, corpus_dir, byte_ids):
    expected = []
    for doc_id, text in sorted(
        read_column_by_doc_id(corpus_dir, "documents", "text").items()
    ):
        ids = np.array(byte_ids(text), "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, corpus_dir).collect()) == expected
