"""Test bin completion against brute force, and packed sequences against their source documents."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from playmart.llm import packing, queries
from playmart.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from tests.building import collect_multiset
from tests.llm.brute_force import fewest_bins
from tests.llm.building import (
    EDGE_CASE_ROWS,
    unpack_token_ids,
    read_column_by_doc_id,
    create_docs_df,
)


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def assert_contiguous_offsets(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity


def test_search_is_optimal_and_sometimes_beats_best_fit():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        min_size, max_size = rng.choice([(1, 30), (6, 15), (7, 12)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(0, 9))]
        bins = pack_bins(sizes, 30)
        assert_valid_packing(bins, sizes, 30)
        assert lower_bound(sizes, 30) <= len(bins) == fewest_bins(sizes, 30)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert num_improved


@pytest.mark.parametrize("steps", [0, 50, 5000, 200_000])
def test_step_limited_search_is_valid_and_no_worse_than_best_fit(steps):
    rng = random.Random(2)
    pairs = [(rng.randint(260, 370), rng.randint(260, 370)) for _ in range(300)]
    sizes = [size for pair in pairs for size in (*pair, 1000 - sum(pair))]
    bins = pack_bins(sizes, 1000, steps)
    best_fit = best_fit_decreasing(sizes, 1000)
    assert_valid_packing(bins, sizes, 1000)
    assert len(bins) <= len(best_fit)
    # The optimum is 300 bins by construction. A long search gets closer to it than to best fit.
    assert steps <= 5000 or len(bins) - 300 < len(best_fit) - len(bins)


def test_rejects_sizes_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_bins([11], 10)


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, word_path, word_ids):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS)
    packed_df = packing.pack_documents(
        docs_df, word_path, 1, capacity=512, pool_pieces=300
    )
    chunks, expected = packed_df.collect(), Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = word_ids(text) + [1]
        chunk_starts = enumerate(range(0, len(token_ids), 512))
        expected.update(
            (doc_id, n, start, tuple(token_ids[start : start + 512]))
            for n, start in chunk_starts
        )
    assert (
        Counter(
            (c.doc_id, c.piece, c.start, tuple(unpack_token_ids(c.ids))) for c in chunks
        )
        == expected
    )
    assert_contiguous_offsets(chunks, 512)

    sequences = {
        row[0]: unpack_token_ids(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ] == unpack_token_ids(chunk.ids)
    assert collect_multiset(
        packing.pack_documents(docs_df.coalesce(1), word_path, 1, 512, 300)
    ) == collect_multiset(packed_df)


def test_empty_input_has_no_chunks(spark, word_path):
    assert (
        packing.pack_documents(create_docs_df(spark, []), word_path, 1).collect() == []
    )


def test_packing_query_minimizes_sequence_count(spark, corpus_dir, word_ids):
    texts = read_column_by_doc_id(corpus_dir, "documents", "text")
    token_ids = {
        doc_id: np.array(word_ids(text) + [1], "<u4") for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert_contiguous_offsets(chunks, 4096)
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert all(
        c.ids_crc32 == zlib.crc32(token_ids[c.doc_id][c.start :][:4096]) for c in chunks
    )
    assert len({chunk.sequence_id for chunk in chunks}) == math.ceil(
        total_tokens / 4096
    )
