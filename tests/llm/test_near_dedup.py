"""Test b-bit MinHash estimates and duplicate groups against exact all-pairs Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.minhash import MinHashScheme, shingle_sets
from playmart.llm.near_dedup import find_near_duplicates
from tests.building import collect_multiset
from tests.llm.brute_force import near_duplicate_components, shingles
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    create_docs_df,
    generate_text,
    to_ragged,
    tricky_texts,
)


@settings(deadline=None)
@given(
    texts=st.lists(
        tricky_texts | st.text("aAb \n", max_size=60), min_size=2, max_size=4
    )
)
def test_shingle_hashes_match_iff_words_match(texts):
    hashed = shingle_sets(to_ragged(*texts), 5)
    reference = list(map(shingles, texts))
    assert list(map(len, hashed)) == list(map(len, reference))
    assert len(np.intersect1d(*hashed[:2])) == len(reference[0] & reference[1])


@pytest.mark.parametrize("bits", [1, 2, 4, 8, 16])
def test_estimates_are_corrected_for_hash_collisions(bits):
    scheme = MinHashScheme(bits=bits, rows=8)
    shingle_hashes = np.random.default_rng(bits).integers(
        0, 2**64, (100, 200), np.uint64
    )
    for overlap in (0, 100, 160, 200):
        size = 100 + overlap // 2
        left = scheme.sign(list(shingle_hashes[:, :size]))
        right = scheme.sign(list(shingle_hashes[:, -size:]))
        assert scheme.estimate(left, right).mean() == pytest.approx(
            overlap / 200, abs=0.025
        )
        assert left.shape[1] * 8 == scheme.minima * bits


def test_banding_and_estimate_have_no_false_negatives_at_threshold():
    scheme = MinHashScheme(0.85)
    shingle_hashes = np.random.default_rng(0).integers(
        0, 2**64, (20_000, 40), np.uint64
    )
    left = scheme.sign(list(shingle_hashes[:, :37]))
    right = scheme.sign(list(shingle_hashes[:, 3:]))
    band_matches = (left == right)[:, : scheme.bands * scheme.band_bytes].reshape(
        20_000, scheme.bands, -1
    )
    assert band_matches.all(axis=2).any(axis=1).all()
    assert scheme.estimate(left, right).min() >= scheme.lowest_estimate > 0.7


def test_resolves_skewed_group_near_threshold_across_blocks(spark, as_if_large):
    rng, texts = random.Random(3), {}
    base_words = generate_text(140).split()
    for doc_id in rng.sample(range(1000), 150):
        edit_positions = rng.sample(range(140), rng.randint(1, 3))
        texts[doc_id] = " ".join(
            f"x{doc_id}" if n in edit_positions else w for n, w in enumerate(base_words)
        )
    chain_words = generate_text(400, seed=4).split()
    texts |= {
        1000 + n * 7 % 30: " ".join(chain_words[6 * n : 6 * n + 100]) for n in range(30)
    }
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 19 is just below it.
    for doc_id, num_words, seed in [
        (2000, 24, 5),
        (2001, 21, 5),
        (2002, 23, 6),
        (2003, 20, 6),
    ]:
        texts[doc_id] = generate_text(num_words, seed)

    result_df = find_near_duplicates(
        create_docs_df(spark, texts.items()), MinHashScheme(0.85), block_documents=8
    )
    expected = near_duplicate_components(texts, "0.85")
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected
    assert (expected[1029], expected[2001], expected[2003]) == (1000, 2000, 2003)


def test_output_includes_every_edge_case_row(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT.upper()} more")]
    duplicate_of = {7: 6, 1: -(2**63)}
    assert collect_multiset(
        find_near_duplicates(create_docs_df(spark, rows))
    ) == Counter(
        (
            doc_id,
            len(shingles(text)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in rows
    )


def test_near_duplicate_query_matches_brute_force(spark, corpus_dir):
    texts = read_column_by_doc_id(corpus_dir, "documents", "text")
    assert sorted(queries.near_duplicate_groups(spark, corpus_dir).collect()) == [
        (doc_id, len(shingles(texts[doc_id])), component_id, component_id == doc_id)
        for doc_id, component_id in sorted(
            near_duplicate_components(texts, "0.85").items()
        )
    ]
