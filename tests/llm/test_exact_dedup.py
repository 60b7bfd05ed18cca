"""Test counting quotient filters against exact counts, and exact deduplication against SQL."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries, queries_sql
from playmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from playmart.llm.quotient_filter import CountingQuotientFilter
from tests.building import collect_multiset
from tests.llm.building import EDGE_CASE_ROWS, create_docs_df
from tests.llm.comparing import assert_matches_sql


def stored(values, bits):
    quotient_filter = CountingQuotientFilter.of(np.array(values, np.uint64), bits)
    return CountingQuotientFilter.from_bytes(quotient_filter.to_bytes())


def items(quotient_filter):
    return list(zip(*(column.tolist() for column in quotient_filter.items())))


@settings(deadline=None)
@given(data=st.data(), bits=st.sampled_from([2, 5, 9, 48, 54]))
def test_filter_merge_is_lossless(data, bits):
    values = st.integers(0, 2**bits - 1) | st.sampled_from([0, 1, 2**bits - 1])
    partitions = data.draw(
        st.lists(st.lists(values, max_size=80), min_size=1, max_size=4)
    )
    merged = CountingQuotientFilter.merge(
        [stored(partition, bits) for partition in partitions]
    )
    assert items(merged) == sorted(
        Counter(value for partition in partitions for value in partition).items()
    )


def test_filter_stores_large_counts_compactly():
    quotient_filter = stored([9] * 10**6 + [8, 10], bits=6)
    assert (
        items(quotient_filter) == [(8, 1), (9, 10**6), (10, 1)]
        and len(quotient_filter.to_bytes()) < 30
    )


def test_filter_merge_rejects_mismatched_fingerprint_lengths():
    with pytest.raises(ValueError, match="one length"):
        CountingQuotientFilter.merge([stored([1], 8), stored([1], 9)])


@pytest.mark.parametrize("bits", [48, 2], ids=["usual", "all fingerprints collide"])
def test_groups_edge_case_rows_by_byte_content(spark, bits):
    result_df = find_exact_duplicates(create_docs_df(spark, EDGE_CASE_ROWS), bits)
    assert collect_multiset(result_df, "doc_id", "keep_id", "group_size", "kept") == {
        **{(doc_id, 3, 4, doc_id == 3): 1 for doc_id in (3, 4, 5, None)},
        **{(doc_id, 6, 3, doc_id == 6): 1 for doc_id in (6, 7, None)},
        **{(doc_id, doc_id, 1, True): 1 for doc_id in (-(2**63), 2**63 - 1)},
        (8, 8, 2, True): 1,
        (9, 9, 1, True): 2,
    }


def test_deduplicates_skewed_input(spark, as_if_large):
    rows = [(n, f"text {n}" if n % 3 else "a b" + " " * (n % 2)) for n in range(3000)]
    docs_df = create_docs_df(spark, rows + [(-1, "a\u00a0b")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [-1, 1, 2, 3] + [
        n for n in range(4, 3000) if n % 3
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(create_docs_df(spark, [])).collect() == []


def test_exact_duplicate_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.exact_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, corpus_dir)
