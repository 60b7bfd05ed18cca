"""Test substring deduplication against a brute-force comparison of all windows."""

import random

import pytest

from playmart.llm import queries, queries_sql
from playmart.llm.substring_dedup import find_repeated_spans
from tests.building import collect_multiset, get_final_plan
from tests.llm.brute_force import words, words_not_repeated
from tests.llm.building import LONG_TEXT, EDGE_CASE_ROWS, create_docs_df, generate_text
from tests.llm.comparing import assert_matches_sql


def assert_exact_dedup(spark, texts, window):
    actual = find_repeated_spans(
        create_docs_df(spark, texts.items()), window, pile_bytes=2000
    ).collect()
    assert {row.doc_id: words(row.text) for row in actual} == words_not_repeated(
        texts, window
    )
    for row in actual:
        assert (
            row.n_words
            == len(words(texts[row.doc_id]))
            == len(words(row.text)) + row.n_removed
        )
        assert sum(span.stop - span.start for span in row.spans) == row.n_removed
        for span in row.spans:
            first_window = " ".join(words(texts[row.doc_id])[span.start :][:window])
            assert span.source_id < row.doc_id and first_window in " ".join(
                words(texts[span.source_id])
            )


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (2, 60), (7, 3), (12, 2)]
)
def test_dedup_matches_brute_force_on_random_text(spark, window, vocabulary):
    texts = {
        doc_id: generate_text(doc_id % 60, doc_id, vocabulary) for doc_id in range(120)
    }
    assert_exact_dedup(spark, texts, window)


def test_removes_only_duplicates_of_at_least_fifty_words_at_any_offset(
    spark, as_if_large
):
    rng, texts = random.Random(1), {}
    for offset in range(60):
        for length in (49, 50, 51):
            for copy_index, prefix_length in enumerate((offset, rng.randrange(30))):
                parts = [
                    (prefix_length, len(texts)),
                    (length, -1000 * length - offset),
                    (copy_index * 9, 7000),
                ]
                texts[len(texts)] = " ".join(generate_text(*part) for part in parts)
    frequent_passage = generate_text(70, seed=9000).split()
    for doc_id in rng.sample(range(1000, 2000), 200):
        excerpt = frequent_passage[rng.randrange(15) : 70 - rng.randrange(15)]
        texts[doc_id] = " ".join(
            [
                generate_text(rng.randrange(30), doc_id),
                *excerpt,
                generate_text(5, doc_id + 2000),
            ]
        )
    assert_exact_dedup(spark, texts, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na\tb  c\ny \n"), (3, "z\ta b c\n"), (4, " a b c ")]
    assert collect_multiset(
        find_repeated_spans(create_docs_df(spark, rows), window=3), "doc_id", "text"
    ) == dict.fromkeys([(1, "a b c"), (2, " x\n\ny \n"), (3, "z"), (4, "")], 1)


def test_edge_case_rows_are_deduplicated_only_against_lower_doc_ids(spark, as_if_large):
    result_df = find_repeated_spans(
        create_docs_df(spark, [*EDGE_CASE_ROWS, (1, f"new {LONG_TEXT}")])
    )
    assert get_final_plan(result_df).count("ReusedExchange") == 2
    removed_counts = [(row.doc_id, row.n_removed) for row in result_df.collect()]
    assert len(removed_counts) == len(EDGE_CASE_ROWS) + 1
    assert {row for row in removed_counts if row[1]} == {
        (1, 60_000),
        (7, 80),
        (None, 80),
    }


def test_repeated_passages_query_matches_sql(spark, corpus_dir):
    result_df = queries.repeated_passages(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES, corpus_dir)
