"""Test I-Match lexicons and fingerprints against reference term sets."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from playmart.llm import imatch
from tests.building import collect_multiset, get_final_plan, make_df
from tests.llm.building import EDGE_CASE_ROWS, create_docs_df, generate_text

TEXTS = {
    doc_id: f"the {generate_text(150, doc_id, vocabulary=3000)}" for doc_id in range(60)
}
IDF_RANGE = (math.log(8), math.log(40))


@pytest.fixture(scope="module")
def lexicons(spark):
    return imatch.build_lexicons(create_docs_df(spark, TEXTS.items()), IDF_RANGE)


@pytest.fixture(scope="module")
def terms(lexicons):
    terms_by_lexicon = defaultdict(set)
    for row in lexicons.where("term != ''").collect():
        terms_by_lexicon[row.lexicon].add(row.term)
    return terms_by_lexicon


def compute_similarity_scores(spark, lexicons, pairs):
    texts = [text for pair in pairs for text in pair]
    fingerprints = dict(
        imatch.compute_fingerprints(
            create_docs_df(spark, enumerate(texts)), lexicons
        ).collect()
    )
    fingerprint_pairs = [
        (fingerprints[i], fingerprints[i + 1]) for i in range(0, len(texts), 2)
    ]
    fingerprint_pairs = make_df(spark, "one string, other string", fingerprint_pairs)
    return [
        score
        for (score,) in fingerprint_pairs.select(
            imatch.fingerprint_similarity("one", "other")
        ).collect()
    ]


def test_lexicons_match_idf_range_and_subset_fractions(terms):
    doc_frequencies = Counter(
        term for text in TEXTS.values() for term in set(text.split())
    )
    assert terms[0] == {
        term for term, count in doc_frequencies.items() if 8 <= 60 / count <= 40
    }
    for lexicon_id, fraction in enumerate(imatch.SUBSET_FRACTIONS[:4], start=1):
        assert terms[lexicon_id] < terms[0]
        assert len(terms[lexicon_id]) == pytest.approx(
            fraction * len(terms[0]), rel=0.25
        )


def test_fingerprint_parts_match_iff_lexicon_terms_match(spark, lexicons, terms):
    texts = {**TEXTS, 100: " ".join([*TEXTS[0].split()[:120], *TEXTS[1].split()[:30]])}
    fingerprints = dict(
        imatch.compute_fingerprints(
            create_docs_df(spark, texts.items()), lexicons
        ).collect()
    )
    parts = {
        doc_id: dict(part.split(":") for part in text.split())
        for doc_id, text in fingerprints.items()
    }
    for lexicon_id, lexicon in terms.items():
        matched_terms = {
            doc_id: lexicon.intersection(text.split()) for doc_id, text in texts.items()
        }
        hashes = {
            doc_id: doc_parts.get(f"{lexicon_id:03d}")
            for doc_id, doc_parts in parts.items()
        }
        for left, right in combinations(texts, 2):
            assert (hashes[left] == hashes[right]) == (
                matched_terms[left] == matched_terms[right]
            )

    similarity_cols = [
        imatch.fingerprint_similarity(lit(fingerprints[0]), lit(fingerprints[other_id]))
        for other_id in (0, 100, 2)
    ]
    identical, edited, unrelated = spark.range(1).select(*similarity_cols).first()
    assert identical == 1 > edited > 0.1 > unrelated >= 0


def test_fingerprint_ignores_order_case_punctuation_stop_words_and_typos(
    spark, lexicons
):
    reworded = ", THE ".join(sorted(TEXTS[0].upper().split())) + " tpyo!"
    result_df = imatch.compute_fingerprints(
        create_docs_df(spark, [(1, TEXTS[0]), (2, reworded)]), lexicons
    )
    assert list(collect_multiset(result_df, "fingerprint").values()) == [2]
    assert not any(
        keyword in get_final_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_large_lexicons_are_not_broadcast(spark, lexicons, as_if_large, monkeypatch):
    docs_df = create_docs_df(spark, TEXTS.items())
    expected = collect_multiset(imatch.compute_fingerprints(docs_df, lexicons))
    monkeypatch.setattr(imatch, "LEXICON_BROADCAST_BYTES", 0)
    shuffled_df = imatch.compute_fingerprints(docs_df, lexicons)
    assert (
        "Broadcast" not in get_final_plan(shuffled_df)
        and collect_multiset(shuffled_df) == expected
    )


def test_texts_without_lexicon_terms_match_only_duplicates(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS)
    result_df = imatch.compute_fingerprints(
        docs_df, imatch.build_lexicons(docs_df.limit(0))
    )
    groups = defaultdict(set)
    for doc_id, fingerprint in result_df.collect():
        groups[fingerprint].add(doc_id)
    assert result_df.count() == len(EDGE_CASE_ROWS) - 1
    assert {frozenset(ids) for ids in groups.values() if len(ids) > 1} == {
        frozenset([4, 5, None]),
        frozenset([6, 7, None]),
    }


def test_heavily_duplicated_text_does_not_change_lexicons(spark, lexicons):
    docs_df = create_docs_df(
        spark, [*TEXTS.items(), *[(100 + i, TEXTS[0]) for i in range(30)]]
    )
    assert collect_multiset(
        imatch.build_lexicons(docs_df, IDF_RANGE)
    ) == collect_multiset(lexicons)


@pytest.mark.parametrize("ending", ["", " w{}"], ids=["copies", "near copies"])
def test_heavily_duplicated_text_is_similar_to_edited_versions(spark, ending):
    duplicates = [(100 + i, TEXTS[0] + ending.format(i)) for i in range(30)]
    lexicons = imatch.build_lexicons(
        create_docs_df(spark, [*TEXTS.items(), *duplicates]), IDF_RANGE
    )
    base_words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    pairs = [
        (TEXTS[0], " ".join(base_words[:-count] + other_words[-count:]))
        for count in (3, 37, 150)
    ]
    minor_edit, major_edit, unrelated = compute_similarity_scores(
        spark, lexicons, pairs
    )
    assert minor_edit > 0.5 and minor_edit > major_edit > 0.1 > unrelated


def test_text_without_terms_in_idf_range_is_similar_to_edited_versions(spark, lexicons):
    rare_text, other_text = (
        generate_text(100, seed).replace("w", "rare") for seed in (1, 2)
    )
    variants = [f"{rare_text} more", f"{rare_text[:-150]} {TEXTS[0][:150]}", other_text]
    minor_edit, major_edit, unrelated = compute_similarity_scores(
        spark, lexicons, [(rare_text, text) for text in variants]
    )
    assert minor_edit > 0.5 and minor_edit > major_edit > 0.1 > unrelated


def test_most_short_texts_have_nonzero_similarity_after_edit(spark, lexicons, terms):
    words = sorted(terms[0])
    word_groups = [words[start : start + 4] for start in range(0, len(words) - 3, 4)]
    pairs = [
        (f"{first} {second} {old}", f"{first} {second} {new}")
        for first, second, old, new in word_groups
    ]
    scores = compute_similarity_scores(spark, lexicons, pairs)
    assert scores.count(0) < 0.12 * len(scores)


def test_duplicate_rows_do_not_change_fingerprint(spark, lexicons):
    rows = [
        (doc_id, text) for doc_id in (1, 1, 2) for text in (TEXTS[0], "rare words only")
    ]
    result_df = imatch.compute_fingerprints(create_docs_df(spark, rows), lexicons)
    assert list(collect_multiset(result_df, "fingerprint").values()) == [2, 2]


def test_empty_input_has_no_fingerprints(spark, lexicons):
    assert (
        imatch.compute_fingerprints(create_docs_df(spark, []), lexicons).collect() == []
    )
