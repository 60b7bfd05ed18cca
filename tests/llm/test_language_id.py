"""Test hyperdimensional language identification on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.language_id import LanguageModel, drop_unidentified
from tests.building import collect_multiset, make_df
from tests.llm.building import (
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    create_docs_df,
    to_ragged,
)

# Two synthetic languages with the same letters in a different order, and one in another script.
EXAMPLES = [("up", "abc abcd bcd"), ("down", "dcb dcba cba"), ("han", "語言文字 文字")]
EXAMPLES += [(None, "xyz"), ("void", None), ("void", "123")]


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, "lang string, text string", EXAMPLES * 3)


@pytest.fixture(scope="module")
def model(examples):
    return LanguageModel.fit(examples)


def identify(model, *texts):
    return [
        tuple(prediction.values())
        for prediction in model.identify(to_ragged(*texts)).to_pylist()
    ]


def test_distinguishes_languages_by_letter_order(model):
    assert model.languages == ["down", "han", "up"]
    predictions = identify(model, "ABC,  abcd; 7 bcd", "dcba", "言文字")
    assert [lang for lang, _ in predictions] == ["up", "down", "han"] and predictions[
        0
    ][1] == 1


def test_cosine_similarity_reflects_shared_trigrams(model):
    # "abc" has three trigrams, with weights 2, 2 and 1 in a prototype whose squared norm is 18.
    ((_, score),) = identify(model, "abc")
    assert score == pytest.approx(5 / np.sqrt(3 * 18), abs=0.07)


def test_long_text_is_not_truncated(model):
    assert identify(model, "0123456789 " * 100_000 + "dcba")[0][0] == "down"


def test_texts_without_letters_are_undetermined(model):
    assert set(identify(model, None, "", " ", "12 ½ \u0301 \U0001f3b5 \0")) == {
        ("und", 0)
    }


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_df(spark, "lang string, text string", [("b", "x"), ("a", "x")])
    )
    assert identify(tied_model, "x") == [("a", 1)]


def test_model_is_independent_of_partitioning(examples, model):
    assert np.array_equal(
        LanguageModel.fit(examples.repartition(7)).prototypes, model.prototypes
    )


def test_drops_texts_below_score_threshold(spark, model):
    docs_df = create_docs_df(spark, [*EDGE_CASE_ROWS, (None, "abcd"), (None, "abcd")])
    filtered_df = drop_unidentified(docs_df, model, lowest_score=0.2)
    assert filtered_df.columns == docs_df.columns and collect_multiset(
        filtered_df, "text"
    ) == {("abcd",): 2}


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = create_docs_df(spark, [])
    empty_model = LanguageModel.fit(empty_df)
    assert identify(empty_model, "some words") == [("und", 0)]
    assert empty_df.select(empty_model.predict(spark, "text")).collect() == []


def test_language_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = read_column_by_doc_id(corpus_dir, "documents", "lang")
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
