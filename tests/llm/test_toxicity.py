"""Test RNN gradients against finite differences, and toxicity scores on held-out texts."""

import random

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.recurrent import ForwardPass, init_weights
from playmart.llm.toxicity import ToxicityModel
from tests.building import make_df
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    create_docs_df,
    generate_text,
    to_ragged,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["grimblefy", "grimbleish", "grimbleton", "snorp"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(100, seed).split()
    words[rng.randrange(100)] = rng.choice(INSULTS)
    return " ".join(words)


def create_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(100, n))
        for n in range(100, 500)
    ]
    return create_docs_df(spark, rows + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(n, int(n % 4 == 0)) for n in range(100, 500)]
    edge_case_labels = [
        (100, 0),
        (101, None),
        (None, 1),
        (5, 1),
        (4, 1),
        (8, 0),
        (8, 0),
        (999, 1),
    ]
    return ToxicityModel.fit(docs, create_labels_df(spark, labels + edge_case_labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    windows = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    grad_weights, grad_windows = ForwardPass(weights, windows, training=True).gradients(
        grad_logits
    )

    pairs = [(weights[name], grad_weights[name]) for name in weights] + [
        (windows, grad_windows)
    ]
    for values, gradient in pairs:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, windows).logits @ grad_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_insult_at_every_position(model):
    words = generate_text(70, seed=1000).split()
    texts = [
        " ".join([*words[:index], "Snorp!", *words[index:]]) for index in range(71)
    ]
    assert model.score_texts(to_ragged(*texts, f"{LONG_TEXT} snorp")).min() > 0.5


def test_character_features_generalize_to_unseen_word_forms(model):
    assert (
        model.score_texts(
            to_ragged(f"{generate_text(20, 1001)} GRIMBLERS {generate_text(20, 1002)}")
        )[0]
        > 0.5
    )


def test_edge_case_rows_are_non_toxic_and_blank_texts_score_zero(spark, model):
    actual = (
        create_docs_df(spark, EDGE_CASE_ROWS)
        .select("text", model.score(spark, "text"))
        .collect()
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        0 < score < 0.3 if text and text.strip() else score == 0
        for text, score in actual
    )
    assert create_docs_df(spark, []).select(model.score(spark, "text")).collect() == []


@pytest.mark.parametrize(
    ("labels", "sample_bytes", "score"),
    [([], 10**6, 0), ([(100, 1)], 10**6, 1), ([(100, 1), (101, 0)], 10, 0)],
    ids=["no labels", "one class", "no text within the bound"],
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, docs, labels, sample_bytes, score
):
    constant_model = ToxicityModel.fit(
        docs, create_labels_df(spark, labels), sample_bytes=sample_bytes
    )
    assert constant_model.score_texts(to_ragged("snorp", "")).tolist() == [score, 0]


def test_toxicity_query_classifies_held_out_documents(spark, corpus_dir):
    labels = read_column_by_doc_id(corpus_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    clean_scores, toxic_scores = (
        np.array([r.score for r in held_out if labels[r.doc_id] == t]) for t in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.3).mean() > 0.75 and (clean_scores >= 0.3).mean() < 0.08
