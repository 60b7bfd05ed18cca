"""Test each corpus pipeline stage, including its handling of edge cases and empty input."""

import random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from playmart.llm import tables
from playmart.storage.scratch import materialize
from tests.building import collect_multiset, make_df
from tests.llm.brute_force import near_duplicate_components, words, words_not_repeated
from tests.llm.building import EDGE_CASE_ROWS, unpack_token_ids, create_docs_df


def texts_of(docs_df):
    return dict(docs_df.select("doc_id", "text").collect())


def get_known_language_ids(spark, rows):
    docs_df = make_df(spark, "doc_id long, text string, lang string", rows)
    return set(texts_of(corpus_pipeline.keep_known_languages(spark, docs_df, "unused")))


@pytest.fixture(scope="module")
def labelled(spark, corpus_dir):
    rows = (
        tables.documents(spark, corpus_dir).select("doc_id", "text", "lang").collect()
    )
    return [tuple(row) for row in rows]


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, word_ids):
    docs_df = tables.documents(spark, corpus_dir)
    noise_df = make_df(
        spark,
        "doc_id long, text string",
        [(-1, "12 34"), (-2, None), (-3, "жщфы цюэъ")],
    )
    results = [docs_df.unionByName(noise_df, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    _, lang_filtered, exact_deduped, near_deduped, substring_deduped = map(
        texts_of, results[:-1]
    )

    assert min(lang_filtered) >= 0 and len(lang_filtered) > 0.99 * docs_df.count()
    canonical_docs = {}
    for doc_id, text in sorted(
        lang_filtered.items(), key=lambda item: (-len(item[1]), item[0])
    ):
        canonical_docs.setdefault("".join(words(text)), (doc_id, text))
    assert exact_deduped == dict(canonical_docs.values()) != lang_filtered
    component_ids = near_duplicate_components(exact_deduped, "0.8").values()
    assert (
        near_deduped
        == {doc_id: exact_deduped[doc_id] for doc_id in component_ids}
        != exact_deduped
    )
    expected_words = {
        doc_id: retained
        for doc_id, retained in words_not_repeated(near_deduped, 50).items()
        if retained
    }
    assert {
        doc_id: words(text) for doc_id, text in substring_deduped.items()
    } == expected_words and substring_deduped != near_deduped
    assert results[-2].where("n_chars != length(text)").isEmpty()

    packed_tokens = {doc_id: [] for doc_id in substring_deduped}
    for chunk in results[-1].orderBy("piece").collect():
        packed_tokens[chunk.doc_id] += unpack_token_ids(chunk.ids)
    assert packed_tokens == {
        doc_id: word_ids(text) + [1] for doc_id, text in substring_deduped.items()
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {3: 1, 4: 1, 5: 1, None: 1}),
        ("exact_dedup", {4: 1, 5: 1, 7: 1, 8: 1, None: 2}),
        ("near_dedup", {7: 1}),
        ("substring_dedup", {7: 1, None: 1}),
    ],
)
def test_stage_preserves_or_drops_edge_case_rows(spark, name, dropped):
    docs_df = materialize(create_docs_df(spark, EDGE_CASE_ROWS))
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    )
    assert result_df.dtypes == docs_df.dtypes and result_df.exceptAll(docs_df).isEmpty()
    assert collect_multiset(docs_df.exceptAll(result_df), "doc_id") == {
        (doc_id,): n for doc_id, n in dropped.items()
    }


def test_language_filter_drops_unknown_language_and_noise_but_keeps_short_texts(
    spark, labelled
):
    known_rows = [row for row in labelled if row[2] != "es"]
    unknown_rows = [
        (doc_id, text, None) for doc_id, text, lang in labelled if lang == "es"
    ]
    short_rows = [
        (10**6 + doc_id, " ".join(text.split()[:5]), None)
        for doc_id, text, _ in known_rows
    ]
    # Generate synthetic words from random letters.
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(2000)
    ]
    noise_rows = [
        (-size, " ".join(rng.sample(vocabulary, size)), None)
        for size in range(20, 2000, 40)
    ]

    retained_ids = get_known_language_ids(
        spark, known_rows + unknown_rows + short_rows + noise_rows
    )

    def retention_rate(rows):
        return sum(row[0] in retained_ids for row in rows) / len(rows)

    assert retention_rate(unknown_rows) < 0.05 and retention_rate(noise_rows) == 0
    assert retention_rate(known_rows) > 0.99 and retention_rate(short_rows) > 0.98


def test_large_near_duplicate_group_does_not_inflate_language_threshold(
    spark, labelled
):
    text = next(text for _, text, lang in labelled if lang == "en" and len(text) > 2000)
    near_duplicates = [
        (-i, f"{text} {labelled[i][1][:12]}", "en") for i in range(1, 501)
    ]
    retained_ids = get_known_language_ids(spark, labelled + near_duplicates)
    assert len(labelled + near_duplicates) - len(retained_ids) < 0.005 * len(labelled)


def test_keeps_known_language_text_dominated_by_repeated_phrase(spark, labelled):
    texts = [text for _, text, _ in labelled if len(text) > 2000][:20]
    # Synthetic texts that consist mostly of one repeated phrase.
    repetitive_rows = [
        (-1 - i, text[:300] + " Is onhe." * 300, None) for i, text in enumerate(texts)
    ]
    assert get_known_language_ids(spark, labelled + repetitive_rows) >= {
        row[0] for row in repetitive_rows
    }


def test_learns_language_whose_examples_all_have_held_out_ids(spark, labelled):
    held_out_rows = (
        spark.range(10**6, 10**6 + 40).toDF("doc_id").where(tables.held_out()).head(2)
    )
    texts = ["η θάλασσα είναι ήρεμη σήμερα", "σήμερα η μέρα είναι ζεστή"]
    greek_rows = [(row.doc_id, text, "el") for row, text in zip(held_out_rows, texts)]
    greek_rows.append((-1, "η θάλασσα είναι ζεστή", None))
    assert get_known_language_ids(spark, labelled + greek_rows) >= {
        row[0] for row in greek_rows
    }


def test_final_stage_packs_every_edge_case_row(spark, word_ids):
    chunks = corpus_pipeline.pack_sequences(
        spark, create_docs_df(spark, EDGE_CASE_ROWS), "unused"
    ).collect()
    assert sum(row.length for row in chunks) == sum(
        len(word_ids(t)) + 1 for _, t in EDGE_CASE_ROWS
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
