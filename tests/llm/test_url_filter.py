"""Test URL rules against known cases and SQL, and the tree model on held-out URLs."""

import math
import random

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from playmart.llm import queries, queries_sql
from playmart.llm.queries import URL_RULES
from playmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    lexical_features,
    match_rules,
)
from tests.building import collect_multiset, make_df
from tests.llm.building import CLASHING_NAMES
from tests.llm.comparing import assert_matches_sql

URL_RULE_CASES = [
    (
        "HTTP://WWW.Example.COM/en/A?x=/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    ("https://a.example.com/en/#/x", "a.example.com", "/en/", "example.com/en/", BLOCK),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("https://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("://net/fr/x://y.com/", "net", "/fr/x://y.com/", "net/fr/", BLOCK),
    ("https://example.com?/en/", "example.com", "", None, None),
    ("https://É.example.net:80/es/", "É.example.net:80", "/es/", None, None),
    (
        "x://example.org/" + "a/\n" * 50_000,
        "example.org",
        "/" + "a/\n" * 50_000,
        None,
        None,
    ),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def create_pages_df(spark, urls):
    pages_df = make_df(spark, "page_id long, url string", [(None, url) for url in urls])
    return pages_df.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, "block_score")}
    )


def generate_synthetic_urls(count, seed):
    """Generate labelled URLs, blocking random hosts, bad suffixes and deep paths with many parameters."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        random_host, bad_suffix, deep_path, many_params = (
            rng.random() < p for p in (0.2, 0.2, 0.4, 0.4)
        )
        host = (
            f"{rng.getrandbits(60):x}"
            if random_host
            else rng.choice(["news", "the-library"])
        )
        path = "/page" * (rng.randint(5, 8) if deep_path else rng.randint(1, 3))
        query = "&".join(
            f"k{n}=v" for n in range(rng.randint(4, 7) if many_params else 1)
        )
        url = f"https://{host}.{'invalid' if bad_suffix else 'example'}{path}?{query}"
        rows.append(
            (
                url,
                (
                    BLOCK
                    if random_host or bad_suffix or deep_path and many_params
                    else ALLOW
                ),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labelled = generate_synthetic_urls(1500, seed=1) + [
        (None, BLOCK),
        ("https://a.example/", None),
    ]
    return UrlModel.fit(
        make_df(spark, "url string, verdict string", labelled), sample_urls=500
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = match_rules(
        create_pages_df(spark, [case[0] for case in URL_RULE_CASES]), URL_RULES
    )
    assert [tuple(row)[1:] for row in result_df.collect()] == URL_RULE_CASES


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule(verdict, "example", "/") for verdict in (ALLOW, BLOCK, ALLOW)]
    assert (
        match_rules(create_pages_df(spark, ["x://example/"]), rules).first().verdict
        == BLOCK
    )


def test_lexical_features_match_expected_values(spark):
    url = "x://a-1.b/c/22?d=1&utm_id=2#e&f"
    char_probs = [url.count(character) / len(url) for character in set(url)]
    actual = (
        create_pages_df(spark, [url])
        .select("url")
        .withColumns(lexical_features("url"))
        .first()
    )
    assert tuple(actual)[1:] == pytest.approx(
        (
            31,
            5,
            5,
            12,
            2,
            2,
            1,
            5 / 31,
            1 / 5,
            -sum(p * math.log2(p) for p in char_probs),
            2,
            1,
        )
    )


def test_model_classifies_held_out_urls(spark, model):
    labels = dict(generate_synthetic_urls(600, seed=2))
    predictions = classify_urls(create_pages_df(spark, labels), [], model).collect()
    assert sum(row.verdict == labels[row.url] for row in predictions) > 0.97 * len(
        labels
    )


def test_edge_case_rows_are_classified_and_rules_override_model(spark, model):
    actual = classify_urls(
        create_pages_df(spark, [case[0] for case in URL_RULE_CASES] * 2),
        URL_RULES,
        model,
    ).collect()
    rule_verdicts = {url: verdict for url, *_, verdict in URL_RULE_CASES}
    assert len(actual) == 2 * len(URL_RULE_CASES)
    for row in actual:
        assert row.verdict == (
            rule_verdicts[row.url] or (BLOCK if row.block_score >= 0.5 else ALLOW)
        )
    assert classify_urls(create_pages_df(spark, []), URL_RULES, model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], ALLOW), ([("x://a/", BLOCK)], BLOCK)]
)
def test_verdict_is_constant_with_fewer_than_two_classes(spark, labelled, verdict):
    constant_model = UrlModel.fit(
        make_df(spark, "url string, verdict string", labelled)
    )
    assert collect_multiset(
        classify_urls(create_pages_df(spark, ["x://b/"]), [], constant_model), "verdict"
    ) == {(verdict,): 1}


def test_url_verdicts_query_matches_sql_where_rules_apply(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir).drop("block_score")
    rule_verdicts_df = result_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, queries_sql.URL_RULE_VERDICTS, corpus_dir)
