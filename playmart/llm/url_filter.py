"""Rule-based URL filtering, with gradient-boosted trees on lexical features as a fallback.

Features use built-in Spark expressions and the model uses MLlib, so URLs stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from playmart.operators.joins import skew_join
from playmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SAMPLE_URLS = 200_000
TREES, TREE_DEPTH = 12, 4

# Pseudo-count used to smooth each affix's block rate towards the global block rate.
_PRIOR_URLS = 20
_URLS_PER_TASK = 25_000


class Rule(NamedTuple):
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def match_rules(
    urls: DataFrame, rules: Sequence[Rule], key: str = "page_id"
) -> DataFrame:
    """Find the longest matching rule for each URL, breaking ties in favour of block rules.

    Returns ``key``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. Host and path are empty
    if the URL is null or has no ``://``. Rule and verdict are null if no rule matches.
    """
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    matched = coalesce(*match_exprs, lit(None).cast("array<string>"))
    parsed = urls.select(
        key, "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    return parsed.withColumns({"rule": matched[0], "verdict": matched[1]})


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return lexical feature expressions keyed by name. A null URL is treated as empty."""
    url = coalesce(url, lit(""))
    host, path, query = (
        url_host(url),
        url_path(url),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&]+"),
        "tracking_parameters": count_matches(
            query, "(^|&)(utm_[a-z]+|ref|gclid|fbclid)="
        ),
    }


def _extract_affixes(url_col: str) -> dict[str, Column]:
    """Extract the host and path prefixes and suffixes used for target encoding."""
    host, path = url_host(url_col), url_path(url_col)
    return {
        "top_level": substring_index(host, ".", -1),
        "extension": lower(regexp_extract(path, r"\.([^./]*)$", 1)),
        "first_label": substring_index(host, ".", 1),
        "first_folder": regexp_extract(path, "^/([^/]*)/", 1),
    }


def _add_features(
    urls: DataFrame, statistics: DataFrame, block_rate: float
) -> DataFrame:
    df = urls.withColumns(lexical_features("url"))
    features = [col(name) for name in lexical_features("url")]
    for kind, affix in _extract_affixes("url").items():
        affix_stats = statistics.where(col("kind") == kind).drop("kind")
        affix_stats = affix_stats.toDF(kind, f"{kind}_urls", f"{kind}_blocked")
        df = skew_join(df.withColumn(kind, affix), affix_stats, kind, "left")
        total = zeroifnull(f"{kind}_urls")
        blocked = zeroifnull(f"{kind}_blocked")
        features.append((blocked + _PRIOR_URLS * block_rate) / (total + _PRIOR_URLS))
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return df.select(*urls.columns, vector.alias("features"))


@dataclass(frozen=True)
class UrlModel:
    """Affix statistics and a GBT classifier. ``trees`` is None unless both classes were seen."""

    statistics: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, sample_urls: int = SAMPLE_URLS, seed: int = 0
    ) -> UrlModel:
        """Train on the ``url`` and ``verdict`` columns, ignoring rows with a null verdict.

        Affix statistics use all labelled rows. The classifier is trained on a deterministic
        pseudo-random sample of at most ``sample_urls`` distinct rows.
        """
        is_blocked = (col("verdict") == BLOCK).cast("int").alias("label")
        df = train_df.select("url", is_blocked).dropna(subset="label")
        affixes = [
            expr
            for kind, affix in _extract_affixes("url").items()
            for expr in (lit(kind), affix)
        ]
        statistics = materialize(
            df.select("label", explode(create_map(*affixes)).alias("kind", "affix"))
            .groupBy("kind", "affix")
            .agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
        )
        tld_stats = statistics.where(col("kind") == "top_level")
        total, blocked = tld_stats.agg(F.sum("urls"), F.sum("blocked")).first()
        if not total or blocked in (0, total):
            return cls(statistics, float(bool(blocked)), None)

        sample = (
            df.distinct()
            .orderBy(xxhash64("url", lit(seed)), "label")
            .limit(sample_urls)
        )
        examples = _add_features(sample, statistics, blocked / total)
        partitions = -(-min(total, sample_urls) // _URLS_PER_TASK)
        examples = (
            materialize(examples)
            .coalesce(partitions)
            .sortWithinPartitions("url", "label")
        )
        classifier = GBTClassifier(
            maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed
        )
        return cls(statistics, blocked / total, classifier.fit(examples))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1 for each ``url``."""
        if self.trees is None:
            return urls.withColumn("block_score", lit(self.block_rate))
        packed = urls.drop("block_score").select("url", struct("*").alias("row"))
        scored = self.trees.transform(
            _add_features(packed, self.statistics, self.block_rate)
        )
        return scored.select(
            "row.*", vector_to_array("probability")[1].alias("block_score")
        )


def classify_urls(
    urls: DataFrame, rules: Sequence[Rule], model: UrlModel, key: str = "page_id"
) -> DataFrame:
    """Apply :func:`match_rules`, add ``block_score`` and fill null verdicts from the model.

    Unmatched URLs are blocked if they score at least 0.5. Every row is classified, including null
    or very long URLs, null keys and duplicates. A model trained without labels always allows.
    """
    prediction = when(col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    scored = model.score(match_rules(urls, rules, key))
    return scored.withColumn("verdict", coalesce("verdict", prediction))
