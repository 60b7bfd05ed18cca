"""Queries that apply each operator to a full corpus table, with signature ``(spark, data_dir)``.

Texts and token ids are reported as checksums, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, regexp_replace, sha2, trim

from playmart.llm import bpe, packing, tables, token_files
from playmart.llm.exact_dedup import find_exact_duplicates
from playmart.llm.language_id import LanguageModel
from playmart.llm.minhash import MinHashScheme
from playmart.llm.near_dedup import find_near_duplicates
from playmart.llm.substring_dedup import find_repeated_spans
from playmart.llm.tokenizer import ID_TYPE, resolve_tokenizer_path
from playmart.llm.toxicity import ToxicityModel
from playmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    match_rules,
)
from playmart.storage.scratch import Scratch

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_THRESHOLD = 0.85
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back and checksum each document."""
    output_dir = str(Scratch(spark).folder)
    docs = tables.documents(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, splitting those that are too long."""
    docs = tables.documents(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, packing.count_pools(docs))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(tables.documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    docs = tables.documents(spark, data_dir)
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), decode=True
    ).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, training the tree model on rule-matched URLs."""
    pages = tables.pages(spark, data_dir)
    model = UrlModel.fit(match_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels from training."""
    docs = tables.documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, tables.labels(spark, data_dir).where(~tables.held_out())
    )
    scored = docs.select(
        "doc_id", tables.held_out(), model.score(spark, "text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    scheme = MinHashScheme(NEAR_DUPLICATE_THRESHOLD)
    return find_near_duplicates(tables.documents(spark, data_dir), scheme)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that also appear in an earlier document."""
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return find_repeated_spans(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding held-out documents from training."""
    docs = tables.documents(spark, data_dir)
    prediction = LanguageModel.fit(docs.where(~tables.held_out())).predict(
        spark, "text"
    )
    return docs.select(
        "doc_id",
        tables.held_out(),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )
