"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the output of the previous stage. All
stages except the last preserve the columns of ``docs``, regardless of their names. Every stage
accepts nulls in any column, texts of any length and duplicate rows. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from playmart.llm import tables
from playmart.llm.exact_dedup import drop_exact_duplicates
from playmart.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    fit_expected_scores,
)
from playmart.llm.minhash import MinHashScheme
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.packing import pack_documents
from playmart.llm.queries import END_ID, WORD_TOKENIZER
from playmart.llm.substring_dedup import drop_repeated_spans
from playmart.llm.tokenizer import resolve_tokenizer_path
from playmart.storage.scratch import materialize

# About three times the chance cosine similarity between two unrelated profiles.
MIN_LANGUAGE_SCORE = 0.07


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop texts that match no language.

    The threshold is based on the scores of labelled texts of the same length and is never below
    chance. Null texts and texts without letters are dropped. Duplicate rows and rows with a null
    ``lang`` or id are scored normally. If no row is labelled, all texts with a letter are kept.
    """
    model = LanguageModel.fit(docs)
    return drop_unidentified(
        docs, model, MIN_LANGUAGE_SCORE, fit_expected_scores(docs, model)
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null, empty and blank texts form one group. Identical rows collapse to one; null ids sort last.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words and rows with a null id are always kept. Rows that share an id are kept or
    dropped together.
    """
    return drop_near_duplicates(docs, MinHashScheme(threshold=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur in an earlier document.

    Documents left empty are dropped. Null and short texts are unchanged. Rows that share an id are
    not deduplicated against each other, and null ids sort last.
    """
    return drop_repeated_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token ids, into 4,096-token sequences.

    Every row is packed, including duplicates and rows with a null id. A null or empty text is
    encoded as just the end token.
    """
    packed_df = pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID)
    chunk_columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    ]
    return packed_df.select(*chunk_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
