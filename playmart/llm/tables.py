"""Readers for the corpus tables: Parquet files or directories at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per crawled page: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def held_out() -> Column:
    """Flag the deterministic 25% of ids excluded from all training. Null ids are not held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")
