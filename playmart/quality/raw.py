"""Data quality checks for raw JSON: invalid records and keys that are not loaded."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    inline,
    is_valid_utf8,
    octet_length,
    pandas_udf,
    schema_of_variant,
    try_parse_json,
    when,
)

from playmart.functions.json_text import to_dot_notation, is_json_object
from playmart.jobs import job
from playmart.plans.staging import quarantine
from playmart.quality import raw_sql
from playmart.schema import QUARANTINE
from playmart.sources import datasets, records
from playmart.storage.warehouse import Warehouse, new_load_name


def find_invalid_records(
    lines: DataFrame, layouts: records.Layouts, files: DataFrame
) -> DataFrame:
    """Return the log lines and song files staging would reject, with the reason and raw bytes."""
    columns = [name for name in QUARANTINE.columns if name != "load"]
    log = records.parse_log_lines(lines, layouts).select(*columns)
    songs = records.parse_song_files(files).select(*columns)
    return log.union(songs).where(col("reason").isNotNull())


def _extract_typed_paths(text: Column) -> Column:
    """Extract ``(json_path, json_type)`` for each non-object value in a JSON object."""
    type_names = {str: "string", bool: "boolean", list: "array", type(None): "null"}

    def extract_paths(record: str) -> list[dict[str, str]]:
        # Parse objects as tuples of pairs to preserve every value of a duplicate key.
        stack = [("$", json.loads(record, object_pairs_hook=tuple))]
        typed_paths = set()
        while stack:
            path, value = stack.pop()
            if isinstance(value, tuple):
                stack += [(f"{path}.{key}", child) for key, child in value]
            else:
                sanitised_path = path.encode(errors="replace").decode()
                typed_paths.add((sanitised_path, type_names.get(type(value), "number")))
        return [
            {"json_path": path, "json_type": name} for path, name in sorted(typed_paths)
        ]

    @pandas_udf("array<struct<json_path: string, json_type: string>>")
    def extract_paths_udf(texts: pd.Series) -> pd.Series:
        return texts.map(extract_paths)

    return extract_paths_udf(text)


def count_json_paths(
    lines: DataFrame, layouts: records.Layouts, files: DataFrame
) -> DataFrame:
    """Count parseable records by JSON path and type, and flag whether each path is loaded.

    Records are first grouped by the schema Spark infers, so only one sample per schema is
    traversed in Python.
    """
    text = col("text")
    log = records.log_texts(lines).select("source", "layout", "text")
    songs = records.song_texts(files).select("source", "layout", "text")
    # Spark cannot infer a schema for objects with duplicate keys, so group those by raw text.
    schema_key = coalesce(schema_of_variant(try_parse_json(text)), text)
    is_loaded = col("layout").isNull() & col("json_path").isin(*records.SONG_PATHS)
    for name, paths in layouts.items():
        in_layout = col("json_path").isin(
            [to_dot_notation(path) for path in paths if path]
        )
        is_loaded |= col("layout").eqNullSafe(name) & in_layout
    return (
        log.union(songs)
        .withColumn(
            "shape", when(is_valid_utf8(text) & is_json_object(text), schema_key)
        )
        .groupBy("source", "layout", "shape")
        .agg(count("shape").alias("records"), any_value(text).alias("example"))
        .where(col("records") > 0)
        .select(
            "source", "layout", "records", inline(_extract_typed_paths(col("example")))
        )
        .groupBy("source", "layout", "json_path", "json_type")
        .agg(F.sum("records").alias("records"))
        .withColumn("is_loaded", is_loaded)
    )


@job(raw_sql.INVALID_RECORDS)
def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that cannot be staged and return their rejection reasons."""
    invalid_records = find_invalid_records(*datasets.raw_json(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    quarantine(warehouse, invalid_records, new_load_name(), "check")
    quarantined = warehouse.table(QUARANTINE).read()
    byte_count = octet_length("content").cast("bigint")
    return quarantined.withColumn("byte_count", byte_count).drop(
        "load", "layout", "content"
    )


@job(raw_sql.JSON_PATH_COUNTS)
def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing raw JSON paths and types and flagging those not loaded."""
    return count_json_paths(*datasets.raw_json(spark, data_dir))
