"""Jobs that parse raw JSON into staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playmart.jobs import job
from playmart.plans import refresh_sql, staging_sql
from playmart.plans.builds import build_load_report
from playmart.plans.staging import stage_log_lines, stage_song_files
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playmart.sources import datasets, records
from playmart.steps import steps_sql
from playmart.storage.warehouse import Warehouse


@job(staging_sql.STAGED_LOG_LINES)
def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines with their layouts' JSON paths and return valid rows without staging them."""
    lines = datasets.log_lines(spark, data_dir)
    layouts = datasets.log_layouts(spark, data_dir)
    valid_rows = records.parse_log_lines(lines, layouts).where(col("reason").isNull())
    return valid_rows.select("file_path", "line_no", *STAGING_EVENTS.data_columns)


@job(staging_sql.STAGED_SONG_FILES)
def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse song files by JSON key name and return valid rows without staging them."""
    parsed = records.parse_song_files(datasets.song_files(spark, data_dir))
    return parsed.where(col("reason").isNull()).select(
        "file_path", *STAGING_SONGS.columns
    )


@job(steps_sql.REPAIRED_SONG_TEXTS)
def load_repair_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song file's decoded text and whether invalid UTF-8 was repaired."""
    texts = records.song_texts(datasets.song_files(spark, data_dir))
    was_repaired = col("text").cast("binary") != col("content")
    return texts.select("file_path", was_repaired.alias("was_repaired"), "text")


@job(steps_sql.CONVERTED_SONG_NUMBERS)
def load_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable song file's numeric fields and first invalid numeric column, if any."""
    parsed = records.parse_song_files(datasets.song_files(spark, data_dir))
    bad_column = when(col("reason") == "bad_number", col("column_name"))
    return parsed.where(~col("reason").eqNullSafe("bad_json")).select(
        "file_path", "num_songs", "duration", "year", bad_column.alias("bad_column")
    )


@job(refresh_sql.STAGING_ROW_COUNTS)
def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log and then the songs into staging, and return written and rejected row counts."""
    lines, layouts, files = datasets.raw_json(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stage_log_lines(warehouse, lines, layouts)
    stage_song_files(warehouse, files)
    return build_load_report(warehouse, STAGING_TABLES)
