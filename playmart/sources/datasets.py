"""Readers for the input tables: Parquet files or directories at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LOG = """
    event_id bigint, artist string, auth string, first_name string, gender string,
    item_in_session string, last_name string, length string, level string, location string,
    method string, page string, registration string, session_id bigint, song string, status int,
    ts bigint, user_agent string, user_id bigint, log_date date
"""
SONG_CATALOG = """
    song_id string, title string, duration decimal(9,0), year int, num_songs int, artist_id string,
    artist_name string, artist_location string, artist_latitude string, artist_longitude string
"""
CATALOG_UPDATES = f"update_id bigint, updated_at timestamp_ntz, {SONG_CATALOG}"
LOG_LINES = "file_path string, line_no bigint, layout string, content binary"
SONG_FILES = "file_path string, content binary"
LOG_PATHS = "layout string, json_paths array<string>"
LOG_PATH_REVISIONS = f"revision bigint, {LOG_PATHS}"
SONG_VECTORS = "vector_id bigint, song_id string, embedding array<float>"


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition raw records if there are fewer partitions than cores, since parsing is slow.

    Inputs with enough partitions are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, one row per request. ``ts`` is device time in epoch milliseconds."""
    return _read(spark, data_dir, "activity_log", ACTIVITY_LOG)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song records. Ids are non-null but not unique, and duplicates may conflict."""
    return _read(spark, data_dir, "song_catalog", SONG_CATALOG)


def log_and_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the star schema's two source tables: the activity log and the song catalog."""
    return activity_log(spark, data_dir), song_catalog(spark, data_dir)


def catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full-record catalog updates, which may be duplicated or arrive out of order."""
    return _read(spark, data_dir, "catalog_updates", CATALOG_UPDATES)


def song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor-supplied audio embeddings for songs. Some embeddings are invalid."""
    return _read(spark, data_dir, "song_vectors", SONG_VECTORS)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bytes of JSON log files, one row per line."""
    return _ensure_min_partitions(_read(spark, data_dir, "log_lines", LOG_LINES))


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bytes of JSON song files, one row per file."""
    return _ensure_min_partitions(_read(spark, data_dir, "song_files", SONG_FILES))


def log_layouts(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Read each log layout's JSON paths. This is configuration, so it is collected in memory."""
    return dict(_read(spark, data_dir, "log_paths", LOG_PATHS).collect())


def rollout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log lines from canary servers, which often use layouts that are not yet registered."""
    return _ensure_min_partitions(_read(spark, data_dir, "rollout_lines", LOG_LINES))


def layout_revisions(
    spark: SparkSession, data_dir: str
) -> dict[int, dict[str, list[str]]]:
    """Read the layouts added or replaced by each later revision, in ascending revision order."""
    revisions: dict[int, dict[str, list[str]]] = {}
    for row in _read(
        spark, data_dir, "log_path_revisions", LOG_PATH_REVISIONS
    ).collect():
        revisions.setdefault(row.revision, {})[row.layout] = row.json_paths
    return dict(sorted(revisions.items()))


def raw_json(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, list[str]], DataFrame]:
    """Read all inputs for the staging loads: log lines, their layouts and song files."""
    return (
        log_lines(spark, data_dir),
        log_layouts(spark, data_dir),
        song_files(spark, data_dir),
    )
