"""Builders for small test input tables. All names, records and corrupted bytes are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.sources import datasets
from playmart.sources.json_files import DEFAULT_JSON_PATHS

MONDAY = dt.date(2020, 11, 2)
MONDAY_MS = 1_604_275_200_000
LAYOUTS = {"flat": DEFAULT_JSON_PATHS}

DEFAULT_PLAY = {
    "page": "NextSong",
    "artist": "Band A",
    "song": "Alpha",
    "length": "200.5",
    "user_id": 1,
    "first_name": "Ann",
    "last_name": "Example",
    "level": "free",
    "session_id": 10,
    "status": 200,
    "ts": MONDAY_MS,
    "log_date": MONDAY,
}
DEFAULT_SONG = {
    "song_id": "SO1",
    "title": "Alpha",
    "artist_id": "AR1",
    "artist_name": "Band A",
    "year": 2001,
    "duration": Decimal(201),
}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_log_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create an activity log with one row per mapping of overrides to ``DEFAULT_PLAY``."""
    rows = [
        {**DEFAULT_PLAY, "event_id": event_id, **override}
        for event_id, override in enumerate(overrides)
    ]
    return make_df(spark, datasets.ACTIVITY_LOG, rows)


def make_catalog_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a song catalog with one row per mapping of overrides to ``DEFAULT_SONG``."""
    return make_df(
        spark,
        datasets.SONG_CATALOG,
        [{**DEFAULT_SONG, **override} for override in overrides],
    )


def make_log_line(**overrides: object) -> bytes:
    """Build a flat-layout JSON log line from valid defaults and the given overrides."""
    record = {"page": "NextSong", "artist": "Band A", "level": "free", "userId": 1}
    return json.dumps(
        {**record, "sessionId": 10, "ts": MONDAY_MS, **overrides}
    ).encode()


def make_song_file(**overrides: object) -> bytes:
    """Build a JSON song file from valid defaults and the given overrides."""
    return json.dumps(
        {**DEFAULT_SONG, "duration": 200.5, **overrides}, ensure_ascii=False
    ).encode()


def make_log_lines_df(
    spark: SparkSession, *contents: bytes, path: str = "a.json"
) -> DataFrame:
    """Create a DataFrame with the lines of a single flat-layout log file."""
    rows = [
        (path, line_no, "flat", content)
        for line_no, content in enumerate(contents, start=1)
    ]
    return make_df(spark, datasets.LOG_LINES, rows)


def make_song_files_df(spark: SparkSession, *contents: bytes) -> DataFrame:
    """Create a DataFrame of song files whose paths sort in argument order."""
    rows = [(f"{i:05d}.json", content) for i, content in enumerate(contents)]
    return make_df(spark, datasets.SONG_FILES, rows)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
