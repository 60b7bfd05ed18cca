"""Read raw JSON files recursively as bytes, so malformed records can be traced and preserved."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from playmart.operators.joins import broadcast_if_small
from playmart.sources.records import Layouts
from playmart.storage.paths import SharedPath
from playmart.storage.scratch import Scratch

DEFAULT_LAYOUT = "default"

# JSON path of each staging column in the app's flat log records, in column order.
DEFAULT_JSON_PATHS = (
    "$.artist",
    "$.auth",
    "$.firstName",
    "$.gender",
    "$.itemInSession",
    "$.lastName",
    "$.length",
    "$.level",
    "$.location",
    "$.method",
    "$.page",
    "$.registration",
    "$.sessionId",
    "$.song",
    "$.status",
    "$.ts",
    "$.userAgent",
    "$.userId",
)


def read_json_paths(spark: SparkSession, path: str) -> list[str]:
    """Read JSON paths from a file containing a JSON array or ``{"jsonpaths": [...]}``."""
    document = json.loads(SharedPath(spark, path).read_text())
    return document["jsonpaths"] if isinstance(document, dict) else document


def read_log_lines(
    scratch: Scratch, location: str | list[str], layout: str = DEFAULT_LAYOUT
) -> DataFrame:
    """Read all lines of the files under ``location`` as ``file_path, line_no, layout, content``.

    Large files are read once, in parallel splits, and materialized in ``scratch``. Cumulative line
    counts per split then convert each line's position to a line number without sorting the file.
    """
    lines = scratch.keep(
        scratch.spark.read.text(
            location, lineSep="\n", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").cast("binary").alias("content"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_path",
            "split",
            (cumulative_lines - col("last_position")).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(split_offsets), ["file_path", "split"]).select(
        "file_path",
        (col("position") + col("shift")).alias("line_no"),
        lit(layout).alias("layout"),
        "content",
    )


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark treats paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_log_files(spark: SparkSession, location: str) -> DataFrame:
    """List each file's ``path`` (used to read it) and ``file_path`` (as recorded on its lines)."""
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "_metadata.file_path")


def _open_filesystem(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``location`` to an Arrow filesystem, usable on executors, and a path within it."""
    uri = re.sub("^s3a:", "s3:", str(SharedPath(spark, location)))
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def list_song_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``file_path`` of every file under ``location``, including empty files.

    With one file per song, there are too many for one process, so tasks list the directories
    breadth-first. As in Spark, names that start with a dot or an underscore are skipped.
    """
    filesystem, root = _open_filesystem(spark, location)

    def list_directory_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for directory in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(fs.FileSelector(directory))
            if visible_entries := [
                entry for entry in entries if entry.base_name[0] not in "._"
            ]:
                columns = zip(
                    *[(entry.path, entry.is_file) for entry in visible_entries]
                )
                yield pa.record_batch(
                    list(map(list, columns)), ["file_path", "is_file"]
                )

    scratch = Scratch(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    directories = spark.range(1).select(lit(root).alias("file_path"))
    files = directories.limit(0)
    while not directories.isEmpty():
        level = directories.repartition(num_partitions, "file_path")
        level = scratch.keep(
            level.mapInArrow(
                list_directory_entries, "file_path string, is_file boolean"
            )
        )
        files = files.union(level.where("is_file").select("file_path"))
        directories = level.where("NOT is_file")
    return files


def read_listed_files(files: DataFrame, location: str) -> DataFrame:
    """Read the given subset of :func:`list_song_files` results as ``file_path, content``."""
    filesystem, _ = _open_filesystem(files.sparkSession, location)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [read_bytes(path) for path in batch["file_path"].to_pylist()]
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select("file_path").repartition(num_partitions, "file_path")
    return repartitioned.mapInArrow(read_batches, "file_path string, content binary")


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Read every file under ``location``, including empty files, as ``file_path, content``."""
    return read_listed_files(list_song_files(spark, location), location)


def read_raw_json(
    spark: SparkSession,
    log_location: str,
    song_location: str,
    json_paths: Sequence[str] = DEFAULT_JSON_PATHS,
) -> tuple[DataFrame, Layouts, DataFrame]:
    """Read the staging inputs from two directories: log lines, their layout and song files."""
    lines = read_log_lines(Scratch(spark), log_location)
    return lines, {DEFAULT_LAYOUT: json_paths}, read_song_files(spark, song_location)
