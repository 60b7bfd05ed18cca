"""Spark session setup and partition sizing for this package's Python workers."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from playmart.storage.scratch import Scratch

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Broadcast threshold for document id lists. Larger lists use a shuffle join.
ID_BROADCAST_BYTES = 16 * 2**20

_LIBRARY = __package__.partition(".")[0]
_ARCHIVE = f"{_LIBRARY}-modules.zip"


def _modules(folder: Traversable) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from (
                (f"{folder.name}/{name}", source) for name, source in _modules(entry)
            )
        elif entry.name.endswith(".py"):
            yield f"{folder.name}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the executors once and cap the Arrow batch size for long texts.

    An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _modules(resources.files(_LIBRARY)):
            archive.writestr(name, source)
    archive_path = Scratch(spark).folder / _ARCHIVE
    archive_path.write_new(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_groups(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return the hash bucket count for ``bucket_size``, rounded up to spread evenly over tasks."""
    num_partitions = get_shuffle_partitions(spark)
    return math.ceil((total_size or 1) / bucket_size / num_partitions) * num_partitions
