"""Intermediate results, written as Parquet under the cluster's ``spark.checkpoint.dir``.

A written result cuts lineage, survives the loss of any executor, gives the optimiser its real
size and reads back the same every time.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from playmart.storage.paths import SharedPath
from playmart.storage.threads import run_concurrently

# Scratch files get only one or two full scans, so skip dictionary encoding and statistics.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}
# Cap highly compressed files by row count, since on-disk size is a poor estimate of memory usage.
DENSE_FILE_ROWS = 600_000
_DENSE_OPTIONS = _WRITE_OPTIONS | {
    "parquet.enable.dictionary": True,
    "compression": "zstd",
    "maxRecordsPerFile": DENSE_FILE_ROWS,
}
# In a partitioned write, each task keeps one file open and buffers one row group per label.
_MAX_OPEN_FILES = 32
_PARTITIONED_OPTIONS = _WRITE_OPTIONS | {"parquet.block.size": 8 * 2**20}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return spark_context.getCheckpointDir()


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so tasks need not sort by partition column."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


class Scratch:
    """A temporary directory for intermediate results.

    It is deleted when the ``with`` block exits, or otherwise when the Spark application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = SharedPath(
            spark, f"{checkpoint_root(spark)}/playmart-{uuid.uuid4().hex}"
        )
        self.folder.make_folder()
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.file_system.delete(self.folder.hadoop_path, True)
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)

    def keep(self, rows: DataFrame, *, dense: bool = False) -> DataFrame:
        """Materialize the rows and read them back; set ``dense`` to compress repetitive text."""
        output_path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.options(**(_DENSE_OPTIONS if dense else _WRITE_OPTIONS)).parquet(
            output_path
        )
        return self.spark.read.schema(rows.schema).parquet(output_path)

    def keep_all(self, *dataframes: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently using :meth:`keep`."""
        return run_concurrently(
            self.spark, *[partial(self.keep, rows) for rows in dataframes]
        )

    def divide(self, rows: DataFrame, label: Column) -> dict[str, DataFrame]:
        """Materialize the rows in one pass and return a DataFrame per ``label`` string value.

        The label must have low cardinality and values that need no escaping in partition paths.
        """
        output_path = self.folder / uuid.uuid4().hex
        writer = rows.withColumn("label", label).write.options(**_PARTITIONED_OPTIONS)
        with _concurrent_writers(rows.sparkSession):
            writer.partitionBy("label").parquet(str(output_path))
        reader = self.spark.read.schema(rows.schema)
        partition_dirs = [
            name for name in output_path.names() if name.startswith("label=")
        ]
        return {
            name.partition("=")[2]: reader.parquet(str(output_path / name))
            for name in partition_dirs
        }

    def split(
        self, rows: DataFrame, is_invalid: Column
    ) -> tuple[DataFrame, DataFrame | None]:
        """Materialize in one pass and return the valid rows and invalid rows (``None`` if none)."""
        partitions = self.divide(rows, when(is_invalid, "bad").otherwise("good"))
        return (
            partitions["good"] if "good" in partitions else self.keep(rows.limit(0))
        ), partitions.get("bad")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows in scratch storage that lasts until the Spark application ends."""
    return Scratch(rows.sparkSession).keep(rows)
