"""Run streaming queries that write to the warehouse with exactly-once semantics.

Rows arrive weeks late and device clocks can be decades off, so any watermark would drop data, and
without one Spark's state store would grow without bound. The streams therefore keep their state in
warehouse tables, partitioned by event time. A micro-batch reads only the affected partitions and
keys and writes only the changed rows. State is bucketed by its key, and small loads are compacted
between batches.

Every write in a micro-batch is a load named after the batch. When Spark retries a batch after a
restart, committed writes are skipped and only the remaining ones run.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.plans.deliveries import split_log_by_date_range
from playmart.storage.scratch import Scratch
from playmart.storage.warehouse import Warehouse

BATCH_BYTES_PER_CORE = 128 * 2**20
BATCH_FILES = 1_000


class BatchHandler(Protocol):
    """Applies one micro-batch to the warehouse, using ``load`` as the load name for every write."""

    def __call__(
        self, warehouse: Warehouse, batch: DataFrame, /, *, load: str
    ) -> None: ...


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` in micro-batches sized to the cluster."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    ).load(input_dir, "parquet", schema)


def read_file_path_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each file under ``input_dir`` in bounded micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=BATCH_FILES
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(input_dir, "binaryFile", schema).select("path")


def start_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    handler: BatchHandler,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, checkpointing it in the warehouse.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available data and stops. To reprocess a source from the beginning, use a new name.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id changes if the checkpoint is lost, so new batches never reuse old load names.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load, previous_load = (
            f"{name}-{query_id}-{n}" for n in (batch_id, batch_id - 1)
        )
        # Spark can no longer retry the previous batch, so its loads are safe to compact.
        for table in warehouse.open_tables():
            if table.loads() and f"{table.loads()[-1]}.".startswith(
                f"{previous_load}."
            ):
                table.compact_recent()
        handler(warehouse, batch, load=load)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source_df.writeStream.queryName(f"{warehouse.name}.{name}")
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def replay(
    spark: SparkSession, batches: Iterable[DataFrame], handler: BatchHandler
) -> Warehouse:
    """Replay batches into a temporary warehouse, simulating a scheduled streaming job.

    Each batch is written to a landing zone. The stream then resumes from its checkpoint, processes
    the new files and stops.
    """
    warehouse = Warehouse.temporary(spark)
    with Scratch(spark) as landing_zone:
        for batch_df in batches:
            landing_zone.keep(batch_df)
            source_df = read_parquet_stream(
                spark, str(landing_zone.folder), batch_df.schema
            )
            start_stream(warehouse, "replay", source_df, handler).awaitTermination()
    return warehouse


def split_by_log_date(log: DataFrame, *columns: str) -> list[DataFrame]:
    """Split a log into batches ordered by log date, selecting the given columns."""
    return [
        batch_df.select(*columns) for batch_df in split_log_by_date_range(log).values()
    ]


def split_by_hash(df: DataFrame, column: str, num_batches: int = 2) -> list[DataFrame]:
    """Split rows into batches by the hash of a column, for tables with no arrival time."""
    batch_index = pmod(xxhash64(column), lit(num_batches))
    return [df.where(batch_index == i) for i in range(num_batches)]
