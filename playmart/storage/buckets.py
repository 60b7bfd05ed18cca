"""Skew-aware reads of bucketed tables that avoid straggler tasks on oversized buckets."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64

from playmart.storage.warehouse import StoredTable

BUCKET_SKEW_THRESHOLD_BYTES = 128 * 2**20

# Approximate on-disk input size whose distinct values fit in one task without spilling.
SLICE_BYTES = 32 * 2**20
# Each slice scans its entire bucket, so buckets that need more slices are shuffled instead.
MAX_SLICES = 16


def extract_bucket_id(file_path: Column | str) -> Column:
    """Extract the bucket ID that Spark encodes in a bucketed table's file name."""
    return regexp_extract(file_path, r"_(\d+)\.c\d+[^/]*$", 1).cast("int")


def _get_bucket_sizes(table: StoredTable) -> dict[int, int]:
    load_dirs = table.load_folders()
    if not load_dirs:
        return {}
    files = table.spark.read.load(load_dirs, "binaryFile", recursiveFileLookup=True)
    return dict(files.groupBy(extract_bucket_id("path")).agg(F.sum("length")).collect())


def _bucket_size_limit(
    table: StoredTable, bucket_sizes: dict[int, int], harmless_bytes: int
) -> float:
    return max(harmless_bytes, 2 * sum(bucket_sizes.values()) / table.buckets)


def _read_unbucketed(table: StoredTable) -> DataFrame:
    reader = table.spark.read.schema(table.read().schema)
    return reader.parquet(*table.load_folders(), recursiveFileLookup=True)


def read_for_grouping(
    table: StoredTable, harmless_bytes: int = BUCKET_SKEW_THRESHOLD_BYTES
) -> DataFrame:
    """Read a table for aggregation by its distribution key.

    With balanced buckets, Spark aggregates each bucket in one task without a shuffle. If a hot key
    makes a bucket exceed both ``harmless_bytes`` and twice the mean size, the files are read
    unbucketed instead, so that partial aggregation of that key is spread across many tasks.
    """
    bucket_sizes = _get_bucket_sizes(table)
    is_balanced = max(bucket_sizes.values(), default=0) <= _bucket_size_limit(
        table, bucket_sizes, harmless_bytes
    )
    return table.read() if is_balanced else _read_unbucketed(table)


def aggregate_buckets(
    table: StoredTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    harmless_bytes: int = BUCKET_SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Apply an aggregation that groups by the distribution key, shuffling only oversized buckets.

    This suits distinct counts, which benefit little from partial aggregation. With
    :func:`read_for_grouping`, a single hot key would cause the values of every key to be shuffled.

    Buckets grow with the table, so large ones are sliced by key hash, with one task per slice.
    """
    bucket_sizes = _get_bucket_sizes(table)
    size_limit = min(
        _bucket_size_limit(table, bucket_sizes, harmless_bytes),
        MAX_SLICES * SLICE_BYTES,
    )
    bucketed_rows, subsets = table.read(), []
    if oversized_buckets := [
        bucket for bucket, size in bucket_sizes.items() if size > size_limit
    ]:
        is_oversized = extract_bucket_id("_metadata.file_name").isin(oversized_buckets)
        bucketed_rows = table.read(narrow=lambda scan: scan.where(~is_oversized))
        subsets.append(_read_unbucketed(table).where(is_oversized))
    max_bucket_size = max(
        (size for size in bucket_sizes.values() if size <= size_limit), default=1
    )
    num_slices = math.ceil(max_bucket_size / SLICE_BYTES)
    slice_id = pmod(xxhash64(table.declared.distribute_by), lit(num_slices))
    subsets += (
        [bucketed_rows.where(slice_id == i) for i in range(num_slices)]
        if num_slices > 1
        else [bucketed_rows]
    )
    return reduce(DataFrame.unionByName, map(aggregate_fn, subsets))
