"""Gapless sequential ids without a global window over the rows.

Rows are written to Parquet first. A row's id is its index within its file plus the row count of
all preceding files, so numbering needs no shuffle and a retried task produces the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, every, length, regexp_extract

from playmart.storage.scratch import Scratch


def can_number_without_copy(scan: DataFrame, max_file_rows: int) -> bool:
    """Return whether ids can be assigned to a Parquet scan without rewriting it.

    File names must be unique, no filter may have left gaps in a file's row indexes, and no file
    may have more than ``max_file_rows`` rows.
    """
    metadata = scan.select(
        "_metadata.file_name", "_metadata.file_path", "_metadata.row_index"
    )
    is_valid_file = (count("*") == F.max("row_index") + 1) & (
        count("*") <= max_file_rows
    )
    files = metadata.groupBy("file_name", "file_path").agg(
        is_valid_file.alias("is_whole")
    )
    can_number = every("is_whole") & (count("*") == 1)
    return (
        files.groupBy("file_name")
        .agg(can_number.alias("fits"))
        .where("NOT fits")
        .isEmpty()
    )


def number_stored_rows(
    scan: DataFrame, id_col: str, start: int = 0, step: int = 1
) -> DataFrame:
    """Add the ids ``start``, ``start + step``, ... to rows just materialized by :class:`Scratch`.

    Ids follow the order in which the rows were written. Any other Parquet scan also works if it
    passes :func:`can_number_without_copy`.
    """
    df = scan.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    # The offsets have one row per file (per write task), so they are safe to sort and broadcast.
    task_id = regexp_extract("_file", r"^part-(\d+)", 1).try_cast("bigint")
    file_window = Window.orderBy(task_id, length("_file"), "_file")
    prior_rows = F.sum("count").over(file_window) - col("count")
    # Apply ``start`` on the broadcast side so Spark can reuse the generated row code across loads.
    offsets = (
        df.groupBy("_file")
        .count()
        .select("_file", (start + step * prior_rows).alias("_first"))
    )
    row_id = col("_first") + step * col("_row")
    return df.join(broadcast(offsets), "_file").select(
        row_id.alias(id_col), *scan.columns
    )


def number_rows(
    df: DataFrame,
    id_col: str,
    scratch: Scratch,
    *,
    order: Sequence[str] = (),
    start: int = 0,
    step: int = 1,
) -> DataFrame:
    """Add the ids ``start``, ``start + step``, ... to any DataFrame, in ``order`` if given."""
    scan = scratch.keep(df.orderBy(*order) if order else df)
    return number_stored_rows(scan, id_col, start, step)
