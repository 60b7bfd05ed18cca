"""Data profiling for the staging tables: column statistics and key skew."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.functions.numbers import is_number_type
from playmart.jobs import job
from playmart.operators.ranking import top_n_per_group
from playmart.quality import profile_sql
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES, Field, Table
from playmart.sources import datasets
from playmart.storage.warehouse import StoredTable, Warehouse

COLUMN_STATISTICS = Table(
    "column_statistics",
    (
        Field("table_name"),
        Field("column_name"),
        Field("row_count", "bigint"),
        Field("null_count", "bigint"),
        Field("distinct_estimate", "bigint"),
        Field("min_value", "bigint"),
        Field("max_value", "bigint"),
        Field("max_length", "bigint"),
    ),
    key=("table_name", "column_name"),
)


def _read_catalog_statistics(table: StoredTable) -> list[dict[str, object]]:
    """Read the column statistics of a freshly analysed table from the Spark catalog."""
    row_count = table.read().count()
    rows = []
    for name in table.declared.columns:
        stats = dict(
            table.spark.sql(f"DESCRIBE EXTENDED {table.files_name} `{name}`").collect()
        )
        stat_mapping = {
            "null_count": "num_nulls",
            "distinct_estimate": "distinct_count",
        }
        if int(stats["num_nulls"]) < row_count:
            if is_number_type(stats["data_type"]):
                stat_mapping |= {"min_value": "min", "max_value": "max"}
            if stats["data_type"] == "string":
                stat_mapping |= {"max_length": "max_col_len"}
        rows.append(
            {
                "table_name": table.declared.name,
                "column_name": name,
                "row_count": row_count,
            }
            | {
                output_col: int(stats[stat_key])
                for output_col, stat_key in stat_mapping.items()
            }
        )
    return rows


def refresh_statistics(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Analyse the tables for the optimiser and return their statistics, one row per column.

    The statistics are also persisted to ``column_statistics``, which outlives an in-memory catalog.
    Distinct counts are approximate; all other statistics are exact.
    """
    rows = []
    for table in tables:
        warehouse.table(table).analyze()
        rows += _read_catalog_statistics(warehouse.table(table))
    stats_table = warehouse.table(COLUMN_STATISTICS)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(stats_table.read().schema))
    stats_table.append(warehouse.spark.createDataFrame(arrow_table))
    return stats_table.read().where(
        col("table_name").isin([table.name for table in tables])
    )


def find_most_frequent_values(
    df: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the most frequent values in each column, including nulls, in a single scan."""
    string_values = df.select(*[col(name).cast("string") for name in columns])
    counts = (
        string_values.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("rows"), count("*").alias("distinct_values")
    )
    order_by = [desc("row_count"), asc_nulls_last("key_value")]
    return (
        top_n_per_group(counts, ["column_name"], order_by, limit)
        .join(totals, "column_name")
        .select(
            "column_name",
            "position",
            "key_value",
            "row_count",
            (col("row_count") / col("rows")).alias("share"),
            "distinct_values",
        )
    )


@job(profile_sql.EXACT_COLUMN_STATISTICS)
def staging_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log and catalog, then refresh, store and report their column statistics."""
    warehouse = Warehouse.temporary(spark)
    warehouse.table(STAGING_EVENTS).append(datasets.activity_log(spark, data_dir))
    warehouse.table(STAGING_SONGS).append(datasets.song_catalog(spark, data_dir))
    return refresh_statistics(warehouse, STAGING_TABLES)


@job(profile_sql.MOST_FREQUENT_KEY_VALUES)
def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most frequent values of each distribution and join key to detect skew."""
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    log_keys = find_most_frequent_values(log, ["session_id", "user_id", "artist"])
    catalog_keys = find_most_frequent_values(catalog, ["artist_id", "artist_name"])
    return log_keys.select(lit("activity_log").alias("table_name"), "*").union(
        catalog_keys.select(lit("song_catalog"), "*")
    )
