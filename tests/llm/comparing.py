"""Helpers for comparing corpus query results with DuckDB."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the reference SQL, sorting by the first column."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    sort_key = result_df.columns[0]
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
