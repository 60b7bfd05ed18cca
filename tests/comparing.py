"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "activity_log",
    "song_catalog",
    "catalog_updates",
    "log_lines",
    "song_files",
    "log_paths",
    "rollout_lines",
    "log_path_revisions",
    "song_vectors",
)

# Generated IDs and estimates, which the reference SQL cannot reproduce.
NONDETERMINISTIC_COLUMNS = {"event_id", "songplay_id", "distinct_estimate"}


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the reference SQL.

    Ignores row order and any nondeterministic columns that the SQL omits.
    """
    actual = result_df.toArrow()
    expected = query_duckdb(sql, data_dir)
    ignored_columns = (
        set(actual.column_names) - set(expected.column_names)
    ) & NONDETERMINISTIC_COLUMNS
    actual = actual.drop_columns(list(ignored_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
