"""Validation of a table's column constraints using column expressions.

Parquet tables enforce neither ``NOT NULL`` nor length limits, and a failed cast does not identify
the offending row. Each rule is therefore a boolean column, so a load can keep, count or reject the
rows that violate it. Rules apply only to the table columns present in a DataFrame, so each side of
a join can be validated before joining.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    struct,
    trim,
    when,
)

from playmart.functions.numbers import is_bad_number, is_number_type, parse_number
from playmart.schema import REJECTED_ROWS, Field, Table

NUMBER = "number"
NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
TIME_RANGE = "clock"


class Check(NamedTuple):
    """A validation rule applied to one column. ``failed`` is never null."""

    column: str
    rule: str
    failed: Column


def _needs_parsing(field: Field, source_type: str) -> bool:
    return source_type == "string" and is_number_type(field.type)


def build_field_checks(field: Field, source_type: str) -> list[Check]:
    """Build the checks for loading a column of ``source_type`` into ``field``."""
    value = col(field.name)
    failures = {}
    if _needs_parsing(field, source_type):
        failures[NUMBER] = is_bad_number(value, field.type)
        value = nullif(trim(value), lit(""))
    if field.required:
        # Timestamps are derived from a value that is never null, so null means out of range.
        failures[TIME_RANGE if field.type == "timestamp_ntz" else NOT_NULL] = (
            value.isNull()
        )
    if field.max_length is not None and source_type == "string":
        # Check the byte length first: it needs no string scan and short-circuits nearly every row.
        may_overflow = octet_length(value) > field.max_length
        failures[MAX_LENGTH] = (
            value.isNotNull() & may_overflow & (length(value) > field.max_length)
        )
    return [Check(field.name, rule, failed) for rule, failed in failures.items()]


def build_table_checks(df: DataFrame, table: Table) -> list[Check]:
    """Build the checks for every table column present in ``df``."""
    types = dict(df.dtypes)
    fields = [field for field in table.fields if field.name in types]
    return [
        check
        for field in fields
        for check in build_field_checks(field, types[field.name])
    ]


def violates_any_rule(df: DataFrame, table: Table) -> Column:
    """Return a predicate that is true for rows that violate any of the table's rules."""
    return reduce(
        or_, [check.failed for check in build_table_checks(df, table)], lit(False)
    )


def violations(df: DataFrame, table: Table) -> Column:
    """Return an array column with the ``(column_name, rule)`` of every rule a row violates."""
    result_type = REJECTED_ROWS.field("violations").type
    empty_array = array().cast(result_type)

    def to_violation_array(check: Check) -> Column:
        violation = array(struct(lit(check.column), lit(check.rule))).cast(result_type)
        return when(check.failed, violation).otherwise(empty_array)

    return concat(empty_array, *map(to_violation_array, build_table_checks(df, table)))


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the columns of ``df`` to their declared types. Invalid numbers become null."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            field.name: (
                parse_number(col(field.name), field.type)
                if _needs_parsing(field, types[field.name])
                else col(field.name).cast(field.type)
            )
            for field in table.fields
            if types.get(field.name, field.type) != field.type
        }
    )


def accepted(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that pass validation, cast to their declared types."""
    return cast_to_schema(df.where(~violates_any_rule(df, table)), table)
