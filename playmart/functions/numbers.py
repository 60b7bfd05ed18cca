"""Strict conversion of text to numbers.

Spark's casts accept formats that a load must reject (tabs around digits, non-ASCII digits, and
``"1.5"`` as an integer when ANSI mode is off), so text is validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, when

INTEGER_TYPES = ("smallint", "int", "bigint")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number_type(type_name: str) -> bool:
    """Return whether :func:`parse_number` supports this SQL type."""
    return type_name in INTEGER_TYPES or type_name.startswith("decimal")


def parse_number(text: Column, type_name: str) -> Column:
    """Trim spaces and parse an integer or decimal; return null if blank, malformed or out of range.

    Decimals may have a fractional part and an exponent, and are rounded half away from zero.
    """
    text = trim(text)
    if type_name in INTEGER_TYPES:
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name))
    # Check the magnitude as a double first: rescaling 1e-999999999 exactly is prohibitively slow.
    magnitude = F.abs(text.try_cast("double"))
    value = when(magnitude < 1e-39, lit("0")).when(magnitude < 1e39, text)
    return when(text.rlike(_DECIMAL_PATTERN), value.try_cast(type_name))


def is_bad_number(text: Column, type_name: str) -> Column:
    """Return true if non-null, non-blank text cannot be parsed as the given type. Never null."""
    return (
        text.isNotNull() & (trim(text) != "") & parse_number(text, type_name).isNull()
    )
