"""Strict JSON parsing with ``from_json``.

By default, ``from_json`` accepts single quotes and ``NaN`` and ignores anything after the first
object, so a line with two records would silently lose one. This module parses the text as the
middle element of an array, between two sentinels containing the text's hash. Both sentinels are
parsed at their expected positions only if the text is exactly one JSON value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_SENTINEL_KEY = "__seal__"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_KEY_STEP = re.compile(r"\.([^.\[\]*]+)|\['([^']+)'\]")
_KEY_PATH = re.compile(rf"\$(?:{_KEY_STEP.pattern})+")
# Captures everything before the next unquoted number, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Fractional numbers are parsed as doubles. These match overflowed values and .5 rounding ties.
OVERFLOW_PATTERN = r'\A"-?Infinity"\z'
ROUNDING_TIE_PATTERN = r"\A-?[0-9]+\.(5|[0-9]*5E[0-9]+)\z"


def _parse_with_sentinels(text: Column, fields: Sequence[StructField]) -> Column:
    sentinel = concat(
        lit(f'{{"{_SENTINEL_KEY}":'), xxhash64(text).cast("string"), lit("}")
    )
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    item_schema = StructType(list(fields)).add(_SENTINEL_KEY, "string")
    schema = StructType().add("items", ArrayType(item_schema)).add("error", "string")
    return from_json(wrapped, schema, _OPTIONS)


def _is_valid_parse(parsed: Column, text: Column) -> Column:
    items = parsed["items"]
    expected_hash = xxhash64(text).cast("string")
    return (
        parsed["error"].isNull()
        & get(items, 0)[_SENTINEL_KEY].eqNullSafe(expected_hash)
        & get(items, 1).isNotNull()
        & get(items, 2)[_SENTINEL_KEY].eqNullSafe(expected_hash)
    )


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one valid JSON object, ignoring surrounding whitespace."""
    # Bind the result to a lambda variable so Spark does not reparse the text for each condition.
    return exists(
        array(_parse_with_sentinels(text, [])),
        lambda parsed: _is_valid_parse(parsed, text),
    )


def _parse_path_keys(path: str) -> tuple[str, ...]:
    """Split ``$.a.b`` or ``$['a']['b']`` into object keys; return ``()`` for other path types."""
    if not _KEY_PATH.fullmatch(path):
        return ()
    return tuple(dotted or quoted for dotted, quoted in _KEY_STEP.findall(path))


def to_dot_notation(path: str) -> str:
    """Convert a path of object keys to dot notation (``$.a.b``). Other paths are unchanged."""
    keys = _parse_path_keys(path)
    return ".".join(["$", *keys]) if keys else path


def _paths_conflict(left: tuple[str, ...], right: tuple[str, ...]) -> bool:
    """Return whether two key paths cannot share a struct schema.

    Paths conflict if one is a strict prefix of the other, or if their first differing keys differ
    only by case.
    """
    for left_key, right_key in zip(left, right):
        if left_key != right_key:
            return left_key.lower() == right_key.lower()
    return len(left) != len(right)


def _build_struct_fields(key_paths: Sequence[tuple[str, ...]]) -> list[StructField]:
    fields = []
    for key in dict.fromkeys(keys[0] for keys in key_paths):
        child_paths = [
            keys[1:] for keys in key_paths if keys[0] == key and len(keys) > 1
        ]
        value_type = (
            StructType(_build_struct_fields(child_paths))
            if child_paths
            else StringType()
        )
        fields.append(StructField(key, value_type))
    return fields


class JsonPathExtractor:
    """Extract the values at a list of JSON paths, parsing each record once.

    Keys are case-sensitive. Strings are returned unchanged, other values as JSON text, and missing
    values as null. Paths that a struct cannot express, such as array indexes, each require an
    extra ``get_json_object`` call.

    ``reparse_patterns`` maps paths to regular expressions. A value that matches its path's pattern
    is extracted again from the raw text, preserving numeric literals exactly as written.
    """

    def __init__(
        self, paths: Sequence[str], reparse_patterns: Mapping[str, str] | None = None
    ):
        self._paths = list(paths)
        self._doubtful = reparse_patterns or {}
        keys_by_path = {
            path: _parse_path_keys(path) for path in paths if _parse_path_keys(path)
        }
        self._chains = {
            path: keys
            for path, keys in keys_by_path.items()
            if not any(
                _paths_conflict(keys, other_keys)
                for other_keys in keys_by_path.values()
            )
        }

    def parse(self, text: Column) -> Column:
        """Parse the record. Select the result as a column and pass that to the other methods."""
        return _parse_with_sentinels(
            text, _build_struct_fields(list(self._chains.values()))
        )

    def is_object(self, parsed: Column, text: Column) -> Column:
        """Like :func:`is_json_object`, but avoid reparsing records that match the schema."""
        return _is_valid_parse(parsed, text) | is_json_object(text)

    def values(self, parsed: Column, text: Column) -> list[Column]:
        """Return one string column per path."""
        record = get(parsed["items"], 1)
        return [self._value(record, text, path) for path in self._paths]

    def _value(self, record: Column, text: Column, path: str) -> Column:
        if path in self._chains:
            value = reduce(lambda parent, key: parent[key], self._chains[path], record)
        else:
            value = get_json_object(text, path)
        if path not in self._doubtful:
            return value
        raw_value = get_json_object(regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), path)
        return when(value.rlike(self._doubtful[path]), raw_value).otherwise(value)
