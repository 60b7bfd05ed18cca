"""Parse raw JSON records into typed staging rows, with a reject reason for invalid records.

Both parsers return one row per record: ``source``, ``file_path``, ``line_no``, the staging table's
data columns and, for invalid records, ``reason``, ``column_name``, ``layout`` and ``content``.
The first matching reason below is reported, with the alphabetically first column it applies to:

=================  ====================================================================
``no_paths``       The line's layout does not have one JSON path per column.
``bad_encoding``   A log line is not valid UTF-8. Song files are repaired instead.
``bad_json``       The record is not exactly one standard JSON object.
``bad_number``     A value is not valid for its column's numeric type.
``missing_value``  A required column is null, absent or blank.
``too_long``       A string exceeds its column's maximum length.
=================  ====================================================================
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    when,
)

from playmart.functions.json_text import (
    ROUNDING_TIE_PATTERN,
    OVERFLOW_PATTERN,
    JsonPathExtractor,
)
from playmart.functions.text import repair_utf8
from playmart.operators import rules
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, Table

Layouts = Mapping[str, Sequence[str]]

LOG_SOURCE = "log"
SONG_SOURCE = "song"
SONG_PATHS = tuple(f"$.{name}" for name in STAGING_SONGS.data_columns)

# Durations are rounded, so it matters whether the original literal is above or below a .5 tie.
_AMBIGUOUS_SONG_PATTERNS = dict.fromkeys(SONG_PATHS, OVERFLOW_PATTERN) | {
    "$.duration": ROUNDING_TIE_PATTERN
}
_REASON_BY_RULE = {
    rules.NUMBER: "bad_number",
    rules.NOT_NULL: "missing_value",
    rules.MAX_LENGTH: "too_long",
}


def maps_every_column(paths: Sequence[str]) -> bool:
    """Whether a path list has exactly one path for each column of a log record."""
    return len(paths) == len(STAGING_EVENTS.data_columns) and None not in paths


def log_texts(lines: DataFrame) -> DataFrame:
    """Drop blank log lines and add ``source`` and ``text`` (cast without UTF-8 validation)."""
    text = col("content").cast("string")
    return lines.where(text.rlike(r"\S")).withColumns(
        {"source": lit(LOG_SOURCE), "text": text}
    )


def song_texts(files: DataFrame) -> DataFrame:
    """Convert song files to the :func:`log_texts` schema, repairing invalid UTF-8."""
    return files.withColumns(
        {
            "source": lit(SONG_SOURCE),
            "line_no": lit(1).cast("bigint"),
            "layout": lit(None).cast("string"),
            "text": repair_utf8(col("content")),
        }
    )


def parse_log_lines(
    lines: DataFrame, layouts: Layouts, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each log line using its layout's JSON paths. ``carry`` lists passthrough columns."""
    names_by_paths: dict[tuple[str, ...], list[str]] = {}
    for name, paths in layouts.items():
        if maps_every_column(paths):
            names_by_paths.setdefault(tuple(paths), []).append(name)
    layout = col("layout")
    extractor_conditions = {
        JsonPathExtractor(paths): layout.isin(names)
        for paths, names in names_by_paths.items()
    }
    return _parse(log_texts(lines), extractor_conditions, STAGING_EVENTS, carry)


def parse_song_files(files: DataFrame) -> DataFrame:
    """Parse song files, mapping each column to the top-level key with exactly the same name."""
    extractor = JsonPathExtractor(SONG_PATHS, _AMBIGUOUS_SONG_PATTERNS)
    return _parse(song_texts(files), {extractor: lit(True)}, STAGING_SONGS)


def _parse(
    df: DataFrame,
    extractor_conditions: Mapping[JsonPathExtractor, Column],
    table: Table,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse each record with the single extractor whose condition it matches."""
    text = col("text")
    parsed_columns: dict[str, Column] = {}
    is_object = when(lit(False), lit(None).cast("boolean"))
    values = [when(lit(False), lit(None).cast("string"))] * len(table.data_columns)
    for index, (extractor, condition) in enumerate(extractor_conditions.items()):
        parsed = col(f"parsed_{index}")
        parsed_columns[f"parsed_{index}"] = when(condition, extractor.parse(text))
        is_object = is_object.when(condition, extractor.is_object(parsed, text))
        values = [
            case_expr.when(condition, extracted)
            for case_expr, extracted in zip(values, extractor.values(parsed, text))
        ]
    df = df.withColumns(parsed_columns).withColumn("is_object", is_object)
    parse_error = (
        when(isnull("is_object"), "no_paths")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(~col("is_object"), "bad_json")
    )
    fields = [value.alias(name) for value, name in zip(values, table.data_columns)]
    source_columns = ["source", "file_path", "line_no", "layout", "content", *carry]
    records = df.select(*source_columns, parse_error.alias("unreadable"), *fields)
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    records = records.withColumn("unreadable", explode(array("unreadable")))
    return _add_reject_reasons(records, table, carry)


def _add_reject_reasons(
    records: DataFrame, table: Table, carry: Sequence[str]
) -> DataFrame:
    first_error = when(col("unreadable").isNotNull(), array("unreadable", lit(None)))
    checks = sorted(
        rules.build_table_checks(records, table), key=lambda check: check.column
    )
    for rule, reason in _REASON_BY_RULE.items():
        for check in checks:
            if check.rule == rule:
                first_error = first_error.when(
                    check.failed, array(lit(reason), lit(check.column))
                )
    return rules.cast_to_schema(records.withColumn("fault", first_error), table).select(
        "source",
        "file_path",
        "line_no",
        *table.data_columns,
        col("fault")[0].alias("reason"),
        col("fault")[1].alias("column_name"),
        *[
            when(isnotnull("fault"), col(name)).alias(name)
            for name in ("layout", "content")
        ],
        *carry,
    )
