"""Tests for raw JSON parsing. All malformed and corrupted records here are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from playmart.functions.json_text import JsonPathExtractor, is_json_object
from playmart.functions.numbers import parse_number
from playmart.functions.text import repair_utf8
from playmart.quality.raw import count_json_paths
from playmart.sources.json_files import (
    DEFAULT_JSON_PATHS,
    read_log_lines,
    read_song_files,
)
from playmart.sources.records import parse_log_lines, parse_song_files
from playmart.storage.scratch import Scratch
from tests.building import (
    LAYOUTS,
    collect_multiset,
    make_song_files_df,
    get_final_plan,
    make_df,
    make_log_lines_df,
    make_log_line,
    make_song_file,
)

INVALID_JSON_OBJECTS = [
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1} x',
    '{"a":1}]',
    '{"a":1}],"items":[{},{"a":1}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"\\q"}',
    '{"a":"raw\ttab"}',
    '{"a":{"b":[1,]}}',
    '{"a":1} // note',
    '{"a":',
    '[{"a":1}]',
    '\ufeff{"a":1}',
    '"{}"',
    '""',
    "null",
    "7",
    "",
]
VALID_JSON_OBJECTS = [
    "{}",
    ' {"a":1}\r\n',
    '{"a":{"b":1,"b":2},"a":3}',
    '{"a":1e400}',
    '{"error":[1]}',
]


def evaluate(spark, type_name, values, expression):
    df = make_df(spark, f"value {type_name}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def collect_parse_errors(parsed_df):
    errors_df = parsed_df.orderBy("file_path", "line_no").select(
        "reason", "column_name"
    )
    return [tuple(row) for row in errors_df.collect()]


def test_is_json_object_accepts_only_single_valid_object(spark):
    texts = INVALID_JSON_OBJECTS + VALID_JSON_OBJECTS
    actual = dict(zip(texts, evaluate(spark, "string", texts, is_json_object)))
    assert actual == {text: text in VALID_JSON_OBJECTS for text in texts}


@st.composite
def damaged_records(draw):
    text = '{"a":"x\\n","u":{"id":-1.5e3,"k":[true,{"z":null}]},"b":7}'
    for _ in range(draw(st.integers(0, 3))):
        start = draw(st.integers(0, len(text)))
        inserted = draw(st.text('{}[]",:\\ 0e', max_size=2))
        text = text[:start] + inserted + text[start + draw(st.integers(0, 4)) :]
    return text


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_records(), min_size=60, max_size=60))
def test_json_validation_matches_stdlib_on_corrupted_records(spark, texts):
    def parses_as_dict(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    extractor = JsonPathExtractor(["$.a", "$.u.id", "$.b.c"])
    actual = evaluate(
        spark, "string", texts, lambda t: extractor.is_object(extractor.parse(t), t)
    )
    assert dict(zip(texts, actual)) == {text: parses_as_dict(text) for text in texts}


def test_json_paths_extract_exact_keys_at_any_depth(spark):
    record = '{"flat":"x","a":{"b c":1.50,"list":[7,8]},'
    record += '"id":1,"ID":2,"text":"{\\"k\\":1}","z":true}'
    expected = {
        "$.flat": "x",
        "$.flat.below": None,
        "$['a']['b c']": "1.5",
        "$.a.list[1]": "8",
        "$.a.list": "[7,8]",
        "$.id": "1",
        "$.ID": "2",
        "$.text.k": None,
        "$.z": "true",
        "$.absent": None,
    }
    extractor = JsonPathExtractor(list(expected))
    (values,) = evaluate(
        spark,
        "string",
        [record],
        lambda text: array(*extractor.values(extractor.parse(text), text)),
    )
    assert dict(zip(expected, values)) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(max_size=8), min_size=100, max_size=100))
def test_repair_utf8_replaces_each_invalid_sequence_with_one_caret(spark, contents):
    valid_prefix = "^1\ufffd^0"
    repaired = evaluate(
        spark, "binary", [valid_prefix.encode() + c for c in contents], repair_utf8
    )
    decoded = [content.decode(errors="replace") for content in contents]
    assert repaired == [valid_prefix + text.replace("\ufffd", "^") for text in decoded]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        ("int", {" 39 ": 39, "-2147483648": -(2**31), "2147483648": None}),
        ("int", {"1.0": None, "\t1": None}),
        ("bigint", {"+7": 7, "7\n": None, "\u0667": None, "1e2": None, "": None}),
        (
            "decimal(9,0)",
            {"2.5": 3, "-2.5": -3, "1.49e1": 15, "1e-999999999": 0, "0e999": 0},
        ),
        ("decimal(9,0)", {"999999999.4": 999_999_999, "999999999.5": None}),
        ("decimal(9,0)", {"NaN": None, "1d": None}),
    ],
)
def test_numbers_are_parsed_strictly(spark, configure, ansi, type_name, expected):
    configure({"spark.sql.ansi.enabled": ansi})
    values = evaluate(
        spark, "string", expected, lambda text: parse_number(text, type_name)
    )
    assert dict(zip(expected, values)) == expected


def test_log_lines_report_first_matching_reject_reason(spark):
    lines_df = make_log_lines_df(
        spark,
        make_log_line(userId=""),
        b"  \r",
        make_log_line(ts="x").replace(b"Band", b"\xff"),
        make_log_line() + make_log_line(),
        make_log_line(userId="abc", status=200.5, ts=None),
        make_log_line(ts="", sessionId=None),
    )
    assert collect_parse_errors(parse_log_lines(lines_df, LAYOUTS)) == [
        (None, None),
        ("bad_encoding", None),
        ("bad_json", None),
        ("bad_number", "status"),
        ("missing_value", "session_id"),
    ]


def test_layout_requires_one_json_path_per_column(spark):
    parsed_df = parse_log_lines(
        make_log_lines_df(spark, make_log_line()), {"flat": DEFAULT_JSON_PATHS[1:]}
    )
    assert collect_parse_errors(parsed_df) == [("no_paths", None)]


def test_parse_song_files_repairs_encoding_and_casts_types(spark):
    content = make_song_file(
        title="A@B", year=" 1999", Year=1, artist_latitude=59.5, extra=[1]
    )
    (song,) = parse_song_files(
        make_song_files_df(spark, content.replace(b"@", b"\xff"))
    ).collect()
    assert (song.reason, song.title, song.year, song.num_songs) == (
        None,
        "A^B",
        1999,
        None,
    )
    assert (song.artist_latitude, song.duration) == ("59.5", Decimal(201))


def test_durations_are_rounded_from_full_precision(spark):
    expected = {
        b"2.49999999999999999999": 2,
        b"-2.49999999999999999999": -2,
        b"249999999999999999999e-20": 2,
        b"2.50": 3,
        b'"2.5"': 3,
        b"999999999.49999999999": 999_999_999,
    }
    content = make_song_file(
        title='1.5 \\" -2e3 ' * 30, extra=[0.5, {"duration": 9.5}] * 5000
    )
    files_df = make_song_files_df(
        spark, *[content.replace(b"200.5", number) for number in expected]
    )
    songs = parse_song_files(files_df).orderBy("file_path").collect()
    assert [song.duration for song in songs] == list(expected.values())


def test_double_overflow_preserves_original_literal_in_string_columns(spark):
    content = make_song_file(title=7, artist_latitude=-7, artist_name='"Infinity"')
    (song,) = parse_song_files(
        make_song_files_df(spark, content.replace(b"7", b"1e400"))
    ).collect()
    assert (song.title, song.artist_latitude, song.artist_name) == (
        "1e400",
        "-1e400",
        '"Infinity"',
    )


def test_filter_does_not_reparse_json(spark):
    parsed_df = parse_log_lines(
        Scratch(spark).keep(make_log_lines_df(spark, make_log_line())), LAYOUTS
    )
    plan = get_final_plan(parsed_df.where(col("reason").isNull()))
    assert not [
        line for line in plan.splitlines() if "Filter" in line and "from_json" in line
    ]
    assert "Python" not in plan


def test_count_json_paths_handles_nested_objects_and_duplicate_keys(spark):
    nested_record = b'{"ts":1,"ts":2,"a":{"b":{"c":{"D":[{"x":1}]}},"e":{}}}'
    lines_df = make_log_lines_df(spark, nested_record, b'{"ts":"1"}')
    path_counts_df = count_json_paths(lines_df, LAYOUTS, make_song_files_df(spark))
    assert set(
        collect_multiset(
            path_counts_df, "json_path", "json_type", "records", "is_loaded"
        )
    ) == {
        ("$.ts", "number", 1, True),
        ("$.ts", "string", 1, True),
        ("$.a.b.c.D", "array", 1, False),
    }


def test_line_numbers_and_bytes_are_preserved_across_input_splits(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    contents = [
        make_log_line(ts=n) if n % 7 else b"\xff\r" * (n % 2) for n in range(1, 61)
    ]
    (tmp_path / "2020" / "11").mkdir(parents=True)
    (tmp_path / "2020" / "11" / "big.json").write_bytes(b"\n".join(contents))
    (tmp_path / "small.json").write_bytes(b"only\n")

    rows = read_log_lines(Scratch(spark), str(tmp_path)).collect()
    actual = sorted(
        (row.file_path.rpartition("/")[2], row.line_no, row.content) for row in rows
    )
    big_file_lines = [
        ("big.json", line_no, content)
        for line_no, content in enumerate(contents, start=1)
    ]
    assert actual == [*big_file_lines, ("small.json", 1, b"only")]


def test_song_files_are_read_recursively_including_empty_files(spark, tmp_path):
    (tmp_path / "A B" / "C").mkdir(parents=True)
    (tmp_path / "A B" / "C" / "1.json").write_bytes(
        make_song_file().replace(b",", b",\n")
    )
    (tmp_path / "A B" / "C" / "2.json").write_bytes(b"")
    parsed_df = parse_song_files(read_song_files(spark, str(tmp_path)))
    assert collect_parse_errors(parsed_df) == [(None, None), ("bad_json", None)]


def test_key_colliding_with_parser_sentinel_is_ignored(spark):
    files_df = make_song_files_df(
        spark, make_song_file(__seal__="x"), make_song_file(__seal__={"a": [1]})
    )
    assert collect_parse_errors(parse_song_files(files_df)) == [
        (None, None),
        (None, None),
    ]


def test_parse_log_lines_supports_many_layouts(spark):
    layouts = {
        f"release-{version}": LAYOUTS["flat"] for version in range(500)
    } | LAYOUTS
    assert collect_parse_errors(
        parse_log_lines(make_log_lines_df(spark, make_log_line()), layouts)
    ) == [(None, None)]
