"""DuckDB reference queries for the JSON loads, used as expected results in tests.

DuckDB also accepts ``NaN`` and trailing commas in JSON, so those cases are tested separately.
"""

from playmart.plans.star_sql import whole_number

# Matches hex-encoded UTF-8: a complete character, a truncated sequence or an invalid byte.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:[0-7].)+|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|(?:E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION}|ED[89].){_UTF8_CONTINUATION}?"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}{{0,2}}|.."
)


def _try_cast_integer(expr: str, type_name: str) -> str:
    digits = f"regexp_extract({expr}, '^ *([+-]?[0-9]+) *$', 1)"
    return f"try_cast({digits} AS {type_name})"


def with_records(
    lines: str = "log_lines", layouts: str = "log_paths", files: str = "song_files"
) -> str:
    """Build a ``WITH`` clause that defines the parsed records and the two staging tables."""
    return rf"""
WITH log_texts AS (
    SELECT *, try(decode(content)) AS text,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS record
    FROM {lines} LEFT JOIN {layouts} USING (layout)
    WHERE NOT regexp_full_match(hex(content), '(20|0[9A-D])*')
),
log_fields AS (
    SELECT *, list_transform(json_paths, lambda path: json_extract_string(record, path)) AS v,
           v[1] AS artist, v[2] AS auth, v[3] AS first_name, v[4] AS gender,
           v[5] AS item_in_session, v[6] AS last_name, v[7] AS length, v[8] AS level,
           v[9] AS location, v[10] AS method, v[11] AS page, v[12] AS registration,
           {_try_cast_integer("v[13]", "BIGINT")} AS session_id, v[14] AS song,
           {_try_cast_integer("v[15]", "INTEGER")} AS status, {_try_cast_integer("v[16]", "BIGINT")} AS ts,
           v[17] AS user_agent, {_try_cast_integer("v[18]", "BIGINT")} AS user_id
    FROM log_texts
),
log_records AS (
    SELECT * EXCLUDE (layout, json_paths, text, record, v), CASE
        WHEN coalesce(len(json_paths), 0) <> 18 THEN ['no_paths']
        WHEN text IS NULL THEN ['bad_encoding']
        WHEN record IS NULL THEN ['bad_json']
        WHEN session_id IS NULL AND trim(v[13], ' ') <> '' THEN ['bad_number', 'session_id']
        WHEN status IS NULL AND trim(v[15], ' ') <> '' THEN ['bad_number', 'status']
        WHEN ts IS NULL AND trim(v[16], ' ') <> '' THEN ['bad_number', 'ts']
        WHEN user_id IS NULL AND trim(v[18], ' ') <> '' THEN ['bad_number', 'user_id']
        WHEN session_id IS NULL THEN ['missing_value', 'session_id']
        WHEN ts IS NULL THEN ['missing_value', 'ts'] END AS fault
    FROM log_fields
),
song_texts AS (
    SELECT *, array_to_string(list_transform(
               regexp_extract_all(hex(content), '{_UTF8_SEQUENCE}'),
               lambda piece: coalesce(try(decode(unhex(piece))), '^')), '') AS text,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS record
    FROM {files}
),
song_fields AS (
    SELECT *, {_try_cast_integer("record ->> 'num_songs'", "INTEGER")} AS num_songs,
           record ->> 'artist_id' AS artist_id, record ->> 'artist_latitude' AS artist_latitude,
           record ->> 'artist_longitude' AS artist_longitude,
           record ->> 'artist_location' AS artist_location, record ->> 'artist_name' AS artist_name,
           record ->> 'song_id' AS song_id, record ->> 'title' AS title,
           {whole_number("record ->> 'duration'")} AS duration,
           {_try_cast_integer("record ->> 'year'", "INTEGER")} AS year
    FROM song_texts
),
song_records AS (
    SELECT * EXCLUDE (text, record), CASE
        WHEN record IS NULL THEN ['bad_json']
        WHEN duration IS NULL AND trim(record ->> 'duration', ' ') <> ''
            THEN ['bad_number', 'duration']
        WHEN num_songs IS NULL AND trim(record ->> 'num_songs', ' ') <> ''
            THEN ['bad_number', 'num_songs']
        WHEN year IS NULL AND trim(record ->> 'year', ' ') <> '' THEN ['bad_number', 'year']
        WHEN artist_id IS NULL THEN ['missing_value', 'artist_id']
        WHEN song_id IS NULL THEN ['missing_value', 'song_id']
        WHEN length(artist_location) > 500 THEN ['too_long', 'artist_location']
        WHEN length(artist_name) > 500 THEN ['too_long', 'artist_name']
        WHEN length(title) > 500 THEN ['too_long', 'title'] END AS fault
    FROM song_fields
),
staging_events AS (SELECT * EXCLUDE (content, fault) FROM log_records WHERE fault IS NULL),
staging_songs AS (SELECT * EXCLUDE (content, fault) FROM song_records WHERE fault IS NULL)"""


WITH_RECORDS = with_records()

STAGED_LOG_LINES = f"{WITH_RECORDS} SELECT * FROM staging_events"
STAGED_SONG_FILES = f"{WITH_RECORDS} SELECT * FROM staging_songs"

LOG_FILE_STATUSES = f"""{WITH_RECORDS},
tallies AS (
    SELECT file_path, count(line_no) AS records, count(fault) AS bad_records,
           min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line
    FROM (SELECT DISTINCT file_path FROM log_lines) LEFT JOIN log_records USING (file_path)
    GROUP BY file_path
)
SELECT file_path, if(bad_records = 0, 'loaded', 'refused') AS status, records, bad_records,
       first_bad_line, if(bad_records = 0, records, 0) AS rows_loaded
FROM tallies
"""
