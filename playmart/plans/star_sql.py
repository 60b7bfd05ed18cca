"""DuckDB reference queries for the star schema tables, used as expected results in tests.

Generated ids are omitted because their assignment is non-deterministic.
"""


def fits(**max_lengths: int) -> str:
    """Build a predicate that each given string column is null or within its maximum length."""
    return " AND ".join(
        f"coalesce(length({name}), 0) <= {n}" for name, n in max_lengths.items()
    )


def whole_number(expr: str) -> str:
    """Build SQL that rounds a decimal string to an integer of up to nine digits, or gives null."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}')
        THEN try_cast(round(try_cast(trim({expr}, ' ') AS DOUBLE)) AS DECIMAL(9, 0)) END"""


def is_coordinate(expr: str) -> str:
    """Build a predicate that a string expression is null, blank or a valid number."""
    return f"(coalesce(trim({expr}, ' '), '') = '' OR {whole_number(expr)} IS NOT NULL)"


FACT_COLUMNS = (
    "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
)
FACT_IS_VALID = "user_id IS NOT NULL AND level IS NOT NULL AND " + fits(
    level=10, song_id=40, artist_id=50, location=100, user_agent=255
)
USER_IS_VALID = "user_id IS NOT NULL AND " + fits(
    first_name=50, last_name=80, gender=10, level=10
)


def with_star(log: str = "activity_log", catalog: str = "song_catalog") -> str:
    """Build a ``WITH`` clause that defines the five star tables and their candidate rows."""
    return f"""
WITH plays AS (
    SELECT *, epoch_ms(ts // 1000 * 1000) AS start_time FROM {log} WHERE page = 'NextSong'
),
matches AS (
    SELECT p.* REPLACE (user_id::VARCHAR AS user_id, session_id::VARCHAR AS session_id),
           song_id, artist_id
    FROM plays p JOIN {catalog} ON artist = artist_name
),
fact_candidates AS (SELECT DISTINCT {FACT_COLUMNS} FROM matches),
user_candidates AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays),
song_candidates AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM {catalog}),
artist_candidates AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM {catalog}
),
songplays AS (SELECT * FROM fact_candidates WHERE {FACT_IS_VALID}),
users AS (SELECT * FROM user_candidates WHERE {USER_IS_VALID}),
songs AS (
    SELECT * FROM song_candidates
    WHERE title IS NOT NULL AND year IS NOT NULL AND duration IS NOT NULL
      AND {fits(song_id=50, title=500, artist_id=50)}
),
artists AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           {whole_number("artist_latitude")} AS latitude,
           {whole_number("artist_longitude")} AS longitude
    FROM artist_candidates
    WHERE {is_coordinate("artist_latitude")} AND {is_coordinate("artist_longitude")}
      AND {fits(artist_id=50, artist_name=500, artist_location=500)}
),
time AS (
    SELECT DISTINCT start_time, hour(start_time)::SMALLINT AS hour,
           day(start_time)::SMALLINT AS day, week(start_time)::SMALLINT AS week,
           month(start_time)::SMALLINT AS month, year(start_time)::SMALLINT AS year,
           week(start_time)::SMALLINT AS weekday
    FROM plays
),
star_counts(table_name, load_order, candidates, rows_written) AS (
    SELECT 'songplays', 3, (SELECT count(*) FROM fact_candidates), count(*) FROM songplays
    UNION ALL SELECT 'users', 4, (SELECT count(*) FROM user_candidates), count(*) FROM users
    UNION ALL SELECT 'songs', 5, (SELECT count(*) FROM song_candidates), count(*) FROM songs
    UNION ALL SELECT 'artists', 6, (SELECT count(*) FROM artist_candidates), count(*) FROM artists
    UNION ALL SELECT 'time', 7, count(*), count(*) FROM time
)"""


WITH_STAR = with_star()

SONGPLAYS = f"{WITH_STAR} SELECT * FROM songplays"
USERS = f"{WITH_STAR} SELECT * FROM users"
SONGS = f"{WITH_STAR} SELECT * FROM songs"
ARTISTS = f"{WITH_STAR} SELECT * FROM artists"
TIME = f"{WITH_STAR} SELECT * FROM time"

STAR_ROW_COUNTS = f"""{WITH_STAR}
SELECT table_name, rows_written, candidates - rows_written AS rows_rejected FROM star_counts
"""

DELIVERY_OUTCOMES = f"""{WITH_STAR},
judged(log_date, step, is_sound) AS (
    SELECT log_date, 1, {FACT_IS_VALID} FROM (SELECT DISTINCT log_date, {FACT_COLUMNS} FROM matches)
    UNION ALL SELECT log_date, 2, {USER_IS_VALID}
    FROM (SELECT DISTINCT log_date, user_id, first_name, last_name, gender, level FROM plays)
    UNION ALL SELECT log_date, 3, true FROM (SELECT DISTINCT log_date, start_time FROM plays)
    UNION ALL SELECT DISTINCT log_date, unnest([1, 2, 3]), NULL::BOOLEAN FROM activity_log
),
statements AS (
    SELECT log_date, step, count(is_sound) AS total, count(*) FILTER (NOT is_sound) AS bad,
           min(CASE WHEN bad > 0 THEN step ELSE 4 END) OVER (PARTITION BY log_date) AS failed_step
    FROM judged GROUP BY log_date, step
)
SELECT log_date, ['songplays', 'users', 'time'][step] AS table_name,
       CASE WHEN step < failed_step THEN 'loaded' WHEN step = failed_step THEN 'failed'
            ELSE 'skipped' END AS status,
       CASE WHEN step < failed_step THEN total ELSE 0 END AS rows_added,
       CASE WHEN step = failed_step THEN bad ELSE 0 END AS bad_rows
FROM statements
"""
