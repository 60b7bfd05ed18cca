"""DuckDB reference queries that give the expected result of each step in tests."""

from playmart.plans.staging_sql import WITH_RECORDS
from playmart.plans.star_sql import SONGS, WITH_STAR, fits, whole_number, with_star

REPAIRED_SONG_TEXTS = f"""{WITH_RECORDS}
SELECT file_path, try(decode(content)) IS NULL AS was_repaired, coalesce(text, '') AS text
FROM song_texts
"""

CONVERTED_SONG_NUMBERS = f"""{WITH_RECORDS}
SELECT file_path, num_songs, duration, year,
       if(fault[1] = 'bad_number', fault[2], NULL) AS bad_column
FROM song_records WHERE fault[1] IS DISTINCT FROM 'bad_json'
"""

ROWS_AFTER_CREATION = """
SELECT 'staging_songs' AS table_name, count(*) AS row_count FROM song_catalog
UNION ALL SELECT unnest(['staging_events', 'songplays', 'users', 'songs', 'artists', 'time']), 0
"""

ROWS_DROPPED = """
SELECT 'staging_songs' AS table_name, count(*) AS rows_dropped, false AS remains FROM song_catalog
"""

SONGS_OF_TWO_LOADS = (
    f"({SONGS}) UNION ALL ({with_star(catalog='catalog_updates')} FROM songs)"
)

RECORDS_PER_ARTIST = """
SELECT artist_id, count(*) AS records, count(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY artist_id
"""

CATALOG = "SELECT * FROM song_catalog"

PLAYS_PER_WEEK = f"""{WITH_STAR}
SELECT year, week, count(*) AS plays FROM plays JOIN time USING (start_time) GROUP BY ALL
"""

NUMBERED_REQUESTS = """
SELECT row_number() OVER (ORDER BY ts, event_id) - 1 AS request_no, event_id, ts FROM activity_log
"""

PLAYS = "SELECT * FROM activity_log WHERE page = 'NextSong'"

RENAMED_ARTIST_COLUMNS = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_catalog
"""

USER_CANDIDATES = f"{WITH_STAR} SELECT * FROM user_candidates"

EPOCH_SECONDS = "SELECT event_id, ts, ts // 1000 AS epoch_seconds FROM activity_log"
START_TIMES = (
    "SELECT event_id, ts, epoch_ms(ts // 1000 * 1000) AS start_time FROM activity_log"
)

CALENDAR_PARTS = f"""
SELECT event_id, hour(start_time)::SMALLINT AS hour, day(start_time)::SMALLINT AS day,
       month(start_time)::SMALLINT AS month, year(start_time)::SMALLINT AS year
FROM ({START_TIMES})
"""

WEEK_NUMBERS = f"""
SELECT event_id, start_time, week(start_time)::SMALLINT AS week FROM ({START_TIMES})
"""

TIME_WITH_REAL_WEEKDAY = f"""{WITH_STAR}
SELECT * REPLACE (dayofweek(start_time)::SMALLINT AS weekday) FROM time
"""

SONGS_WITHOUT_NULLS = (
    f"{WITH_STAR} SELECT * FROM song_candidates WHERE COLUMNS(*) IS NOT NULL"
)

USERS_WITHIN_LENGTHS = f"""{USER_CANDIDATES}
WHERE {fits(first_name=50, last_name=80, gender=10, level=10)}
"""

CONVERTED_ARTISTS = f"""{WITH_STAR}
SELECT artist_id, artist_name AS name, artist_location AS location,
       {whole_number("artist_latitude")} AS latitude,
       {whole_number("artist_longitude")} AS longitude
FROM artist_candidates
"""

PLAYS_WITH_CATALOG_RECORDS = (
    f"{WITH_STAR} SELECT artist, event_id, song_id, artist_id FROM matches"
)

FACTS_PER_USER_ROW = f"""{WITH_STAR}
SELECT u.user_id, first_name, last_name, count(*) AS facts
FROM songplays f JOIN users u ON u.user_id::VARCHAR = f.user_id
GROUP BY u.user_id, first_name, last_name, gender, u.level
"""

FACTS_PER_SONG_ROW = f"""{WITH_STAR},
per_name AS (
    SELECT song_id, title, year, s.artist_id, duration, name, count(*) AS joined
    FROM songs s JOIN artists USING (artist_id) JOIN songplays USING (song_id) GROUP BY ALL
)
SELECT song_id, title, year, artist_id,
       (SELECT count(*) FROM songplays WHERE song_id = p.song_id) AS facts,
       sum(joined)::BIGINT AS joined_rows, max(joined) AS most_per_name
FROM per_name p GROUP BY song_id, title, year, artist_id, duration
"""

TOP_ARTIST_IDS = f"""{WITH_STAR}
SELECT artist_id, count(*) AS facts FROM songplays GROUP BY artist_id
ORDER BY facts DESC, artist_id LIMIT 10
"""
