"""SQL queries on stored tables. Tests run them in DuckDB to get the expected results."""

from playmart.plans.star_sql import WITH_STAR

FACT_USER_SUMMARIES = f"""{WITH_STAR}
SELECT user_id, count(*) AS fact_rows, count(DISTINCT session_id) AS sessions,
       count(DISTINCT song_id) AS songs, min(start_time) AS first_start,
       max(start_time) AS last_start
FROM songplays GROUP BY user_id
"""

SESSION_SUMMARIES = """
SELECT session_id, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT user_id) AS user_count, min(ts) AS first_ts, max(ts) AS last_ts,
       first(page ORDER BY ts, event_id) AS entry_page,
       last(page ORDER BY ts, event_id) AS exit_page
FROM activity_log GROUP BY session_id
"""

_MONTHLY_SONGPLAYS = """
SELECT year, month, artist_id, song_id, count(*) AS songplays
FROM songplays JOIN time USING (start_time)
GROUP BY year, month, artist_id, song_id
"""

# Equivalent to the query above, since a loaded star has each fact ``start_time`` in ``time``
# exactly once. The fact table is aggregated before the join, so only counts are shuffled.
_MONTHLY_SONGPLAYS_COUNTED_FIRST = """
SELECT year, month, artist_id, song_id, songplays
FROM (
    SELECT last_day(CAST(start_time AS DATE)) AS month_end, artist_id, song_id,
           count(*) AS songplays
    FROM songplays GROUP BY ALL
)
JOIN (
    SELECT /*+ BROADCAST */ DISTINCT last_day(CAST(start_time AS DATE)) AS month_end, year, month
    FROM time
) USING (month_end)
"""

# An analytical query, valid in both Spark and DuckDB. Facts are pre-aggregated per song, and songs
# and artists are reduced to one row per join key, so the joins have no skew or fan-out.
_ARTIST_LISTENING = """
SELECT year, month, artist_id, name AS artist_name, songplays, songs, newest_release
FROM (
    SELECT year, month, artist_id, CAST(sum(songplays) AS BIGINT) AS songplays, count(*) AS songs,
           max(release_year) AS newest_release
    FROM ({})
    LEFT JOIN (SELECT song_id, max(year) AS release_year FROM songs GROUP BY song_id)
        USING (song_id)
    GROUP BY year, month, artist_id
)
LEFT JOIN (SELECT artist_id, min(name) AS name FROM artists GROUP BY artist_id) USING (artist_id)
"""

MONTHLY_ARTIST_LISTENING = _ARTIST_LISTENING.format(_MONTHLY_SONGPLAYS_COUNTED_FIRST)

MONTHLY_ARTIST_LISTENING_FROM_INPUTS = (
    f"{WITH_STAR} {_ARTIST_LISTENING.format(_MONTHLY_SONGPLAYS)}"
)
