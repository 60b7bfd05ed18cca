"""Reference DuckDB SQL for the song reports, used by tests to compute expected results."""

from playmart.reports.log_sql import WITH_LOG

TOP_SONGS_PER_LOCATION = f"""{WITH_LOG},
counts AS (
    SELECT location, artist, song, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM plays WHERE location IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
)
SELECT location, (row_number() OVER ranking)::INTEGER AS position, artist, song, listeners, plays
FROM counts
WINDOW ranking AS (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist, song)
QUALIFY position <= 10
"""

TOP_SONGS_BY_REAL_PLAYS = f"""{WITH_LOG}
SELECT artist, song, min(song_id) AS song_id,
       count(DISTINCT (user_id, session_id, ts // 1000)) AS plays
FROM plays JOIN song_catalog ON artist = artist_name AND song = title
GROUP BY artist, song ORDER BY 4 DESC, 1, 2 LIMIT 10
"""

PLAYS_BY_RELEASE_DECADE = f"""{WITH_LOG},
dated AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start, (
        SELECT min(year) // 10 * 10 FROM song_catalog
        WHERE artist_name = artist AND title = song AND year > 0
    ) AS decade
    FROM plays
)
SELECT month_start, decade, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM dated GROUP BY month_start, decade
"""

UNPLAYED_SONGS = f"""{WITH_LOG}
SELECT song_id, min(title) AS title,
       bool_or(EXISTS (FROM plays WHERE artist = artist_name)) AS artist_played
FROM song_catalog c GROUP BY song_id
HAVING NOT bool_or(EXISTS (FROM plays WHERE artist = artist_name AND song = c.title))
"""

MISSING_SONGS = f"""{WITH_LOG}
SELECT artist, song,
       if(artist IN (SELECT artist_name FROM song_catalog), 'unknown_title', 'unknown_artist')
           AS reason,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM plays ANTI JOIN song_catalog ON artist_name = artist AND title = song
WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
"""
