"""DuckDB reference queries used to test the artist reports."""

from playmart.reports.log_sql import WITH_LOG

WEEKLY_CHART = f"""{WITH_LOG},
ranking AS (
    SELECT week, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, artist) AS position
    FROM plays WHERE artist IS NOT NULL GROUP BY week, artist
)
SELECT now.week AS week_start, now.position::INTEGER AS position, now.artist, now.plays,
       now.listeners, earlier.position AS previous_position
FROM ranking now
LEFT JOIN ranking earlier ON earlier.artist = now.artist AND earlier.week = now.week - 7
WHERE now.position <= 10
"""

AUDIENCES = f"""{WITH_LOG},
heard AS (
    SELECT *, count(*) OVER listener AS own_plays, count(DISTINCT day) OVER listener AS own_days
    FROM plays WHERE artist IS NOT NULL AND user_id IS NOT NULL
    WINDOW listener AS (PARTITION BY artist, user_id)
)
SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (own_days >= 2) AS returning_listeners,
       count(*) FILTER (gender = 'F') AS female_plays, count(*) FILTER (gender = 'M') AS male_plays,
       count(*) FILTER (gender IS NULL OR gender NOT IN ('F', 'M')) AS other_plays,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       max(own_plays) / count(*) AS top_listener_share
FROM heard GROUP BY artist
"""

RELATED_ARTISTS = f"""{WITH_LOG},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT session_id, artist FROM plays)
),
pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER nearest)::INTEGER AS position, related_artist, shared_sessions,
       similarity
FROM pairs WINDOW nearest AS (PARTITION BY artist ORDER BY similarity DESC, related_artist)
QUALIFY position <= 10
"""
