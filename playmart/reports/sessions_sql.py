"""Reference DuckDB SQL for the session reports, used by tests to compute expected results."""

from playmart.reports.log_sql import WITH_LOG

PAGE_TRANSITIONS = """
WITH steps AS (
    SELECT session_id, ts, page, min(event_id) AS event_id
    FROM activity_log WHERE page IS NOT NULL GROUP BY ALL
),
moves(from_page, to_page) AS (
    SELECT lag(page) OVER (PARTITION BY session_id ORDER BY ts, event_id), page FROM steps
    UNION ALL SELECT last(page ORDER BY ts, event_id), NULL FROM steps GROUP BY session_id
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""

NEXT_SONGS = f"""{WITH_LOG},
steps AS (
    SELECT session_id, ts, artist, song, min(event_id) AS event_id
    FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT artist, song, lead(artist) OVER session AS next_artist,
           lead(song) OVER session AS next_song
    FROM steps WINDOW session AS (PARTITION BY session_id ORDER BY ts, event_id)
),
counted AS (
    SELECT *, count(*) AS moves FROM pairs
    WHERE artist <> next_artist OR song <> next_song GROUP BY ALL
)
SELECT artist, song,
       (row_number() OVER (one_song ORDER BY moves DESC, next_artist, next_song))::INTEGER
           AS position,
       next_artist, next_song, moves, moves / sum(moves) OVER one_song AS share
FROM counted WINDOW one_song AS (PARTITION BY artist, song) QUALIFY position <= 3
"""

SKIP_RATES = f"""{WITH_LOG},
once AS (
    FROM plays
    QUALIFY event_id = min(event_id) OVER (PARTITION BY session_id, ts // 1000, artist, song)
),
timed AS (
    SELECT *, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id) - ts AS heard_ms
    FROM once
)
SELECT artist, song, count(*) AS judged_plays,
       count(*) FILTER (heard_ms < seconds * 500) AS skipped_plays,
       skipped_plays / judged_plays AS skip_rate
FROM timed
WHERE artist IS NOT NULL AND song IS NOT NULL AND seconds IS NOT NULL AND heard_ms IS NOT NULL
GROUP BY artist, song
"""
